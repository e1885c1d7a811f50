"""Queries over raw delivery lines against plain-Python versions of the same rules."""

from __future__ import annotations

import collections
import math
import os

import pytest
from pyspark.sql import functions as F

from farebox.operators.loading import fields_by_header, with_fields
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def lines(folder):
    return brute.table_lines(folder)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def test_only_headers_are_compared_with_the_column_order(spark):
    lines = with_fields(spark.range(1, 9).select(F.lit("a.csv").alias("file_path"), "id", F.concat_ws(",", "id", "id").alias("line")))
    ordered = fields_by_header(lines.where("id > 1"), lines.where("id = 1").select("file_path", "fields"))
    filters = [step for step in ordered._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Filter" in step]
    assert any("array_position" in step for step in filters)
    assert not any("array_position" in step and "(id#" in step for step in filters)
