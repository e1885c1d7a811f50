"""Column functions against plain-Python conversions of the same text."""

from __future__ import annotations

import csv
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farebox.functions import (
    double_or_null,
    int_or_null,
    split_csv_fields,
    wallclock_or_null,
)
from farebox.functions.fields import strip_cr
from farebox.functions.money import cents, revenue
from farebox.functions.times import seconds_between
from farebox.sources.landing import relative_path


def python_int(text: str):
    try:
        v = int(text)
    except (ValueError, TypeError):
        return None
    return v if -(2**63) <= v < 2**63 else None


def python_float(text: str):
    try:
        return float(text)
    except (ValueError, TypeError):
        return None


def python_fields(line: str) -> list[str]:
    return next(csv.reader([line]), [])


INT_CASES = [
    "1", "+1", " 1 ", "-7", "007", "1.0", "1.", ".5", "1e3", "1_000", "1_0.5", "", "abc",
    "1__0", "0x10", "1d", "1f", "nan", "inf", "9223372036854775807", "9223372036854775808",
    "-9223372036854775808", "٣", " 1", "١٢", " 7 ", "+2", "n/a", "_1", "1_",
    "\t5\n", "７", "1 2", "+-1", "\U0001d7d9",
]
FLOAT_CASES = INT_CASES + [
    "-nan", "+NaN", "Infinity", "+INF", "1e999", "-inf", "iNfInItY", "1E+3", "1e-3", "1_0e1_0",
    "0x1p3", ".", "e3", "1e", "-73.9912", "40.0", "1.5e", "1_.5", "1._5", "nanx", "infin",
]


def test_int_or_null_matches_python(spark):
    df = spark.createDataFrame([(t,) for t in INT_CASES], "t string")
    got = dict(df.select("t", int_or_null(F.col("t")).alias("v")).collect())
    for text in INT_CASES:
        assert got[text] == python_int(text), text


def _same_float(a, b) -> bool:
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


def test_double_or_null_matches_python(spark):
    df = spark.createDataFrame([(t,) for t in FLOAT_CASES], "t string")
    got = dict(df.select("t", double_or_null(F.col("t")).alias("v")).collect())
    for text in FLOAT_CASES:
        assert _same_float(got[text], python_float(text)), (text, got[text])


number_text = st.text(
    alphabet=st.sampled_from(list("0123456789+-_.eEinfaINF \t٣ x")), max_size=8
)


@settings(max_examples=25, deadline=None)
@given(st.lists(number_text, min_size=1, max_size=40))
def test_casts_property(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", int_or_null(F.col("t")).alias("i"), double_or_null(F.col("t")).alias("d")).collect()
    for t, i, d in rows:
        assert i == python_int(t), t
        assert _same_float(d, python_float(t)), t


SPLIT_CASES = [
    "a,b,c", "a,b,", 'a,"",c', ",,", 'a,"x,y",c', 'a,"x""y",c', 'a,"x"y,c', 'a,x"y,c',
    'a, "x,y",c', 'a,"x,c', 'a,"x\\",c', "", "   ", '"Y" ,1', '"x"y"z",c', '"x""', '"', '""',
    '"a""b"', "a,,", ",", 'a,"N,x",b', '"unclosed, with, commas',
]


def test_split_matches_csv_reader(spark):
    df = spark.createDataFrame([(t,) for t in SPLIT_CASES], "t string")
    got = dict(df.select("t", split_csv_fields(F.col("t")).alias("f")).collect())
    for text in SPLIT_CASES:
        assert got[text] == python_fields(text), text


csv_text = st.text(alphabet=st.sampled_from(list('ab,"\\ ')), max_size=12)


@settings(max_examples=25, deadline=None)
@given(st.lists(csv_text, min_size=1, max_size=40))
def test_split_property(spark, lines):
    df = spark.createDataFrame([(t,) for t in lines], "t string")
    for t, f in df.select("t", split_csv_fields(F.col("t")).alias("f")).collect():
        assert f == python_fields(t), t


def test_wallclock(spark):
    cases = {
        "2016-03-01 18:05:00": "2016-03-01 18:05:00",
        "2016-02-29 23:59:59": "2016-02-29 23:59:59",
        "2016-02-30 10:00:00": None,
        "2015-02-29 10:00:00": None,
        "2016-01-01 24:00:00": None,
        "2016-01-01 23:60:00": None,
        "2016-01-01 23:00:60": None,
        "2016-01-01T10:00:00": None,
        "2016-01-01 10:00:00.5": None,
        "2016-01-01 10:00": None,
        "01/05/2016 10:00:00 AM": None,
        "not-a-date": None,
        "NULL": None,
        "": None,
        " 2016-01-01 10:00:00": None,
        "2016": None,
        "1999-12-31 00:00:00": "1999-12-31 00:00:00",
        "2031-06-01 12:00:00": "2031-06-01 12:00:00",
        # 02:30 does not exist in New York on this day; wall-clock time keeps it.
        "2016-03-13 02:30:00": "2016-03-13 02:30:00",
    }
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    got = dict(
        df.select("t", wallclock_or_null(F.col("t")).cast("string")).collect()
    )
    assert got == cases
    hours = df.where(F.col("t") == "2016-03-13 02:30:00").select(F.hour(wallclock_or_null(F.col("t"))))
    assert hours.collect()[0][0] == 2


def test_cents_half_up_and_non_finite(spark):
    df = spark.createDataFrame(
        [(2.675,), (1.005,), (-2.675,), (float("nan"),), (float("inf"),), (None,), (12.3,)], "x double"
    )
    got = [r[0] for r in df.select(cents(F.col("x")).cast("string")).collect()]
    assert got == ["2.68", "1.01", "-2.68", None, None, None, "12.30"]


def test_relative_paths_of_object_store_uris(spark):
    from farebox.sources.landing import glob_base, relative_path

    # Made-up file locations; the bucket shares its name with the landing folder.
    uris = ["s3a://landing/landing/2016/01/a.csv", "file:/tmp/x/landing/b.csv", "file:///tmp/x/landing/c.csv.gz"]
    df = spark.createDataFrame([(u,) for u in uris], "u string")
    got = [r[0] for r in df.select(relative_path(F.col("u"), "/landing")).collect()]
    assert got[0] == "2016/01/a.csv"
    local = [r[0] for r in df.select(relative_path(F.col("u"), "/tmp/x/landing")).collect()]
    assert local[1:] == ["b.csv", "c.csv.gz"]
    assert glob_base("s3a://bucket/trips/*.csv") == "s3a://bucket/trips"
    assert glob_base("/data/landing") == "/data/landing"


def test_line_terminators_inside_fields_never_stop_a_conversion(spark):
    odd = ["1\u0085", "1 ", "1\n", "1.5 ", "1\r"]
    rows = spark.createDataFrame([(t,) for t in odd], "t string").select(int_or_null(F.col("t")), double_or_null(F.col("t"))).collect()
    assert [tuple(r) for r in rows] == [(1, 1.0), (1, 1.0), (1, 1.0), (None, 1.5), (1, 1.0)]


def test_time_with_trailing_line_break_is_no_time(spark):
    text = "2016-01-01 10:00:00"
    rows = spark.createDataFrame([(text,), (text + "\n",), (text + "\r",)], "t string").select(wallclock_or_null(F.col("t")).isNull()).collect()
    assert [r[0] for r in rows] == [False, True, True]


def test_only_one_carriage_return_is_removed(spark):
    assert spark.createDataFrame([("a\r\r",)], "t string").select(strip_cr(F.col("t"))).first()[0] == "a\r"


def test_bytes_that_are_no_text_are_replaced_with_and_without_a_carriage_return(spark):
    # Made-up bytes, not UTF-8.
    rows = spark.createDataFrame([(bytearray(b"a\xff"),), (bytearray(b"a\xff\r"),)], "b binary")
    assert [r[0] for r in rows.select(strip_cr(F.col("b").cast("string"))).collect()] == ["a\ufffd", "a\ufffd"]


def test_revenue_keeps_amounts_beyond_the_decimal_type(spark):
    amounts = spark.createDataFrame([(1e30,), (2.5,), (float("inf"),), (None,)], "total_amount double")
    assert amounts.agg(revenue()).first()[0] == 1e30 + 2.5


def test_seconds_between_ignores_clock_changes(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.createDataFrame([("2016-03-13 02:30:00", "2016-03-13 04:10:00")], "a string, b string")
        seconds = times.select(seconds_between(wallclock_or_null(F.col("a")), wallclock_or_null(F.col("b")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert seconds == 6000


def test_relative_path_is_decoded(spark):
    uri = spark.createDataFrame([("file:/landing/my%20file+%C3%A9%25.csv",)], "u string")
    assert uri.select(relative_path(F.col("u"), "/landing")).first()[0] == "my file+é%.csv"
