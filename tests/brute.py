"""Plain-Python statements of the loader's rules, used to check the Spark versions."""

from __future__ import annotations

import csv
import datetime as dt
import re

import duckdb

INT_FIELDS = {0, 3, 5, 11}
TEXT_FIELDS = {1, 2, 6}
_WALLCLOCK = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def split(line: str) -> list[str]:
    return next(csv.reader([line]), [])


def to_int(text: str):
    try:
        v = int(text)
    except (ValueError, TypeError):
        return None
    return v if -(2**63) <= v < 2**63 else None


def to_float(text: str):
    try:
        return float(text)
    except (ValueError, TypeError):
        return None


def wallclock(text):
    if text is None or not _WALLCLOCK.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def typed(fields: list[str]) -> list:
    out = []
    for i in range(19):
        f = fields[i]
        out.append(f if i in TEXT_FIELDS else to_int(f) if i in INT_FIELDS else to_float(f))
    return out


def table_lines(data_dir: str) -> list[tuple[str, int, str]]:
    rows = duckdb.sql(
        f"SELECT file_path, line_no, line FROM read_parquet('{data_dir}/trip_lines.parquet')"
    ).fetchall()
    return [(f, n, l[:-1] if l.endswith("\r") else l) for f, n, l in rows]
