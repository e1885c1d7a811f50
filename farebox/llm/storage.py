"""Intermediate tables and size-checked broadcasts shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextvars import ContextVar

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox._udf import ship_by_value
from farebox.session import remove_folder, work_dir

ship_by_value(__name__)

# The most bytes of a table that is sent whole to every executor.
BROADCAST_BYTES = 64 * 2**20

# The folders that ``stored`` writes while ``stored_alone`` builds its rows.
_ON_THE_WAY: ContextVar[list[str] | None] = ContextVar("on_the_way", default=None)


def stored(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet below the session's shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost executor costs
    a repeated task and not the whole chain. The folder stays until the checkpoint folder is
    cleared, because the returned DataFrame reads it lazily. Whole texts take less room with ``zstd``.
    """
    spark: SparkSession = df.sparkSession
    path = work_dir(spark, label)
    if (on_the_way := _ON_THE_WAY.get()) is not None:
        on_the_way.append(path)
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_alone(build: Callable[[], DataFrame], label: str) -> DataFrame:
    """Store the rows that ``build`` returns, then remove the tables it stored on the way to them."""
    made: list[str] = []
    before = _ON_THE_WAY.set(made)
    try:
        rows = build()
    finally:
        _ON_THE_WAY.reset(before)
    result = stored(rows, label)
    for path in made:
        remove_folder(rows.sparkSession, path)
    return result


def broadcast_if_small(df: DataFrame, rows: int, row_bytes: int) -> DataFrame:
    """Mark ``df`` for broadcasting if its counted rows fit the bound; else leave the join to Spark."""
    return F.broadcast(df) if rows * row_bytes <= BROADCAST_BYTES else df


def set_aside(rows: DataFrame, taken: set[str]) -> tuple[DataFrame, list[Column]]:
    """Rename the columns of ``rows`` whose names an operator needs for itself.

    Also returns the expressions that bring all columns back under their own names.
    """
    names = {c: f"set_aside_{i}" if c.lower() in taken else c for i, c in enumerate(rows.columns)}
    return rows.withColumnsRenamed(names), [F.col(new).alias(old) for old, new in names.items()]


def in_turn(sent: list[Broadcast]) -> Iterator:
    """In a task, the values of several broadcasts one after the other.

    A worker reads each from its disk and keeps none of them, which ``value`` would do.
    """
    for shared in sent:
        path = getattr(shared, "_path", None)
        yield shared.value if len(sent) == 1 or path is None else shared.load_from_path(path)
