"""Replacing folders and tables in one step, once their new contents are complete.

New contents are written once, beside the old ones, and then take their place: a table is pointed to
the folder just written, a plain folder is exchanged for it by renaming. A job that fails or is killed
before that leaves everything as it was. The contents replaced last stay beside the new ones, so
queries that are still reading them can end, until the next write takes their place.

Each ``stage_...`` function writes and returns the function that switches. A job with several outputs
writes them all first and switches them together at its end.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Switch = Callable[[], None]


def quoted(text: str) -> str:
    """``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def location(spark: SparkSession, table: str) -> str:
    """Where the catalog says that ``table`` lies."""
    row = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()
    if row is None:
        raise ValueError(f"{table} has no folder of its own; loads append to it, so it cannot be replaced")
    return row.data_type


def default_location(spark: SparkSession, table: str) -> str:
    """A folder for ``table`` in its database's own folder."""
    *database, name = table.replace("`", "").split(".")
    folder = spark.catalog.getDatabase(".".join(database) or spark.catalog.currentDatabase()).locationUri
    return posixpath.join(folder, name)


class _Names:
    """The names that a folder's contents have while they are exchanged, hidden from Spark's readers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        jvm = spark.sparkContext._jvm
        parent, name = posixpath.split(path.rstrip("/"))
        self.spare = posixpath.join(parent, f".{name}-spare")
        self._path = jvm.org.apache.hadoop.fs.Path
        self.current, self.next, self.former = (
            self._path(p) for p in (path, self.spare, posixpath.join(parent, f".{name}-former"))
        )
        self.fs = self.current.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _rename(self, old, new) -> None:
        if self.fs.exists(old) and not self.fs.rename(old, new):
            raise OSError(f"could not rename {old} to {new}")

    def finish(self) -> None:
        """Complete an exchange that was broken off; nothing happens if there was none."""
        if self.fs.exists(self.former):
            if not self.fs.exists(self.current):
                self._rename(self.next, self.current)
            self._rename(self.former, self.next)

    def exchange(self) -> None:
        self._rename(self.current, self.former)
        self._rename(self.next, self.current)
        self._rename(self.former, self.next)


def stage_folder(rows: DataFrame, path: str) -> tuple[DataFrame, Switch]:
    """Write ``rows`` as Snappy Parquet beside the folder ``path``; also returns them as written.

    The switch is three renames. If it is broken off, ``path`` may be missing until the next write,
    or ``finish_folder_switch``, completes it.
    """
    spark = rows.sparkSession
    names = _Names(spark, path)
    names.finish()
    rows.write.mode("overwrite").option("compression", "snappy").parquet(names.spare)
    return spark.read.schema(rows.schema).parquet(names.spare), names.exchange


def finish_folder_switch(spark: SparkSession, path: str) -> None:
    """Complete the replacement of ``path`` if a job was killed in the middle of it."""
    _Names(spark, path).finish()


def stage_table(rows: DataFrame, table: str, path: str | None = None) -> Switch:
    """Write ``rows`` below ``path`` (by default the table's own folder) as the next contents of ``table``.

    Two folders take turns. A table whose columns change is dropped and created anew.
    """
    spark = rows.sparkSession
    exists = spark.catalog.tableExists(table)
    base = path or default_location(spark, table)
    now = location(spark, table).rstrip("/") if exists else ""
    target = posixpath.join(base, "odd" if now.endswith("/even") else "even")
    rows.write.mode("overwrite").option("compression", "snappy").parquet(target)

    def switch() -> None:
        columns = [(f.name, f.dataType) for f in rows.schema.fields]
        if exists and [(f.name, f.dataType) for f in spark.table(table).schema.fields] == columns:
            spark.sql(f"ALTER TABLE {table} SET LOCATION {quoted(target)}")
        else:
            spark.sql(f"DROP TABLE IF EXISTS {table}")
            spark.catalog.createTable(table, path=target, source="parquet", schema=rows.schema)

    return switch
