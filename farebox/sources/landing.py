"""Reading the landing folder of delivered trip files.

A delivery is a CSV text file (optionally gzip-compressed) whose first line is
a header. The loader reads every matching file below a root folder, one row per
physical line, and drops the first line of *each* file whatever it holds; blank
and white-space-only lines are kept as rows so that they can be counted as
rejects.

Spark's text source has no row index, so "first line of a file" is found from
the scan itself: a file's first split (``_metadata.file_block_start = 0``) is
read by exactly one task, in file order. A small iterator UDF over Arrow
batches (pyarrow compute, no pandas) flags the first row of each such split. Only the file path of first-split rows
crosses into Python; the line text never does. The flag is marked
nondeterministic, so the optimizer never moves a filter below it: it always
sees the rows exactly as the scan produced them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox._udf import ship_by_value
from farebox.functions.fields import split_csv_fields, strip_cr

ship_by_value(__name__)

# Files a delivery may use: plain or compressed CSV.
DEFAULT_PATTERN = "*.csv*"


@F.arrow_udf(T.BooleanType())
def _starts_file(first_split_paths: Iterator[pa.Array]) -> Iterator[pa.Array]:
    previous = None
    for paths in first_split_paths:
        n = len(paths)
        if n == 0:
            yield pa.array([], pa.bool_())
            continue
        before = pa.concat_arrays([pa.array([previous], paths.type), paths.slice(0, n - 1)])
        differs = pc.fill_null(pc.not_equal(paths, before), True)
        yield pc.and_(pc.is_valid(paths), differs)
        previous = paths[n - 1].as_py()


_starts_file_flag = _starts_file.asNondeterministic()


def glob_base(root: str) -> str:
    """The fixed folder in front of any glob characters of ``root`` (``root`` itself if none)."""
    cut = min((i for i, ch in enumerate(root) if ch in "*?[{"), default=-1)
    if cut < 0:
        return root
    return root[: root.rfind("/", 0, cut)] or "/"


def root_path(spark: SparkSession, root: str) -> str:
    """The path part (no scheme or authority) of ``root``'s fixed folder, as the file
    system qualifies it; file paths are reported relative to it."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(glob_base(root))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toUri().getPath().rstrip("/")


# Scheme and authority at the start of a file URI, e.g. ``file:`` or ``s3a://bucket``.
_URI_HEAD = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def relative_path(file_uri: Column, root: str) -> Column:
    """Path of a scanned file relative to the landing folder whose path part is ``root``."""
    prefix = root.rstrip("/") + "/"
    # File URIs escape spaces and other characters; a plus sign stands for itself.
    path = F.url_decode(F.replace(F.regexp_replace(file_uri, _URI_HEAD, ""), F.lit("+"), F.lit("%2B")))
    tail = path.substr(F.lit(len(prefix) + 1), F.lit(2**31 - 1))
    return F.when(path.startswith(prefix), tail).otherwise(file_uri)


def _text_scan(spark: SparkSession, root: str, pattern: str, streaming: bool = False) -> DataFrame:
    reader = spark.readStream if streaming else spark.read
    return (
        reader.format("text")
        .option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .load(root)
    )


def flag_first_lines(raw: DataFrame, root: str, with_fields: bool = False) -> DataFrame:
    """``file_path, line, is_first`` from a text scan with ``_metadata`` available.

    With ``with_fields`` the split line (``fields``, ``n_fields``) is added as
    well. A filter on the field count is evaluated before the projection, so
    kept lines are split once for the filter and once for their fields; for
    lines without quotes the split is a plain ``split`` and the repeat is cheap.
    """
    meta = F.col("_metadata")
    first_split_path = F.when(meta["file_block_start"] == 0, meta["file_path"])
    line = strip_cr(F.col("value"))
    cols = [
        relative_path(meta["file_path"], root_path(raw.sparkSession, root)).alias("file_path"),
        line.alias("line"),
        _starts_file_flag(first_split_path).alias("is_first"),
    ]
    if with_fields:
        fields = split_csv_fields(line)
        cols += [fields.alias("fields"), F.size(fields).cast("bigint").alias("n_fields")]
    return raw.select(*cols)


def scan_lines(spark: SparkSession, root: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Every line of every matching file below ``root``: ``file_path, line``.

    Lines end at ``\\n`` or ``\\r\\n``; blank lines are rows; headers are included.
    """
    raw = _text_scan(spark, root, pattern)
    meta = F.col("_metadata")
    return raw.select(
        relative_path(meta["file_path"], root_path(spark, root)).alias("file_path"),
        strip_cr(F.col("value")).alias("line"),
    )


def scan_lines_flagged(
    spark: SparkSession,
    root: str,
    pattern: str = DEFAULT_PATTERN,
    streaming: bool = False,
    with_fields: bool = False,
) -> DataFrame:
    """Every line below ``root`` with ``is_first`` marking each file's first line."""
    return flag_first_lines(_text_scan(spark, root, pattern, streaming), root, with_fields)


def skip_header(spark: SparkSession, root: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Every line except the first of each file: ``file_path, line``."""
    flagged = scan_lines_flagged(spark, root, pattern)
    return flagged.where(~F.col("is_first")).select("file_path", "line")
