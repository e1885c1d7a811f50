"""Mix sources to target weights by systematic sampling.

Every source gets a target share of the mix. Its documents are put in order of size, each
expects ``target / source size`` copies, and the running sum of expected copies is cut at whole
numbers after adding one random offset: a document is taken once for each whole number that its
stretch of the sum crosses. Going by size keeps the taken words near the target, since every
stretch of the order gives its share.

The running sum is distributed: rows are dealt out by range of (source, size, id), counted per
partition, and each partition starts where the earlier ones end. A source with most of the rows
is spread over many partitions like any other stretch of the order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.storage import set_aside, stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
# Offsets are multiples of 2^-20, which keeps the running sums exact for whole rates.
OFFSET_STEPS = 2**20
ADDED = ("source_size", "target", "copies")


def word_count(text: Column) -> Column:
    """Number of runs of characters that are not ASCII white space; 0 for null."""
    return F.coalesce(F.size(F.array_remove(F.split(text, WHITE_SPACE), "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: int) -> DataFrame:
    """Target of each source, from one row per source (source, source_size).

    The mix holds ``share`` of all sizes. Sources in code-point order, null last, take the
    ``weights`` in turn; none gets over ``most`` times its size, and what that leaves is shared
    among the others by weight. That fixed point is one water level: with the sources in order
    of the level at which they fill up, it is the highest of the levels reached by filling the
    first k sources to the brim and sharing the rest.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    brim = F.col("source_size") * F.lit(most).cast("double")
    filled = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
        .withColumn("brim", brim)
        .withColumn("fills_at", F.col("brim") / F.col("weight"))
        .withColumn("wanted", F.sum("source_size").over(everything) * F.lit(share))
        .withColumn("full", F.coalesce(F.sum("brim").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("sharing", F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.max((F.col("wanted") - F.col("full")) / F.col("sharing")).over(everything))
        .select("source", "source_size", F.least("brim", F.col("weight") * F.col("level")).alias("target"))
    )


def mix(
    documents: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    share: float = 1.5,
    most: int = 2,
    seed: int = 17,
) -> DataFrame:
    """Decide how often the mix takes each row.

    ``documents`` has doc_id, source and size (a whole number, not null) and may have more
    columns, which are passed on. Adds source_size, target (of the row's source) and copies, in place
    of columns of these names.

    Null sources form a source of their own, placed last. Rows of size 0 take part but add
    nothing. Repeated rows are separate rows, each with its own copies. An empty table gives an
    empty result. The same rows and seed give the same copies.
    """
    documents = documents.drop(*ADDED)
    order = ["source", "size", F.xxhash64("doc_id"), "doc_id"]
    ordered = stored(
        documents.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("row_no_", F.monotonically_increasing_id()),
        "mixing",
        "zstd",
    )
    part = F.shiftright("row_no_", 33)
    parts = ordered.groupBy(F.col("source"), part.alias("part_")).agg(
        F.min("row_no_").alias("first_"), F.count("*").alias("rows_"), F.sum("size").alias("size_")
    )
    sizes = parts.groupBy("source").agg(F.sum("size_").alias("source_size"))
    targets = source_targets(sizes, weights, share, most).withColumnRenamed("source", "target_source_")
    before = Window.partitionBy("source").orderBy("part_").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(
        parts.withColumn("before_", F.coalesce(F.sum("rows_").over(before), F.lit(0)))
        .join(targets, F.col("source").eqNullSafe(F.col("target_source_")))
        .select(F.col("source").alias("part_source_"), "part_", "first_", "before_", "source_size", "target"),
        "mixing-parts",
    )
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(OFFSET_STEPS)) / F.lit(float(OFFSET_STEPS))
    rank = F.col("before_") + F.col("row_no_") - F.col("first_")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    crossed = F.floor(offset + rate * (rank + 1)) - F.floor(offset + rate * rank)
    return ordered.join(
        starts, (part == F.col("part_")) & F.col("source").eqNullSafe(F.col("part_source_"))
    ).select(*documents.columns, "source_size", "target", F.least(crossed, F.lit(most)).alias("copies"))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``documents`` (doc_id, source, text), each as often as the mix takes it.

    All columns come back as they were, whatever their names. Null texts and texts without words have
    size 0 and are left out, as are all rows that the mix takes no copy of; see ``mix`` for the rest.
    """
    rows, columns = set_aside(documents, {"size", *ADDED})
    return (
        mix(rows.withColumn("size", word_count(F.col("text"))), **options)
        .where("copies > 0")
        .withColumn("copy_", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
        .select(*columns)
    )
