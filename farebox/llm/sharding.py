"""Deal documents into shards of bounded size by extendible hashing.

A document's place is given by the bits of its key's hash. The directory starts as one bucket
for all; a bucket over the byte limit splits on the next bit, the others stay as they are, so
short prefixes serve sparse stretches and long ones dense stretches. After 40 bits of the key's
hash come bits drawn from the row's place in the table, so copies of one key can be parted too.

Sizes are summed per cell of a few more bits at once, and the splits of one round are read off
those sums. A round sees only the buckets that were still too large in the round before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.storage import broadcast_if_small, set_aside, stored

SHARD_BYTES = 64 * 2**20
HASH_BITS, KEY_BITS, ROUND_BITS = 63, 40, 9


def _prefix(bits: int | Column) -> Column:
    """The first ``bits`` bits of a row's place."""
    return F.expr(f"shiftright(place_, {HASH_BITS - bits})")


def shard(documents: DataFrame, max_bytes: int = SHARD_BYTES, key: str = "doc_id") -> DataFrame:
    """Add each row's shard (its hash prefix, as text of 0 and 1) and that shard's size.

    ``documents`` has the key and n_bytes (not null); other columns are passed on. Adds shard,
    shard_bytes and shard_rows, in place of columns of these names. No shard exceeds ``max_bytes``, except one that holds a single
    row larger than that. One shard with an empty name takes everything if it fits. Null keys
    and repeated rows are spread by their place in the table; an empty table gives no shards.
    """
    documents = documents.drop("shard", "shard_bytes", "shard_rows")
    key_bits = F.shiftrightunsigned(F.xxhash64(key), 64 - KEY_BITS)
    row_bits = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 64 - (HASH_BITS - KEY_BITS))
    rows = stored(
        documents.withColumn("place_", F.shiftleft(key_bits, HASH_BITS - KEY_BITS).bitwiseOR(row_bits)), "sharding", "zstd"
    )
    pending, dealt = rows, []
    for depth in range(0, HASH_BITS, ROUND_BITS):
        deepest = depth + ROUND_BITS
        cells = pending.groupBy(_prefix(deepest).alias("cell_")).agg(
            F.sum("n_bytes").alias("bytes_"), F.count("*").alias("rows_")
        )
        buckets = (
            cells.withColumn("depth_", F.explode(F.sequence(F.lit(depth), F.lit(deepest))))
            .groupBy("depth_", F.expr(f"shiftright(cell_, {deepest} - depth_)").alias("bucket_"))
            .agg(F.sum("bytes_").alias("shard_bytes"), F.sum("rows_").alias("shard_rows"), F.collect_list("cell_").alias("cells_"))
        )
        fits = (F.col("shard_bytes") <= max_bytes) | ((F.col("depth_") == HASH_BITS))
        name = F.when(F.col("depth_") == 0, "").otherwise(F.expr("lpad(bin(bucket_), depth_, '0')"))
        # Each cell points to the shallowest bucket that fits, or to none yet.
        directory = stored(
            buckets.select(F.explode("cells_").alias("cell_"), "depth_", name.alias("shard"), "shard_bytes", "shard_rows", fits.alias("fits_"))
            .groupBy("cell_")
            .agg(F.min(F.when(F.col("fits_"), F.struct("depth_", "shard", "shard_bytes", "shard_rows"))).alias("to_")),
            "shard-directory",
        )
        placed = pending.join(directory, _prefix(deepest) == F.col("cell_"))
        dealt.append(placed.where("to_ is not null").select(*documents.columns, "to_.shard", "to_.shard_bytes", "to_.shard_rows"))
        if directory.where("to_ is null").isEmpty():
            break
        pending = placed.where("to_ is null").select(*rows.columns)
    result = dealt[0]
    for more in dealt[1:]:
        result = result.unionByName(more)
    return result


def write_shards(documents: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> None:
    """Write ``documents`` as Parquet, one folder ``shard=<prefix>`` per shard (``shard=all`` if one holds all).

    All columns are written as they are; a null text counts 0 bytes. A table that already has a
    column named shard is refused, since the folders would hide it.
    """
    if "shard" in [c.lower() for c in documents.columns]:
        raise ValueError("rename the column shard: the folders of the shards take that name")
    rows, columns = set_aside(documents, {"n_bytes", "shard_bytes", "shard_rows"})
    sized = rows.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)))
    named = shard(sized, max_bytes).withColumn("shard", F.when(F.col("shard") == "", "all").otherwise(F.col("shard")))
    named.select(*columns, "shard").hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def read_shards(documents: DataFrame, path: str) -> DataFrame:
    """The documents that ``write_shards`` wrote to ``path``, with each one's shard; columns are those of ``documents``."""
    schema = documents.select("*", F.lit("").alias("shard")).schema
    written = documents.sparkSession.read.schema(schema).parquet(path)
    return written.withColumn("shard", F.when(F.col("shard") == "all", "").otherwise(F.col("shard")))


def written_sizes(documents: DataFrame, path: str) -> DataFrame:
    """doc_id, n_bytes, shard, shard_bytes and shard_rows of each document as written to ``path``."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    sized = read_shards(documents, path).select("doc_id", size, "shard")
    shards = stored(sized.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"), F.count("*").alias("shard_rows")), "shard-sizes")
    joined = sized.join(broadcast_if_small(shards, shards.count(), 100), "shard")
    return joined.select("doc_id", "n_bytes", "shard", "shard_bytes", "shard_rows")
