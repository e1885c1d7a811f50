"""Find benchmark items inside documents with a prefix-filtered set join.

Both sides are word sequences. Every run of ``WINDOW`` consecutive item words is a window (an
item with fewer words is one window), and a document is searched for exact occurrences of
windows. A window can only occur where *all* of its words occur, so its rarest word is the one
prefix token it has to be joined on. Rarity is counted over all documents; a window with a word
that no document has is dropped at once. Each joined position is bounded by the token's place in
the window and by the document's length, then the window-sized slice is compared word by word.

The benchmark side is sent to the executors in blocks of bounded size, so document words are
never shuffled; only real occurrences are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.storage import BROADCAST_BYTES, broadcast_if_small, stored

WINDOW = 13
# Words are parted by ASCII characters other than digits and letters; letters A-Z become a-z.
FOLDED = "".join(c for c in map(chr, range(128)) if not (c.isdigit() or c.islower()))
FOLDED_TO = "".join(c.lower() if c.isupper() else " " for c in FOLDED)
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# A window of words as a broadcast row, in bytes, rounded up.
WINDOW_BYTES = 512


def words(text: Column) -> Column:
    """The words of a text in order: A-Z in lower case, parted by other ASCII characters."""
    return F.array_remove(F.split(F.translate(text, FOLDED, FOLDED_TO), " "), "")


def word_count(text: Column) -> Column:
    """The number of ``words``; 0 for null."""
    return F.coalesce(F.size(F.array_remove(F.split(text, SEPARATORS), "")), F.lit(0)).cast("long")


def item_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per item and distinct window: item_id, window_id, window (its words)."""
    items = benchmark.select("item_id", words(F.col("text")).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - (window - 1), F.lit(1)))
    return (
        items.select("item_id", "w", F.explode(starts).alias("s"))
        .select("item_id", F.slice("w", F.col("s"), F.lit(window)).alias("window"))
        .select("item_id", F.xxhash64("window").alias("window_id"), "window")
        .distinct()
    )


def _with_prefix_token(windows: DataFrame, documents: DataFrame) -> DataFrame:
    """Add each distinct window's rarest word and its place; drop windows that cannot occur."""
    distinct = windows.select("window_id", "window").distinct()
    tokens = distinct.select("window_id", "window", F.posexplode("window").alias("place", "word"))
    vocabulary = stored(tokens.select("word").distinct(), "benchmark-words")
    seen = documents.select(F.explode_outer(words(F.col("text"))).alias("word")).join(
        broadcast_if_small(vocabulary, vocabulary.count(), 64), "word", "left_semi"
    )
    rarity = seen.groupBy("word").agg(F.count("*").alias("n"))
    return (
        tokens.join(rarity, "word", "left")
        .groupBy("window_id", "window")
        .agg(
            F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "place")).alias("rarest"),
        )
        .where("rarest.n > 0")
        .select("window_id", "window", "rarest.word", "rarest.place")
    )


def find_occurrences(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """Every occurrence of a window: doc_id, text_hash, start (from 0), length, window_id."""
    prefixes = stored(_with_prefix_token(windows, documents), "benchmark-windows")
    blocks = max(1, math.ceil(prefixes.count() * WINDOW_BYTES / BROADCAST_BYTES))
    # The outer forms of explode keep the optimizer from splitting each text again in a filter.
    positions = documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("w")
    ).select("doc_id", "text_hash", "w", F.posexplode_outer("w").alias("at", "word"))
    found = None
    for block in range(blocks):
        part = prefixes.where(F.pmod("window_id", F.lit(blocks)) == block)
        length = F.size("window")
        start = F.col("at") - F.col("place")
        hits = (
            positions.join(F.broadcast(part), "word")
            .where((start >= 0) & (start + length <= F.size("w")))
            .where(F.slice("w", F.greatest(start, F.lit(0)) + 1, length) == F.col("window"))
            .select("doc_id", "text_hash", start.alias("start"), length.alias("length"), "window_id")
        )
        found = hits if found is None else found.union(hits)
    return found


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, min_percent: int = 5) -> DataFrame:
    """How much of each document is benchmark text.

    Returns one row per row of ``documents``: doc_id, text_hash, n_words, n_hit (words inside an
    occurrence of a window), items (sorted ids, as strings, of items with an occurrence),
    n_items, contaminated (hit words are at least ``min_percent`` of all, and more than none).

    Null and empty texts have no words and no hits. Rows are told apart by doc_id and text, so
    a repeated id with other text is judged by itself and repeated rows agree; a null doc_id is
    a value like any other. Items without words match nothing; an item without an id marks words
    but is not listed. Other columns are ignored.
    """
    windows = stored(item_windows(benchmark, window), "benchmark-items")
    found = stored(find_occurrences(documents.select("doc_id", "text"), windows).distinct(), "occurrences")
    end = F.col("start") + F.col("length")
    earlier = Window.partitionBy("doc_id", "text_hash").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    covered = (
        found.select("doc_id", "text_hash", "start", "length").distinct()
        .withColumn("reached", F.greatest(F.coalesce(F.max(end).over(earlier), F.lit(0)), "start"))
        .groupBy("doc_id", "text_hash")
        .agg(F.sum(F.greatest(end - F.col("reached"), F.lit(0))).alias("n_hit"))
    )
    listed = (
        found.select("doc_id", "text_hash", "window_id")
        .join(windows.select("window_id", F.col("item_id").cast("string").alias("item")), "window_id")
        .groupBy("doc_id", "text_hash")
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    hits = covered.alias("c").join(
        listed.alias("l"),
        F.col("c.doc_id").eqNullSafe(F.col("l.doc_id")) & (F.col("c.text_hash") == F.col("l.text_hash")),
        "left",
    ).select(F.col("c.doc_id").alias("hit_id"), F.col("c.text_hash").alias("hit_hash"), "n_hit", "items")
    counted = documents.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        word_count(F.col("text")).alias("n_words"),
    )
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return counted.join(
        hits, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash")), "left"
    ).select(
        "doc_id",
        "text_hash",
        "n_words",
        n_hit.alias("n_hit"),
        items.alias("items"),
        F.size(items).cast("long").alias("n_items"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias("contaminated"),
    )


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that hold too little benchmark text to count as contaminated."""
    bad = contamination(documents, benchmark).where("contaminated").select(
        F.col("doc_id").alias("bad_id"), F.col("text_hash").alias("bad_hash")
    ).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("bad_id")) & (F.xxhash64("text") == F.col("bad_hash"))
    return documents.join(bad, same, "left_anti")
