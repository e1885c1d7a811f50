"""The prefix trie of conversations: which openings they share, and what sharing them would save.

Every distinct sequence of first turns is a node. The trie is built by cutting conversations in
half, and the halves again, down to single turns. Two things pass over each cut:

* down: the name of a cut prefix, a 128-bit hash of the turns above the cut, goes to every turn below
  it. A turn's names from all its cuts together name its whole prefix, and equal names are one node.
* up: the totals of the turns below a cut are grafted onto every turn above it, so each turn gets what
  its conversation adds to the subtree there, and a node gets the sum over its members.

All cuts of all sizes are handled side by side, in two aggregations and a join for either direction.
A turn takes part in at most one cut of each size, and no task needs a whole conversation.
So that nothing counts twice, a node's values stand at its smallest member's turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox._udf import ship_by_value
from farebox.llm.storage import stored

ship_by_value(__name__)

# Member ids joined in one piece of text before a node's digest is taken.
PIECE_IDS = 2**16


@dataclass(frozen=True)
class PrefixTrie:
    """``nodes`` has a row per node; ``ends`` a row per conversation with the node at which it ends.

    A node is named by its smallest member and its depth. ``nodes``: conv_id, depth, parent_conv_id,
    n_convs, n_children, n_leaves, saved_tokens. ``ends``: conv_id, depth, member.
    """

    nodes: DataFrame
    ends: DataFrame


def ordered_turns(turns: DataFrame) -> DataFrame:
    """conv_id, depth (from 1), n_turns, first_hash, second_hash and cost of each turn, without its text.

    Rows are numbered over the whole order of (conversation, turn), in which a conversation may
    span many partitions, and count from its first row.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    slim = turns.where("conv_id is not null").select(
        "conv_id",
        "turn",
        F.xxhash64(role, text).alias("first_hash"),
        F.xxhash64(F.lit(1), text, role).alias("second_hash"),
        F.octet_length(text).cast("long").alias("cost"),
    )
    order = ["conv_id", F.asc_nulls_first("turn"), "first_hash", "second_hash"]
    rows = stored(
        slim.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row_no", F.monotonically_increasing_id()),
        "ordered-turns",
    )
    # A conversation has a stretch in each partition that it spans.
    part = F.shiftright("row_no", 33).alias("part")
    stretches = rows.groupBy("conv_id", part).agg(F.min("row_no").alias("start"), F.count("*").alias("n"))
    own = Window.partitionBy("conv_id")
    earlier = own.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    places = stretches.select(
        "conv_id", "part", "start", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("skipped"), F.sum("n").over(own).alias("n_turns")
    )
    return (
        rows.withColumn("part", part)
        .join(places, ["conv_id", "part"])
        .select("conv_id", (F.col("skipped") + F.col("row_no") - F.col("start") + 1).alias("depth"), "n_turns", "first_hash", "second_hash", "cost")
    )


def _sizes(longest: Column) -> Column:
    """The sizes of halves, as powers of two, that cuts up to a depth can have."""
    return F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.log2(longest + 1)).cast("int")))


def over_cuts(rows: DataFrame, down: bool, totals: dict[str, Column], combine) -> DataFrame:
    """Per turn, ``totals`` combined over it and all turns above it (``down``) or below it.

    ``rows`` has conv_id, depth (from 0) and n_turns (the conversation's greatest depth). For each size
    2^k, a conversation falls into stretches of that size, and each two that lie in one stretch
    of twice the size are the halves of a cut. The totals of the one half go to all turns of the other.
    """
    stretch = F.expr("shiftright(depth, size)")
    is_lower = stretch % 2 == 1
    values = {name: value.alias(name) for name, value in totals.items()}
    sized = rows.withColumn("size", F.explode(_sizes(F.col("n_turns"))))
    reaches_below = F.expr("shiftleft(shiftright(depth, size) + 1, size)") <= F.col("n_turns")
    giving = sized.where(~is_lower & reaches_below if down else is_lower)
    halves = (
        giving.groupBy("conv_id", "size", F.expr("shiftright(depth, size + 1)").alias("cut"))
        .agg(*[combine(value).alias(name) for name, value in values.items()])
    )
    taking = sized.where(is_lower if down else ~is_lower & reaches_below)
    taken = taking.select("conv_id", "depth", "size", F.expr("shiftright(depth, size + 1)").alias("cut")).join(
        halves, ["conv_id", "size", "cut"]
    )
    own = rows.select("conv_id", "depth", *values.values())
    return (
        own.unionByName(taken.select("conv_id", "depth", *values))
        .groupBy("conv_id", "depth")
        .agg(*[combine(F.col(name)).alias(name) for name in values])
    )


def build(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """Build the trie of ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) adds those without any turn; they are members of the root alone.
    Turns go by ``turn``, null first; equal ones have a fixed order. A null role or text counts as
    empty, repeated rows are turns of their own, rows without a conversation are left out, and
    further columns are ignored. saved_tokens counts bytes of text: for every node of a subtree, those of
    its last turn once per member but the first. Without conversations there are no nodes.
    """
    placed = ordered_turns(turns)
    # The root is a turn of depth 0 that every conversation starts with.
    roots = placed.where("depth = 1").select("conv_id", "n_turns")
    if conversations is not None:
        known = conversations.select("conv_id", F.lit(0).cast("long").alias("n_turns")).where("conv_id is not null")
        roots = roots.unionByName(known).groupBy("conv_id").agg(F.max("n_turns").alias("n_turns"))
    no_hash = F.lit(0).cast("long")
    top = roots.select("conv_id", no_hash.alias("depth"), "n_turns", no_hash.alias("first_hash"), no_hash.alias("second_hash"), no_hash.alias("cost"))
    rows = stored(placed.unionByName(top), "trie-turns")

    # A turn's hashes also depend on its depth, so the order in which they are combined does not matter.
    at_depth = {c: F.xxhash64("depth", c) for c in ("first_hash", "second_hash")}
    names = over_cuts(rows, True, at_depth, F.bit_xor)
    named = rows.drop("first_hash", "second_hash").join(names, ["conv_id", "depth"])
    prefix = ["depth", "first_hash", "second_hash"]
    named = stored(named, "trie-prefixes")
    shared = named.groupBy(*prefix).agg(
        F.min("conv_id").alias("node"), F.count("*").alias("n_convs"), F.max("n_turns").alias("deepest")
    )
    members = stored(
        named.join(shared, prefix).select("conv_id", "depth", "n_turns", "cost", "node", "n_convs", "deepest"), "trie-members"
    )

    stands_here = F.col("conv_id") == F.col("node")
    below = over_cuts(
        members,
        False,
        {
            "n_leaves": F.when(stands_here & (F.col("deepest") == F.col("depth")), 1).otherwise(0).cast("long"),
            "saved_tokens": F.when(stands_here, (F.col("n_convs") - 1) * F.col("cost")).otherwise(0),
        },
        F.sum,
    )
    # What a turn tells the one before it, and the one after it, about their nodes.
    child = members.select("conv_id", (F.col("depth") - 1).alias("depth"), stands_here.cast("long").alias("n_children"))
    parent = members.where("depth < n_turns").select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    nodes = (
        members.select("conv_id", "depth", "node", "n_convs")
        .join(below, ["conv_id", "depth"])
        .join(child, ["conv_id", "depth"], "left")
        .join(parent, ["conv_id", "depth"], "left")
        .groupBy("node", "depth")
        .agg(
            F.min("parent").alias("parent_conv_id"),
            F.count("*").alias("n_convs"),
            F.coalesce(F.sum("n_children"), F.lit(0)).alias("n_children"),
            F.sum("n_leaves").alias("n_leaves"),
            F.sum("saved_tokens").alias("saved_tokens"),
        )
        .withColumnRenamed("node", "conv_id")
    )
    ends = members.where("depth = n_turns").select(F.col("node").alias("conv_id"), "depth", F.col("conv_id").alias("member"))
    return PrefixTrie(nodes, ends)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the members of each node in sorted rows to pieces of text of at most PIECE_IDS ids."""
    node, ids = None, []

    def piece() -> pa.RecordBatch:
        values = [[node[0]], [node[1]], [ids[0]], [",".join(map(str, ids))]]
        return pa.RecordBatch.from_arrays([pa.array(v) for v in values], names=["conv_id", "depth", "first", "piece"])

    for batch in batches:
        for *key, member in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "member")), strict=True):
            if ids and (key != node or len(ids) == PIECE_IDS):
                yield piece()
                ids = []
            node = key
            ids.append(member)
    if ids:
        yield piece()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's pieces in sorted rows; only one piece is held at a time."""
    node, digest, done = None, hashlib.sha256(), []
    for batch in batches:
        for *key, piece in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "piece")), strict=True):
            if key != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(piece.encode())
        yield _digest_rows(done)
        done = []
    yield _digest_rows([(*node, digest.hexdigest())] if node else [])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    kinds = {"conv_id": pa.int64(), "depth": pa.int64(), "ends_sha256": pa.string()}
    return pa.RecordBatch.from_arrays(
        [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())], names=list(kinds)
    )


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """The nodes with ends_sha256, the digest of the ids that end there: ascending, joined by commas."""
    order = ["conv_id", "depth", "member"]
    pieces = trie.ends.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _pieces, "conv_id long, depth long, first long, piece string"
    )
    digests = (
        pieces.repartition("conv_id", "depth")
        .sortWithinPartitions("conv_id", "depth", "first")
        .select("conv_id", "depth", "piece")
        .mapInArrow(_digests, "conv_id long, depth long, ends_sha256 string")
    )
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    return trie.nodes.join(digests, ["conv_id", "depth"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nothing))
