"""Near-duplicate documents by MinHash with tensored banding, confirmed on full shingle sets.

A document is its set of distinct word shingles. Instead of one band of hashes per table, the
documents get ``COLLECTIONS`` small collections of ``COLLECTION_HASHES`` minhashes each, and every
*pair* of collections is a table: 18 x 3 = 54 minhashes serve 153 tables of six hashes. Two sets
that share three quarters of their shingles agree in at least two collections, and so meet in a
table, with a chance of over 99.9 %.

Documents with equal sets are one node from the start. In a bucket of up to eight nodes all pairs
are compared. In larger ones a random few of all nodes are hubs first: each is compared with every
member of its buckets that can be similar. The links join nodes to groups. From then on only
members outside a bucket's largest group are hubs there, each for all members of other groups, and
every turn takes a larger share of them: at least ``HUB_GROWTH`` times the last one, and all at once
where that makes few pairs. So every two nodes that meet are compared unless other links have already
joined them, and the many pairs within a group of near copies are mostly spared, however large it is.
Each comparison reads both whole texts.

Two texts can share many buckets, but count as a pair only in the one of the first two collections in
which they agree, so a pair is formed and compared once.

Pairs that cannot be similar are told by their sizes and parities. The parity of a set has
``64 * PARITY_WORDS`` bits, and each shingle flips one of them. Two sets differ in at least as many
shingles as their parities differ in bits, so no similar pair is passed over.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox._udf import ship_by_value
from farebox.llm.storage import broadcast_if_small, stored, stored_alone
from farebox.llm.text_arrays import grouped, mixed, run_hashes, span_hashes, utf8, word_spans

ship_by_value(__name__)

SHINGLE, MIN_PERCENT = 5, 75
COLLECTIONS, COLLECTION_HASHES = 18, 3
HUB_PARTS = 256
SMALL_BUCKET, FIRST_HUBS, HUB_GROWTH = 8, 8, 32
# A turn may take more hubs as long as their buckets hold no more pairs than this for each member.
PAIRS_PER_MEMBER = 64
PARITY_WORDS = 4
_SEEDS = mixed(np.arange(1000, 1000 + COLLECTIONS * COLLECTION_HASHES, dtype=np.uint64))
_FACTORS = mixed(_SEEDS) | np.uint64(1)
_LEFT, _RIGHT = np.triu_indices(COLLECTIONS, 1)
# A key's lowest byte is the number of its table.
_TABLE = np.arange(len(_LEFT), dtype=np.uint64)


def _shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; none for a text without words."""
    data, edges = utf8(texts)
    starts, ends, first = word_spans(data, edges)
    runs, first = run_hashes(span_hashes(data, starts, ends), first, SHINGLE)
    return [np.unique(runs[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]


def _collections(shingles: np.ndarray) -> np.ndarray:
    least = np.full(len(_SEEDS), 2**64 - 1, np.uint64)
    for k in range(0, len(shingles), 2048):
        least = np.minimum(least, ((shingles[k : k + 2048, None] ^ _SEEDS) * _FACTORS).min(axis=0))
    parts = least.reshape(COLLECTIONS, COLLECTION_HASHES)
    out = np.zeros(COLLECTIONS, np.uint64)
    for k in range(COLLECTION_HASHES):
        out = mixed(out + parts[:, k])
    return (out >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _parity(shingles: np.ndarray) -> np.ndarray:
    """Which of the parity's bits an odd number of shingles falls on."""
    bits = mixed(shingles ^ np.uint64(0xB175)) % np.uint64(64 * PARITY_WORDS)
    odd = np.bincount(bits.astype(np.int64), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in grouped(batches):
        sets = _shingle_sets(batch.column("text"))
        names = [np.array([s.sum(), mixed(s ^ np.uint64(77)).sum()], np.uint64).tobytes() if len(s) else None for s in sets]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("row"),
                batch.column("doc_id"),
                batch.column("text_hash"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(names, pa.binary()),
                pa.array([_collections(s) if len(s) else None for s in sets], pa.list_(pa.int32())),
                pa.array([_parity(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ],
            names=["row", "doc_id", "text_hash", "n_shingles", "set_id", "collections", "parity"],
        )


def _table_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One key per node and pair of collections."""
    for batch in batches:
        for k in range(0, batch.num_rows, 1000):
            part = batch.slice(k, 1000)
            values = part.column("collections").flatten().to_numpy().view(np.uint32).reshape(-1, COLLECTIONS).astype(np.uint64)
            keys = (mixed(mixed(values[:, _LEFT] + (_TABLE << np.uint64(32))) + values[:, _RIGHT]) & ~np.uint64(255)) | _TABLE
            nodes = np.repeat(part.column("node").to_numpy(), len(_LEFT))
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(nodes)], names=["key", "node"])


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key, those whose key occurs again, and whether it occurs over SMALL_BUCKET times.

    A run that reaches over a batch's end is held back until its length is known or over the limit.
    """
    keys, nodes, going = np.zeros(0, np.int64), np.zeros(0, np.int64), None

    def rows(upto: int, sizes: np.ndarray) -> pa.RecordBatch:
        size = np.repeat(sizes, sizes)[:upto]
        large = (size > SMALL_BUCKET) | (keys[:upto] == going if going is not None else False)
        kept = large | (size > 1)
        return pa.RecordBatch.from_arrays(
            [pa.array(keys[:upto][kept]), pa.array(nodes[:upto][kept]), pa.array(large[kept])], names=["key", "node", "is_large"]
        )

    for batch in batches:
        keys = np.concatenate((keys, batch.column("key").to_numpy()))
        nodes = np.concatenate((nodes, batch.column("node").to_numpy()))
        if not len(keys):
            continue
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        sizes = np.diff(starts, append=len(keys))
        known_large = sizes[-1] > SMALL_BUCKET or keys[-1] == going
        upto = len(keys) if known_large else int(starts[-1])
        yield rows(upto, sizes)
        going = int(keys[-1]) if known_large else None
        keys, nodes = keys[upto:], nodes[upto:]
    if len(keys):
        yield rows(len(keys), np.array([len(keys)]))


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose shingle sets are similar enough. Each hub's own text (b is null) precedes its pairs."""
    own = None
    for batch in grouped(batches):
        links = []
        others = batch.column("b").to_pylist()
        for hub, other, shingles in zip(batch.column("a").to_pylist(), others, _shingle_sets(batch.column("text")), strict=True):
            if other is None:
                own = shingles
                continue
            at = np.minimum(np.searchsorted(own, shingles), len(own) - 1)
            both = int((own[at] == shingles).sum())
            if 100 * both >= MIN_PERCENT * (len(own) + len(shingles) - both):
                links.append((hub, other))
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links, strict=True)], names=["a", "b"])


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The links among ``pairs`` (hub a, node b), from whole texts (node, text).

    A hub with many pairs is dealt out in up to ``HUB_PARTS`` parts, each with a copy of its text.
    """
    dealt = pairs.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(HUB_PARTS)))
    hubs = dealt.select("a", "part").distinct().withColumn("b", F.lit(None).cast("long"))
    return (
        dealt.join(texts.select(F.col("node").alias("b"), "text"), "b")
        .select("a", "part", "b", "text")
        .union(hubs.join(texts.select(F.col("node").alias("a"), "text"), "a").select("a", "part", "b", "text"))
        .repartition("a", "part")
        .sortWithinPartitions("a", "part", F.col("b").asc_nulls_first())
        .select("a", "b", "text")
        .mapInArrow(_confirm, "a long, b long")
    )


def connected(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: node, component. ``links`` has a and b.

    Alternates two steps until nothing changes: every node hands its smallest neighbour to its
    larger neighbours, then to its smaller ones. Paths shrink to stars in a logarithmic number of
    rounds, and each round writes its links to the shared folder.
    """
    links = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct(), "links")
    while True:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v").distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            large.join(lowest, "u")
            .select(F.explode(F.array(F.struct("v", "m"), F.struct(F.col("u").alias("v"), "m"))).alias("e"))
            .select(F.col("e.v").alias("u"), F.col("e.m").alias("v"))
            .where("u > v")
            .distinct()
        )
        links = stored(small, "links")
        # Done when every node has one link to a node that has none itself.
        roots = links.select(F.col("v").alias("u")).distinct()
        if links.select("u").union(roots).groupBy("u").count().where("count > 1").isEmpty():
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots.select("u", "u"))


def _linked_nodes(nodes: DataFrame, documents: DataFrame) -> DataFrame | None:
    """The groups of similar nodes: node, component; None if no two nodes meet in a bucket.

    ``nodes`` has node, doc_id, text_hash, n_shingles, collections and parity, one row per distinct set.
    """
    keys = nodes.select("node", "collections").mapInArrow(_table_keys, "key long, node long")
    members = stored(
        keys.repartition("key").sortWithinPartitions("key").mapInArrow(_met, "key long, node long, is_large boolean"), "buckets"
    )
    if members.isEmpty():
        return None
    wanted = stored(
        nodes.join(members.select("node").distinct(), "node").select(
            "node", F.col("doc_id").alias("node_doc"), F.col("text_hash").alias("node_text")
        ),
        "bucket-nodes",
    )
    # Most texts meet no other; sending the list of those that do leaves the rest where they are.
    same = F.col("doc_id").eqNullSafe(F.col("node_doc")) & (F.xxhash64("text") == F.col("node_text"))
    texts = stored(documents.join(broadcast_if_small(wanted, wanted.count(), 64), same).select("node", "text"), "bucket-texts", "zstd")
    members = stored(members.join(nodes.select("node", "n_shingles", "parity", "collections"), "node"), "bucket-members")
    small, large = members.where("not is_large"), members.where("is_large")
    # The first turn has about FIRST_HUBS hubs in the largest bucket, the last one takes all nodes.
    share = FIRST_HUBS / (large.groupBy("key").count().agg(F.max("count")).first()[0] or FIRST_HUBS)
    alone = large.withColumn("component", F.col("node"))
    no_group = F.lit(-1).cast("long").alias("largest")
    pairs = _all_pairs(small).union(_hub_pairs(alone, alone.where(_in_share(share)).select("*", no_group), share))
    links = stored(confirmed(pairs, texts), "confirmed")
    while True:
        groups = connected(links)
        if share >= 1:
            return groups
        of_nodes = wanted.select("node").join(groups, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
        named = stored(large.join(of_nodes, "node"), "bucket-groups")
        buckets = stored(_open_buckets(named), "open-buckets")
        n_members, n_pairs = buckets.agg(F.sum("members"), F.sum(F.col("members") * F.col("outside").cast("double"))).first()
        if not n_members:
            return groups
        share = max(share * HUB_GROWTH, PAIRS_PER_MEMBER * n_members / n_pairs)
        # Another turn would go through these hubs' pairs again, so over half of the nodes means all.
        share = 1.0 if share > 0.5 else share
        hubs = named.where(_in_share(share)).join(buckets.select("key", "largest"), "key").where("component <> largest")
        found = stored(confirmed(_hub_pairs(named, hubs, share), texts), "confirmed")
        # The groups so far are stars; starting from them takes fewer rounds than from all links.
        links = groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(found)


def _in_share(share: float) -> Column:
    """Whether a node is among a random ``share`` of all; larger shares hold the smaller ones."""
    return F.pmod(F.xxhash64("node"), F.lit(2**30)) < F.lit(math.ceil(min(share, 1.0) * 2**30))


def _open_buckets(members: DataFrame) -> DataFrame:
    """The buckets with several groups: key, members, largest (the group with most members), outside (members not in it)."""
    sizes = members.groupBy("key", "component").agg(F.count("*").alias("n"))
    return (
        sizes.groupBy("key")
        .agg(F.sum("n").alias("members"), F.max(F.struct("n", "component")).alias("top"))
        .select("key", "members", F.col("top.component").alias("largest"), (F.col("members") - F.col("top.n")).alias("outside"))
        .where("outside > 0")
    )


def _can_be_similar() -> Column:
    """False only for pairs (a, node) whose sizes or parities rule out that they are similar enough."""
    sizes = F.least("n_shingles", "size_a") * 100 >= F.greatest("n_shingles", "size_a") * MIN_PERCENT
    flipped = sum(F.bit_count(F.col("parity")[k].bitwiseXOR(F.col("parity_a")[k])) for k in range(PARITY_WORDS))
    return sizes & (flipped * (100 + MIN_PERCENT) <= (F.col("n_shingles") + F.col("size_a")) * (100 - MIN_PERCENT))


def _meet_here_first() -> Column:
    """Whether the bucket's two collections are the first two in which the pair agrees."""
    agree = sum(
        F.shiftleft((F.col("collections")[k] == F.col("collections_a")[k]).cast("int"), k) for k in range(COLLECTIONS)
    )
    table = (F.col("key").bitwiseAND(F.lit(255)) + 1).cast("int")
    own = [(1 << int(i)) | (1 << int(j)) for i, j in zip(_LEFT, _RIGHT, strict=True)]
    upto = [(2 << int(j)) - 1 for j in _RIGHT]
    return agree.bitwiseAND(F.element_at(F.lit(upto), table)) == F.element_at(F.lit(own), table)


def _as_a(members: DataFrame, *columns: Column) -> DataFrame:
    renamed = {"node": "a", "n_shingles": "size_a", "parity": "parity_a", "collections": "collections_a"}
    return members.select("key", *[F.col(old).alias(new) for old, new in renamed.items()], *columns)


def _all_pairs(members: DataFrame) -> DataFrame:
    """Every pair that meets in a bucket and can be similar: a and b."""
    pairs = members.join(_as_a(members), "key").where((F.col("a") < F.col("node")) & _can_be_similar() & _meet_here_first())
    return pairs.select("a", F.col("node").alias("b"))


def _hub_pairs(members: DataFrame, hubs: DataFrame, share: float) -> DataFrame:
    """Every pair of a hub (a) and a node (b) of another group that meet in a bucket and can be similar.

    ``hubs`` are the ``members`` of the share outside their bucket's ``largest`` group.
    """
    hubs = _as_a(hubs, F.col("component").alias("component_a"), F.col("largest"))
    # Two hubs are one pair, not two.
    is_hub = _in_share(share) & (F.col("component") != F.col("largest"))
    apart = F.col("component") != F.col("component_a")
    once = ~is_hub | (F.col("a") < F.col("node"))
    pairs = members.join(hubs, "key").where(apart & once & _can_be_similar() & _meet_here_first())
    return pairs.select("a", F.col("node").alias("b"))


def _grouped_rows(documents: DataFrame) -> DataFrame:
    """The group of each row of ``documents`` (row, doc_id, text): component, and its smallest doc_id as least_id.

    Both are null for texts without words.
    """
    source = documents.select("doc_id", "text")
    sketches = stored(
        documents.select("row", "doc_id", "text").withColumn("text_hash", F.xxhash64("text")).mapInArrow(
            _sketch, "row long, doc_id long, text_hash long, n_shingles long, set_id binary, collections array<int>, parity array<long>"
        ),
        "sketches",
    )
    one = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "n_shingles", "collections", "parity"))
    nodes = stored(
        sketches.where("set_id is not null").groupBy("set_id").agg(one.alias("one"))
        .select("set_id", "one.*", F.monotonically_increasing_id().alias("node")),
        "nodes",
    )
    groups = _linked_nodes(nodes, source)
    named = nodes.select("set_id", "node", "doc_id")
    if groups is None:
        named = named.select("set_id", F.col("node").alias("component"), F.col("doc_id").alias("least_id"))
    else:
        named = named.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
        least = named.groupBy("component").agg(F.min("doc_id").alias("least_id"))
        named = named.join(least, "component").select("set_id", "component", "least_id")
    return sketches.join(named, "set_id", "left").select("row", "doc_id", "text_hash", "n_shingles", "component", "least_id")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents whose shingle sets overlap by at least 75 %, directly or over others.

    Returns one row per row of ``documents``: doc_id, text_hash, n_shingles, component_id (the
    smallest doc_id of the group) and kept (whether it is that document). Texts with fewer than
    five words are one shingle; null texts and texts without words have none and are alone.
    Repeated rows are in one group and get equal results; a row with a null id reports its group's
    smallest id, null if there is none, and is kept only then. Other columns are ignored.
    """
    rows = _grouped_rows(documents.select("doc_id", "text", F.monotonically_increasing_id().alias("row")))
    component = F.coalesce("least_id", "doc_id")
    return rows.select(
        "doc_id", "text_hash", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One row of each group of near duplicates, with the group's smallest id, and all texts without words."""
    number = "near_duplicates_row"
    numbered = stored(documents.withColumn(number, F.monotonically_increasing_id()), "numbered-documents", "zstd")

    def left_out() -> DataFrame:
        rows = _grouped_rows(numbered.select(F.col(number).alias("row"), "doc_id", "text"))
        first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
        grouped_rows = rows.where("component is not null")
        chosen = grouped_rows.groupBy("component").agg(first.alias("first")).select("first.row")
        return grouped_rows.select("row").join(chosen, "row", "left_anti").withColumnRenamed("row", number)

    # Few rows are left out, so their list can go to the texts instead of the texts to it.
    dropped = stored_alone(left_out, "left-out-rows")
    return numbered.join(broadcast_if_small(dropped, dropped.count(), 32), number, "left_anti").drop(number)
