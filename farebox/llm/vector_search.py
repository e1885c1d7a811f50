"""Exact search for the vectors with the highest inner products, over an index of pivots and distances.

With one more component that brings all indexed vectors to the length of the longest one, and none
added to a query, the highest inner product is the smallest angle. Angles obey the triangle
inequality: a query at angle a to a pivot is at least ``|a - b|`` away from every vector at angle b
to that pivot, which bounds the inner product from above.

The index keys every vector by its nearest pivot and the angle to it, sorts by that key, and cuts
the order into annuli of bounded size; a pivot with most of the vectors has many of them. A search
first visits the annuli around each query's own pivot. The scores found there set what a result
must reach, and the second step visits exactly the other annuli whose bound is not below it.

Queries go to the tasks in groups of bounded size, and each group passes over the index once per
step. Pivots are fitted to a sample of bounded size; they affect the speed and never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox._udf import ship_by_value
from farebox.llm.storage import stored
from farebox.llm.vectors import packed, to_points, unpacked, usable

ship_by_value(__name__)

SCALE = 64
# Pivots are fitted to this many rows at most, those with the smallest hashes of their ids.
PIVOT_SAMPLE, PIVOTS, FIT_ROUNDS = 2**14, 256, 8
ANNULUS_ROWS = 1024
# Bytes of queries sent to every task at once, and of scores computed at once.
QUERY_BYTES, SCORE_BYTES = 2**24, 2**24
# Angles are computed to about 1e-8; bounds are widened by more than that.
SLACK = 1e-6
RESULT = "query long, query_id long, vec_id long, score long"


@dataclass(frozen=True)
class PivotIndex:
    """Annuli (pivot, near, far, ids, points), the pivots' directions, and the greatest length."""

    annuli: DataFrame
    pivots: np.ndarray
    length: float


def _directions(points: np.ndarray, length: float) -> np.ndarray:
    """Unit vectors with the component that brings every point to ``length``."""
    rest = np.sqrt(np.maximum(length**2 - (points**2).sum(axis=1), 0))
    return np.column_stack((points, rest)) / (length or 1.0)


def _fit(sample: np.ndarray, pivots: int) -> np.ndarray:
    """Directions in the middle of groups of the sample's directions."""
    chosen = sample[np.linspace(0, len(sample) - 1, min(pivots, len(sample))).astype(int)].copy()
    for _ in range(FIT_ROUNDS):
        own = (sample @ chosen.T).argmax(axis=1)
        sums = np.zeros_like(chosen)
        np.add.at(sums, own, sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        chosen = np.where(size > 0, sums / np.maximum(size, 1e-300), chosen)
    return chosen


def _key(pivots: np.ndarray, length: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = _directions(unpacked(batch.column("point"), np.int32).astype(float), length) @ pivots.T
                angle = np.arccos(np.clip(near.max(axis=1), -1, 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(near.argmax(axis=1).astype(np.int32)), pa.array(angle), *batch.columns],
                    names=["pivot", "angle", *batch.schema.names],
                )

    return key


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by pivot and angle, as annuli of at most ANNULUS_ROWS rows of one pivot."""
    for batch in batches:
        if not batch.num_rows:
            continue
        pivot, angle = batch.column("pivot").to_numpy(), batch.column("angle").to_numpy()
        starts = np.concatenate(([0], np.flatnonzero(np.diff(pivot)) + 1, [len(pivot)]))
        edges = [e for a, b in zip(starts[:-1], starts[1:], strict=True) for e in range(a, b, ANNULUS_ROWS)]
        spans = list(zip(edges, [*edges[1:], len(pivot)], strict=True))
        ids = batch.column("vec_id").to_numpy()
        points = unpacked(batch.column("point"), np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(pivot[edges]),
                pa.array(angle[edges]),
                pa.array([angle[b - 1] for _, b in spans]),
                pa.array([ids[a:b].tobytes() for a, b in spans], pa.binary()),
                pa.array([points[a:b].tobytes() for a, b in spans], pa.binary()),
            ],
            names=["pivot", "near", "far", "ids", "points"],
        )


def _points(vectors: DataFrame, column: str, scale: int) -> DataFrame:
    chosen = usable(vectors.select("vec_id", column).where("vec_id is not null"), column)
    return chosen.mapInArrow(to_points(column, scale), "vec_id long, point binary")


def build_index(vectors: DataFrame, pivots: int = PIVOTS, scale: int = SCALE, column: str = "embedding") -> PivotIndex:
    """Index all ``vectors`` (vec_id and the vector column), with components floor(``scale`` * x).

    Left out are rows without an id and null or empty vectors and those with a null, NaN or infinite
    component. Repeated rows are indexed each; further columns are ignored. Vectors of different
    lengths and components of 2^26 / ``scale`` or more are refused.
    """
    points = stored(_points(vectors, column, scale), "search-points")

    def longest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                most = (unpacked(batch.column("point"), np.int32).astype(float) ** 2).sum(axis=1).max()
                yield pa.RecordBatch.from_arrays([pa.array([most])], names=["squares"])

    squares = points.select("point").mapInArrow(longest, "squares double").agg(F.max("squares")).first()[0] or 0.0
    if squares >= 2**53:
        raise ValueError("vectors are too long for exact inner products")
    sample = points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).select("point").toArrow()
    length = float(np.sqrt(squares))
    if sample.num_rows:
        rows = unpacked(sample.column("point").combine_chunks(), np.int32).astype(float)
        directions = _fit(_directions(rows, length), pivots)
    else:
        directions = np.zeros((1, 1))
    order = ["pivot", "angle", "vec_id"]
    keyed = points.mapInArrow(_key(directions, length), "pivot int, angle double, vec_id long, point binary")
    annuli = keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _cut, "pivot int, near double, far double, ids binary, points binary"
    )
    return PivotIndex(stored(annuli, "search-index"), directions, length)


class _Best:
    """The k best candidates of each query so far: higher scores first, then smaller ids."""

    def __init__(self, reach: np.ndarray, k: int) -> None:
        self.reach, self.k = reach.copy(), k
        self.held: list[tuple[np.ndarray, ...]] = []
        self.size = self.settled = 0

    def add(self, query: np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> None:
        self.held.append((query, score, vec_id))
        self.size += len(query)
        if self.size > 2 * self.settled + 2**18:
            self.settle()

    def settle(self) -> tuple[np.ndarray, ...]:
        if not self.held:
            return np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
        query, score, vec_id = (np.concatenate(c) for c in zip(*self.held, strict=True))
        order = np.lexsort((vec_id, -score, query))
        query, score, vec_id = query[order], score[order], vec_id[order]
        starts = np.flatnonzero(np.diff(query, prepend=-1))
        rank = np.arange(len(query)) - np.repeat(starts, np.diff(starts, append=len(query)))
        last = rank == self.k - 1
        self.reach[query[last]] = np.maximum(self.reach[query[last]], score[last])
        kept = rank < self.k
        self.held = [(query[kept], score[kept], vec_id[kept])]
        self.size = self.settled = int(kept.sum())
        return self.held[0]


def _visitor(shared, first_number: int, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Score queries against the annuli of one step; without ``reach`` the step is the first one."""

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries, pivots, length, own, reach = shared.value
        sizes = np.linalg.norm(queries, axis=1)
        best = _Best(np.full(len(ids), -np.inf) if reach is None else reach, k)
        pivot, to_pivot = -1, None
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in batch.schema.names]
            for number, near, far, block_ids, block in zip(*columns, strict=True):
                if number != pivot:
                    pivot = number
                    cosine = queries @ pivots[pivot, :-1] / np.maximum(sizes, 1e-300)
                    to_pivot = np.arccos(np.clip(cosine, -1, 1))
                angle = np.maximum(np.maximum(to_pivot - far, near - to_pivot), 0)
                bound = sizes * length * (np.cos(angle) + SLACK)
                active = np.flatnonzero(((own == pivot) == (reach is None)) & (bound >= best.reach))
                vec_ids = np.frombuffer(block_ids, np.int64)
                points = np.frombuffer(block, np.int32).reshape(len(vec_ids), -1).astype(float)
                step = max(1, SCORE_BYTES // (8 * len(vec_ids)))
                for a in range(0, len(active), step):
                    some = active[a : a + step]
                    scores = queries[some] @ points.T
                    found, at = np.nonzero(scores >= best.reach[some, None])
                    other = ids[some[found]] != vec_ids[at]
                    found, at = found[other], at[other]
                    best.add(some[found], scores[found, at], vec_ids[at])
        query, score, vec_id = best.settle()
        if len(query):
            yield pa.RecordBatch.from_arrays(
                [pa.array(first_number + query), pa.array(ids[query]), pa.array(vec_id), pa.array(score.astype(np.int64))],
                names=["query", "query_id", "vec_id", "score"],
            )

    return visit


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(index: PivotIndex, queries: DataFrame, k: int, scale: int = SCALE, column: str = "embedding") -> DataFrame:
    """The ``k`` indexed vectors with the highest inner product for each row of ``queries``.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller id. Vectors with the
    query's own id are no results. Queries are treated like indexed vectors: the same rows are left
    out. A repeated query gets its results for each of its rows. There are fewer than ``k`` results
    if there are fewer vectors.
    """
    spark = queries.sparkSession
    wanted = stored(_points(queries, column, scale).withColumn("query", F.monotonically_increasing_id()), "search-queries")
    width = index.pivots.shape[1]
    # An index without rows has pivots without components.
    groups = -(-wanted.count() * width * 8 // QUERY_BYTES) if width > 1 else 0
    group = F.pmod(F.xxhash64("query"), F.lit(groups))
    found = []
    for number in range(groups):
        table = wanted.where(group == number).orderBy("query").toArrow()
        if not table.num_rows:
            continue
        ids = table.column("vec_id").to_numpy()
        points = unpacked(table.column("point").combine_chunks(), np.int32).astype(float)
        own = (points @ index.pivots[:, :-1].T).argmax(axis=1)
        parts, first = (ids, points, index.pivots, index.length, own), number << 40
        nearby = spark.sparkContext.broadcast((*parts, None))
        step = stored(index.annuli.mapInArrow(_visitor(nearby, first, k), RESULT), "search-near")
        reach = np.full(len(ids), -np.inf)
        last = _ranked(step, k).where(F.col("rank") == k).select("query", "score").toArrow()
        reach[last.column("query").to_numpy() - first] = last.column("score").to_numpy()
        others = spark.sparkContext.broadcast((*parts, reach))
        found += [step, stored(index.annuli.mapInArrow(_visitor(others, first, k), RESULT), "search-rest")]
        nearby.destroy()
        others.destroy()
    if not found:
        found = [spark.createDataFrame([], RESULT)]
    everything = found[0]
    for more in found[1:]:
        everything = everything.union(more)
    return _ranked(everything, k).select("query_id", "rank", "vec_id", "score")
