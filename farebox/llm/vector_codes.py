"""Compress vectors to short codes: every part of a vector becomes the number of a similar codebook entry.

Codebooks are learned by Lloyd's rounds over all vectors in whole numbers, so results do not depend
on how rows are dealt out. Each vector keeps, per part, its entry and the exact squared distance to
it. When an entry has not moved since, that distance still holds and only entries that did move can
be nearer; a part whose own entry moved is compared with all entries again.

A round is one pass: it writes the new state of all vectors and, beside it, each batch's sums per
entry, from which Spark adds up the next codebook. The state before it is deleted then.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox._udf import ship_by_value
from farebox.llm.storage import broadcast_if_small, stored
from farebox.llm.vectors import packed, to_points, unpacked, usable
from farebox.session import remove_folder, work_dir

ship_by_value(__name__)

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
# Distances computed at once within a batch.
AT_ONCE = 2**20


@dataclass(frozen=True)
class Codebooks:
    """``entries[p, e]`` is entry e of part p, in components multiplied by ``scale``."""

    entries: np.ndarray
    scale: int

    def sha256(self) -> str:
        """A digest of all components as decimal text, by part, entry and place."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def decode(self, code: bytes) -> np.ndarray:
        """The vector that a code stands for."""
        return np.concatenate([self.entries[p, e] for p, e in enumerate(code)]) / self.scale


def _nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point, the first one on ties, and its squared distance."""
    which, distance = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
    step = max(1, AT_ONCE // entries.size)
    for a in range(0, len(points), step):
        squares = ((points[a : a + step, None, :] - entries[None]) ** 2).sum(axis=2)
        which[a : a + step] = squares.argmin(axis=1)
        distance[a : a + step] = squares.min(axis=1)
    return which, distance


def reassign(
    points: np.ndarray, which: np.ndarray, distance: np.ndarray, before: np.ndarray, now: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest entry of ``now``, given its nearest one of ``before`` and the distance to that."""
    moved = (before != now).any(axis=1)
    which, distance = which.copy(), distance.copy()
    lost = np.flatnonzero(moved[which])
    held = np.flatnonzero(~moved[which])
    which[lost], distance[lost] = _nearest(points[lost], now)
    active = np.flatnonzero(moved)
    if len(active) and len(held):
        rival, rival_distance = _nearest(points[held], now[active])
        rival = active[rival]
        better = (rival_distance < distance[held]) | ((rival_distance == distance[held]) & (rival < which[held]))
        which[held[better]], distance[held[better]] = rival[better], rival_distance[better]
    return which, distance


def _totals(points: np.ndarray, which: np.ndarray, entries: int) -> np.ndarray:
    """Per entry, how many points it has and the sum of their components."""
    width = points.shape[1]
    out = np.zeros((entries, width + 1), np.int64)
    out[:, 0] = np.bincount(which, minlength=entries)
    for k in range(width):
        out[:, k + 1] = np.bincount(which, points[:, k], minlength=entries).astype(np.int64)
    return out


def _assigner(before: np.ndarray | None, now: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Bring each row's entries and distances to codebook ``now``; the first row of a batch carries its totals."""
    parts, entries, width = now.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = unpacked(batch.column("point"), np.int32).astype(np.int64).reshape(-1, parts, width)
            which = np.zeros((len(points), parts), np.int64)
            distance = np.zeros((len(points), parts), np.int64)
            if before is not None:
                which[:] = unpacked(batch.column("code"), np.uint8)
                distance[:] = unpacked(batch.column("distances"), np.int64)
            totals = []
            for p in range(parts):
                own = np.ascontiguousarray(points[:, p])
                if before is None:
                    which[:, p], distance[:, p] = _nearest(own, now[p])
                else:
                    which[:, p], distance[:, p] = reassign(own, which[:, p], distance[:, p], before[p], now[p])
                totals.append(_totals(own, which[:, p], entries))
            sums = pa.array([np.stack(totals).ravel(), *[None] * (len(points) - 1)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("vec_id", "label", "point")), packed(which.astype(np.uint8)), packed(distance), sums],
                names=["vec_id", "label", "point", "code", "distances", "totals"],
            )

    return assign


def _updated(state: DataFrame, book: np.ndarray) -> np.ndarray:
    """The codebook of the means, rounded down; entries without points stay."""
    sums = state.where("totals is not null").select(F.posexplode("totals")).groupBy("pos").agg(F.sum("col").alias("n"))
    parts, entries, width = book.shape
    totals = np.zeros(parts * entries * (width + 1), np.int64)
    for row in sums.collect():
        totals[row.pos] = row.n
    totals = totals.reshape(parts, entries, width + 1)
    count = totals[:, :, :1]
    return np.where(count > 0, totals[:, :, 1:] // np.maximum(count, 1), book)


def compress(
    vectors: DataFrame,
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
    column: str = "embedding",
) -> tuple[DataFrame, Codebooks]:
    """Learn codebooks from all ``vectors`` (vec_id, label and the vector column) and encode them.

    Returns vec_id, label, code (one byte per part) and error (sum of squared distances, in
    components times ``scale`` rounded down), and the codebooks. Codebooks start as the parts of the
    ``entries`` vectors with the smallest ids; there are fewer entries if there are fewer vectors.
    Null and empty vectors and those with a null, NaN or infinite component are left out. Null
    labels, ties and repeated rows are kept; null ids come after all others; further columns are
    ignored. No usable vector gives an empty result. Vectors of different lengths, a length that
    ``parts`` does not divide, and components of 2^26 / ``scale`` or more are refused.
    """
    spark = vectors.sparkSession
    kind = vectors.schema["label"].dataType.simpleString()
    chosen = usable(vectors.select("vec_id", "label", column), column)
    points = stored(chosen.mapInArrow(to_points(column, scale), f"vec_id long, label {kind}, point binary"), "vector-points")
    first = points.orderBy(F.asc_nulls_last("vec_id"), "point").limit(entries).select("point").collect()
    if not first:
        empty = points.select("vec_id", "label", F.col("point").alias("code"), F.lit(0).cast("long").alias("error"))
        return empty, Codebooks(np.zeros((parts, 0, 0), np.int64), scale)
    start = np.stack([np.frombuffer(r.point, np.int32) for r in first]).astype(np.int64)
    if start.shape[1] % parts:
        raise ValueError(f"vectors of {start.shape[1]} components do not divide into {parts} parts")
    book = np.ascontiguousarray(start.reshape(len(start), parts, -1).transpose(1, 0, 2))

    state_type = f"vec_id long, label {kind}, point binary, code binary, distances binary, totals array<long>"

    def assigned(state: DataFrame, before: np.ndarray | None, now: np.ndarray) -> tuple[DataFrame, str]:
        path = work_dir(spark, "vector-codes")
        state.mapInArrow(_assigner(before, now), state_type).write.parquet(path)
        return spark.read.schema(state_type).parquet(path), path

    state, path = assigned(points, None, book)
    for _ in range(rounds):
        better = _updated(state, book)
        if (better == book).all():
            break
        earlier = path
        state, path = assigned(state, book, better)
        remove_folder(spark, earlier)
        book = better

    def errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            error = unpacked(batch.column("distances"), np.int64).sum(axis=1) if batch.num_rows else []
            columns = [batch.column(c) for c in ("vec_id", "label", "code")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(error, pa.int64())], names=["vec_id", "label", "code", "error"])

    coded = state.select("vec_id", "label", "code", "distances").mapInArrow(
        errors, f"vec_id long, label {kind}, code binary, error long"
    )
    return coded, Codebooks(book, scale)


def with_label_errors(coded: DataFrame) -> DataFrame:
    """Add label_error, the error summed over all rows with an equal label; null labels count as equal."""
    sums = stored(coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    by_label = F.col("label").eqNullSafe(F.col("of_label"))
    return coded.join(broadcast_if_small(sums, sums.count(), 64), by_label).drop("of_label")
