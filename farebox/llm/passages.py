"""Remove passages that occur more than once in a corpus, from a sparse enhanced suffix array.

A passage is a string of ``LENGTH`` bytes. Sorting every suffix of a corpus would move many times
its size, so one suffix is kept for each stretch of neighbouring strings: the position of the
smallest rolling hash inside a string, its *anchor*. Equal strings have equal anchors at equal
offsets, so only suffixes whose anchors agree have to meet.

Each anchor has a surrounding: all the strings that chose it, end to end. Equal surroundings are
counted and collapsed first; all of their bytes repeat. Where surroundings of one anchor differ,
they are sorted as a suffix array from the anchor on, and a stack scan over the common prefixes
builds the interval tree. Inside each interval the members are compared to the left: those whose
left extension and common prefix together reach ``LENGTH`` bytes form a repeat, with all of its
occurrences and not just neighbours in the array.

An anchor with more than ``MOST_TOGETHER`` different surroundings is not gathered in a task: its
strings are counted one by one in a distributed aggregate.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox._udf import ship_by_value
from farebox.llm.storage import stored
from farebox.llm.text_arrays import _BYTE_CODE, _POWERS, grouped, mixed, utf8

ship_by_value(__name__)

LENGTH, GRAM = 400, 48
MOST_TOGETHER = 20_000
PIECE = 2**20


def _prefix_sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * _POWERS[: len(data)], out=sums[1:])
    return sums


def _hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mixed((sums[ends] - sums[starts]) * _POWERS[PIECE - starts])


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    padded = np.full(-(-len(values) // width) * width, values.max(), values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def _anchors(data: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Of one text: for each anchor its hash, surrounding's hash, first string, position and last string."""
    found = []
    for origin in range(0, max(1, len(data) - length + 1), PIECE - length + 1):
        part = data[origin : origin + PIECE]
        if len(part) < length:
            continue
        sums = _prefix_sums(part)
        at = np.arange(len(part) - gram + 1)
        grams = _hashes(sums, at, at + gram)
        # The place fills the low bits, so that of equal hashes the last one in a string counts.
        ranked = (grams & ~np.uint64(PIECE - 1)) | (PIECE - 1 - at).astype(np.uint64)
        anchor = PIECE - 1 - (_sliding_min(ranked, length - gram + 1) & np.uint64(PIECE - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        last = np.append(first[1:], len(anchor)) - 1
        place = anchor[first]
        around = mixed(_hashes(sums, first, last + length) + (place - first).astype(np.uint64))
        found.append((grams[place], around, first + origin, place + origin, last + origin))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True)) if found else ()


def _find_anchors(length: int, gram: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "text_hash", "anchor", "around", "first", "place", "last"]
        for batch in grouped(batches):
            data, edges = utf8(batch.column("text"))
            rows, columns = [], []
            for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                if own := _anchors(data[a:b], length, gram):
                    columns.append(own)
                    rows.append(np.full(len(own[0]), i))
            if rows:
                take = pa.array(np.concatenate(rows))
                arrays = [np.concatenate(c).astype(np.int64) if k > 1 else np.concatenate(c).view(np.int64) for k, c in enumerate(zip(*columns, strict=True))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(take), batch.column("text_hash").take(take), *map(pa.array, arrays)], names=names
                )

    return find


def _cut_surroundings(length: int):
    """Cut the wanted surroundings out of each text, as what is left of the anchor (reversed) and right of it."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in grouped(batches):
            rows = []
            for text, doc_id, text_hash, wanted in zip(*(batch.column(c).to_pylist() for c in ("text", "doc_id", "text_hash", "wanted")), strict=True):
                data = text.encode()
                for w in wanted:
                    first, place, last = w["first"], w["place"], w["last"]
                    rows.append((w["anchor"], w["many"], doc_id, text_hash, place, data[first:place][::-1], data[place : last + length]))
            if rows:
                kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                    names=["anchor", "many", "doc_id", "text_hash", "place", "before", "after"],
                )

    return cut


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle)
    return low


def prefix_intervals(common: list[int]) -> Iterator[tuple[int, int, int]]:
    """The intervals of a suffix array, deepest first: length of the common prefix, first and last place.

    ``common[i]`` is the common prefix of suffixes i and i + 1.
    """
    stack: list[tuple[int, int]] = []
    for i, depth in enumerate([*common, 0]):
        first = i
        while stack and stack[-1][0] > depth:
            deeper, first = stack.pop()
            yield deeper, first, i
        if depth and (not stack or stack[-1][0] < depth):
            stack.append((depth, first))


def repeats_around(befores: list[bytes], afters: list[bytes], length: int) -> Iterator[tuple[int, int, int]]:
    """Repeats of at least ``length`` bytes over an anchor: member, bytes before and bytes after the anchor."""
    order = sorted(range(len(afters)), key=afters.__getitem__)
    common = [_common(afters[a], afters[b]) for a, b in zip(order, order[1:], strict=False)]
    for depth, first, last in prefix_intervals(common):
        members = sorted(order[first : last + 1], key=befores.__getitem__)
        shared = [_common(befores[a], befores[b]) for a, b in zip(members, members[1:], strict=False)]
        for member, left, right in zip(members, [0, *shared], [*shared, 0], strict=True):
            if max(left, right) + depth >= length:
                yield member, max(left, right), depth


def _scan_groups(length: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(batch.column(c).to_pylist() for c in ("anchor", "doc_id", "text_hash", "place", "before", "after")), strict=True)

        found = []
        for _, group in groupby(rows(), key=lambda r: r[0]):
            _, docs, hashes, places, befores, afters = zip(*group, strict=True)
            found += [(docs[m], hashes[m], places[m] - left, places[m] + right) for m, left, right in repeats_around(befores, afters, length)]
            if len(found) > 10_000:
                yield _spans(found)
                found = []
        if found:
            yield _spans(found)

    return scan


def _spans(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=["doc_id", "text_hash", "start", "stop"])


def _each_string(length: int):
    """A hash for each string of the surroundings of very common anchors."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text_hash, place, before, after in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text_hash", "place", "before", "after")), strict=True):
                sums = _prefix_sums(np.frombuffer(before[::-1] + after, np.uint8))
                at = np.arange(len(sums) - length)
                n = len(at)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_hashes(sums, at, at + length).view(np.int64)), pa.array([doc_id] * n, pa.int64()), pa.array([text_hash] * n), pa.array(at + place - len(before))],
                    names=["string", "doc_id", "text_hash", "start"],
                )

    return each


SPANS = "doc_id long, text_hash long, start long, stop long"


def repeated_spans(documents: DataFrame, length: int = LENGTH, gram: int = GRAM, most_together: int = MOST_TOGETHER) -> DataFrame:
    """Spans of bytes covered by strings of ``length`` bytes that occur more than once.

    ``documents`` has doc_id, text_hash and text, without null texts. Spans may overlap.
    """
    kinds = "doc_id long, text_hash long, anchor long, around long, first long, place long, last long"
    anchors = stored(documents.mapInArrow(_find_anchors(length, gram), kinds), "anchors")
    one = F.min(F.struct("doc_id", "text_hash", "first", "place", "last")).alias("one")
    kinds_of = stored(anchors.groupBy("anchor", "around").agg(F.count("*").alias("copies"), one), "surroundings")
    repeated = kinds_of.where("copies > 1").select("anchor", "around")
    whole = anchors.join(repeated, ["anchor", "around"], "left_semi").select(
        "doc_id", "text_hash", F.col("first").alias("start"), (F.col("last") + length).alias("stop")
    )
    differing = kinds_of.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    wanted = (
        kinds_of.join(differing, "anchor")
        .select("anchor", (F.col("n") > most_together).alias("many"), "one.*")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_list(F.struct("anchor", "many", "first", "place", "last")).alias("wanted"))
        .select(F.col("doc_id").alias("w_id"), F.col("text_hash").alias("w_hash"), "wanted")
    )
    same = F.col("doc_id").eqNullSafe(F.col("w_id")) & (F.col("text_hash") == F.col("w_hash"))
    cut = stored(
        documents.join(wanted, same)
        .select("doc_id", "text_hash", "text", "wanted")
        .mapInArrow(
            _cut_surroundings(length),
            "anchor long, many boolean, doc_id long, text_hash long, place long, before binary, after binary",
        ),
        "differing-surroundings",
    )
    partly = (
        cut.where("not many").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_scan_groups(length), SPANS)
    )
    strings = cut.where("many").mapInArrow(_each_string(length), "string long, doc_id long, text_hash long, start long")
    common = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    counted = strings.join(common, "string", "left_semi").select("doc_id", "text_hash", "start", (F.col("start") + length).alias("stop"))
    return whole.union(partly).union(counted)


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in grouped(batches):
        removed, spans_left, kept = [], [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            data, at, parts, n, runs = (text or "").encode(), 0, [], 0, 0
            for start, stop in sorted((s["start"], s["stop"]) for s in spans or []):
                if start > at or not runs:
                    parts.append(data[at:start])
                    runs += 1
                    at = start
                if stop > at:
                    n += stop - at
                    at = stop
            parts.append(data[at:])
            removed.append(n)
            spans_left.append(runs)
            kept.append(b"".join(parts))
        carried = [c for c in batch.schema.names if c not in ("text", "spans")]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in carried), pa.array(removed, pa.int64()), pa.array(spans_left, pa.int64()), pa.array(kept, pa.binary())],
            names=[*carried, "n_removed", "n_spans", "kept_bytes"],
        )


def without_repeats(documents: DataFrame, length: int = LENGTH, gram: int = GRAM, most_together: int = MOST_TOGETHER) -> DataFrame:
    """Cut every byte out of the texts that lies in a string of ``length`` bytes found elsewhere too.

    Elsewhere means any other start, in the same text or another; strings never span two texts
    and are judged on the input. Returns one row per row of ``documents``: doc_id, n_bytes,
    n_removed, n_spans (separate runs removed) and kept_bytes (binary, as a cut can fall inside
    a character). Null texts count as empty. Repeated rows are copies of each other and lose the
    same bytes; rows are told apart by doc_id and text. Other columns are ignored.
    """
    source = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    spans = (
        repeated_spans(source.where(F.octet_length("text") >= length), length, gram, most_together)
        .distinct()
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
        .select(F.col("doc_id").alias("s_id"), F.col("text_hash").alias("s_hash"), "spans")
    )
    same = F.col("doc_id").eqNullSafe(F.col("s_id")) & (F.col("text_hash") == F.col("s_hash"))
    sized = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return source.join(spans, same, "left").select("doc_id", sized, "text", "spans").mapInArrow(
        _without_spans, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_bytes binary"
    )


def digest(kept: DataFrame) -> DataFrame:
    """Replace kept_bytes by its SHA-256 in lower-case hex."""
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
