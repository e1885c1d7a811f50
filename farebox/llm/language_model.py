"""Score texts with a bigram model whose counts live in a log-frequency Bloom filter.

The filter counts all training texts: words, and pairs of neighbouring words. It holds no n-gram
and no number. An n-gram counted c times is inserted once for each step of ``sqrt(2)`` from 1 up to
c, each time together with the step's number; asking for step 0, 1, 2 ... until the filter says no
gives the count back to within a step.

The filter grows with the corpus and keeps every count. It is built in segments, each for a range of
hashes and as large as its n-grams need, so counting and filling take one shuffle. Every block of
segments is broadcast, and a task loads them in turn for each stretch of its texts: texts are read
once, and a task holds one block at a time.

A word's probability after another is ``(c(pair) + PRIOR * p(word)) / (c(before) + PRIOR)``. Words
outside the filter share the probability that words counted once have in training.

The plain unigram score next to it uses exact counts: frequent words from a table of bounded
size in every task, all others by a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox._udf import ship_by_value
from farebox.llm.storage import in_turn, stored
from farebox.llm.text_arrays import grouped, mixed, span_hashes, sums_by_text, utf8, word_spans

ship_by_value(__name__)

MOST_FREQUENT_WORDS = 2**20
# Training text for each segment. Segments take about a quarter of that, so a block takes about 64 MB.
SEGMENT_TEXT = 2**18
BLOCK_SEGMENTS = 2**10
BITS_PER_INSERTION, PROBES = 12, 4
# Each time a task goes through the blocks, it looks up texts of about this many bytes.
TURN_BYTES = 2**24
STEP = math.sqrt(2)
PRIOR = 20.0
END = np.uint64(0xE0D)
START = np.uint64(0x57A27)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts, each text's words and then its end; where each text starts."""
    data, edges = utf8(texts)
    starts, ends, first = word_spans(data, edges)
    at = first + np.arange(len(first))
    tokens = np.full(at[-1], END, np.uint64)
    inside = np.ones(at[-1], bool)
    inside[at[1:] - 1] = False
    tokens[inside] = span_hashes(data, starts, ends)
    return tokens, at


def _pairs(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each token and its predecessor (a start mark for the first of a text)."""
    before = np.roll(tokens, 1)
    before[first[:-1]] = START
    return mixed(before * np.uint64(3) + tokens)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word and each pair occurs in the texts of a task, added up in parts."""
    held: dict[bool, list[np.ndarray]] = {True: [], False: []}

    def added() -> Iterator[pa.RecordBatch]:
        for is_word, hashes in held.items():
            grams, n = np.unique(np.concatenate(hashes), return_counts=True)
            hashes.clear()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(grams), is_word)), pa.array(grams.view(np.int64)), pa.array(n)], names=["is_word", "gram", "n"]
            )

    for batch in grouped(batches):
        tokens, first = _tokens(batch.column("text"))
        held[True].append(tokens)
        held[False].append(_pairs(tokens, first))
        if sum(map(len, held[True])) > 4_000_000:
            yield from added()
    if held[True]:
        yield from added()


def _steps(count):
    """How many steps of the scale a count reaches."""
    return F.floor(F.log(count) / F.lit(math.log(STEP)) + 1e-9) + 1


def _count_at(steps: np.ndarray) -> np.ndarray:
    """The middle of the counts that reach just so many steps; the lowest are known to the unit."""
    low = STEP ** (steps.astype(np.int64) - 1.0)
    least = np.ceil(low - 1e-9)
    return np.where(steps > 0, (least + np.maximum(np.floor(low * STEP - 1e-9), least)) / 2, 0.0)


def _slots(entries: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
    """Where each entry's bits are in a segment of so many bits, one row per entry."""
    hashes = mixed(entries)[:, None]
    stride = (hashes << np.uint64(32)) | (hashes >> np.uint64(32)) | np.uint64(1)
    places = (hashes + np.arange(PROBES, dtype=np.uint64) * stride) >> np.uint64(32)
    return ((places * np.asarray(bits, np.uint64).reshape(-1, 1)) >> np.uint64(32)).astype(np.int64)


def _segment(grams: np.ndarray, segments: int) -> np.ndarray:
    """The segment of each n-gram; it rises with the hash."""
    return (((grams >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)).astype(np.int64)


def _segment_column(segments: int) -> Column:
    return F.shiftrightunsigned(F.shiftrightunsigned("gram", 32) * F.lit(segments).cast("long"), 32)


def _at_step(grams: np.ndarray, step: np.ndarray | int) -> np.ndarray:
    return grams + np.asarray(step, np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def _fill(group: pa.Table) -> pa.Table:
    """Add up a segment's counts; returns its bits, and the exact counts of its words."""
    held, first, number = np.unique(group.column("gram").to_numpy().view(np.uint64), return_index=True, return_inverse=True)
    n = np.bincount(number, group.column("n").to_numpy()).astype(np.int64)
    steps = np.floor(np.log(n) / math.log(STEP) + 1e-9).astype(np.int64) + 1
    grams = np.repeat(held, steps)
    number = np.arange(len(grams)) - np.repeat(np.cumsum(steps) - steps, steps)
    bits = np.zeros((len(grams) * BITS_PER_INSERTION // 8 + 1) * 8, np.uint8)
    bits[_slots(_at_step(grams, number), len(bits)).ravel()] = 1
    is_word = group.column("is_word").to_numpy()[first]
    words = pa.StructArray.from_arrays([pa.array(held[is_word].view(np.int64)), pa.array(n[is_word])], names=["gram", "n"])
    return pa.table(
        {
            "segment": group.column("segment")[:1],
            "bits": pa.array([np.packbits(bits).tobytes()], pa.binary()),
            "words": pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words),
        }
    )


@dataclass(frozen=True)
class Block:
    """The filter's segments from number ``start`` on; segment ``start + i`` has bytes edges[i] to edges[i + 1]."""

    bits: np.ndarray
    edges: np.ndarray
    start: int

    def steps(self, grams: np.ndarray, segment: np.ndarray) -> np.ndarray:
        """The steps that the counts of n-grams in these segments reach; 0 for those never seen."""
        offset, size = self.edges[segment - self.start] * 8, np.diff(self.edges)[segment - self.start] * 8
        reached = np.zeros(len(grams), np.uint8)
        left = np.flatnonzero(size)
        step = 0
        while len(left):
            slots = _slots(_at_step(grams[left], step), size[left]) + offset[left, None]
            left = left[((self.bits[slots >> 3] >> (7 - (slots & 7))) & 1).all(axis=1)]
            step += 1
            reached[left] = step
        return reached


@dataclass(frozen=True)
class TextModel:
    """The stored filter (segment, bits), totals, and exact counts of the most frequent words."""

    filled: DataFrame | None
    segments: int
    n_tokens: int
    n_distinct: int
    n_once: int
    words: np.ndarray
    word_counts: np.ndarray

    def blocks(self) -> Iterator[Block]:
        """The filter in blocks of bounded size."""
        for start in range(0, self.segments, BLOCK_SEGMENTS):
            parts = [b""] * min(BLOCK_SEGMENTS, self.segments - start)
            held = self.filled.where(F.col("segment").between(start, start + len(parts) - 1))
            for row in held.select("segment", "bits").toLocalIterator():
                parts[row.segment - start] = row.bits
            edges = np.concatenate(([0], np.cumsum([len(p) for p in parts])))
            yield Block(np.frombuffer(b"".join(parts), np.uint8), edges, start)


def train(documents: DataFrame) -> tuple[TextModel, DataFrame]:
    """Learn from all texts of ``documents``; also returns the exact counts of all words (gram, n)."""
    texts = documents.select("text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    segments = max(1, math.ceil(size / SEGMENT_TEXT))
    counted = texts.mapInArrow(_count, "is_word boolean, gram long, n long").withColumn("segment", _segment_column(segments))
    # A group holds the n-grams of one segment, and of those in many tasks one row for each.
    filled = stored(
        counted.groupBy("segment").applyInArrow(_fill, "segment long, bits binary, words array<struct<gram: long, n: long>>"),
        "count-filter",
    )
    words = filled.select(F.inline("words"))
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1)).first()
    sizes = {r[0]: r[1] for r in words.groupBy(_steps(F.col("n"))).count().collect()}
    frequent_from = next(k for k in range(1, 200) if sum(n for s, n in sizes.items() if s >= k) <= MOST_FREQUENT_WORDS)
    table = words.where(_steps(F.col("n")) >= frequent_from).toArrow()
    grams = table.column("gram").to_numpy().view(np.uint64)
    order = np.argsort(grams)
    model = TextModel(
        filled, segments, int(total[0]), int(total[1]), int(total[2]),
        grams[order], table.column("n").to_numpy()[order],
    )
    return model, words


class _Stretch:
    """Some texts of a task, and the steps of their tokens and pairs as far as the blocks seen so far hold them."""

    def __init__(self, batch: pa.RecordBatch, segments: int) -> None:
        self.batch = batch
        self.tokens, self.first = _tokens(batch.column("text"))
        grams = np.concatenate((self.tokens, _pairs(self.tokens, self.first)))
        self.grams, self.number = np.unique(grams, return_inverse=True)
        self.segment = _segment(self.grams, segments)
        self.reached = np.zeros(len(self.grams), np.uint8)

    def look_up(self, block: Block) -> None:
        a, b = np.searchsorted(self.segment, [block.start, block.start + len(block.edges) - 1])
        self.reached[a:b] = block.steps(self.grams[a:b], self.segment[a:b])

    def steps(self) -> np.ndarray:
        """One row per token: its own steps and those of its pair."""
        return self.reached[self.number].reshape(2, -1).T


def _stretches(batches: Iterator[pa.RecordBatch], blocks: list[Broadcast], segments: int) -> Iterator[_Stretch]:
    """All texts with their steps; the blocks are gone through once for about ``TURN_BYTES`` of text."""

    def looked_up() -> list[_Stretch]:
        for parts in in_turn(blocks):
            block = Block(*parts)
            for stretch in held:
                stretch.look_up(block)
        return held

    held, size = [], 0
    for batch in grouped(batches):
        held.append(_Stretch(batch, segments))
        size += batch.nbytes
        if size >= TURN_BYTES:
            yield from looked_up()
            held, size = [], 0
    yield from looked_up()


def _log_probabilities(model: TextModel, held: np.ndarray, first: np.ndarray) -> np.ndarray:
    """log10 of each token's probability after its predecessor."""
    count, together = _count_at(held[:, 0]), _count_at(held[:, 1])
    once = max(model.n_once, 1) / (max(model.n_tokens, 1) + 1)
    share = np.where(count > 0, (1 - once) * count / max(model.n_tokens, 1), 0.0)
    word = np.maximum(share, once / (model.n_distinct + 1))
    before = np.roll(count, 1)
    # Texts start as often as they end.
    before[first[:-1]] = count[first[1:] - 1]
    return np.log10((together + PRIOR * word) / (np.maximum(before, together) + PRIOR))


def _scorer(shared: Broadcast, blocks: list[Broadcast]):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = TextModel(None, *shared.value)
        for stretch in _stretches(batches, blocks, model.segments):
            batch, tokens, first = stretch.batch, stretch.tokens, stretch.first
            at = np.minimum(np.searchsorted(model.words, tokens), max(len(model.words) - 1, 0))
            frequent = model.words[at] == tokens if len(model.words) else np.zeros(len(tokens), bool)
            exact = np.where(frequent, model.word_counts[at] if len(model.words) else 0, 0)
            share = np.log10((exact + 0.1) / (model.n_tokens + 0.1 * (model.n_distinct + 1)))
            others = [tokens[a:b][~frequent[a:b]].view(np.int64) for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in ("doc_id", "row")),
                    pa.array(np.diff(first)),
                    pa.array(sums_by_text(frequent, first)),
                    pa.array(sums_by_text(np.where(frequent, share, 0.0), first)),
                    pa.array(sums_by_text(_log_probabilities(model, stretch.steps(), first), first)),
                    pa.array(others, pa.list_(pa.int64())),
                ],
                names=["doc_id", "row", "n_tokens", "n_frequent", "frequent_score", "score", "others"],
            )

    return score


def score_texts(documents: DataFrame, model: TextModel, words: DataFrame) -> DataFrame:
    """Score every text of ``documents`` (doc_id, text).

    Returns doc_id, n_tokens (words and one end), n_known (tokens seen in training), train_tokens,
    base_score (log10 probability by exact unigram counts, smoothed by adding 0.1) and score (log10
    probability by the bigram model). Null texts count as empty: an end alone. Every row is scored
    for itself, repeated or not, with a null id or not. Other columns are ignored.
    """
    context = documents.sparkSession.sparkContext
    texts = documents.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    blocks = [context.broadcast((block.bits, block.edges, block.start)) for block in model.blocks()]
    shared = context.broadcast(
        (model.segments, model.n_tokens, model.n_distinct, model.n_once, model.words, model.word_counts)
    )
    scored = stored(
        texts.mapInArrow(
            _scorer(shared, blocks),
            "doc_id long, row long, n_tokens long, n_frequent long, frequent_score double, score double, others array<long>",
        ),
        "scored",
    )
    for sent in (shared, *blocks):
        sent.destroy()
    below = model.n_tokens + 0.1 * (model.n_distinct + 1)
    log_share = F.log10((F.coalesce("n", F.lit(0)) + 0.1) / F.lit(below))
    rest = (
        scored.select("row", F.explode("others").alias("gram"))
        .join(words, "gram", "left")
        .groupBy("row")
        .agg(F.sum(log_share).alias("rest_score"), F.count("n").alias("rest_known"))
    )
    return scored.drop("others").join(rest, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("rest_known", F.lit(0))).alias("n_known"),
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        (F.col("frequent_score") + F.coalesce("rest_score", F.lit(0.0))).alias("base_score"),
        "score",
    )
