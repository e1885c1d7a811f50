"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams of one to three characters per language in ``BUCKETS`` hash buckets:
each task adds up its own texts, Spark adds up the tasks. The log-probability matrix has a fixed
size per language and is broadcast in blocks of ``BLOCK_LANGUAGES``; each task goes through the blocks
for its texts and sums their entries in numpy. Every language in the training texts is learned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox._udf import ship_by_value
from farebox.llm.storage import in_turn, set_aside, stored
from farebox.llm.text_arrays import grouped

ship_by_value(__name__)

BUCKETS = 2**15
SIZES = (1, 2, 3)
# Languages in one broadcast, 128 KB each.
BLOCK_LANGUAGES = 256
UNKNOWN = "und"
ADDED = ("lang_pred", "lang_score")
_PAD = " " * max(SIZES)


@dataclass(frozen=True)
class LanguageModel:
    """The stored languages (lang, n_texts, log_probability by bucket as 32-bit floats), and their texts in all."""

    learned: DataFrame
    n_texts: int

    def blocks(self) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
        """Names, log priors and log probabilities of some languages at a time, in the order of their names."""
        rows = self.learned.orderBy("lang").toLocalIterator()
        while held := list(islice(rows, BLOCK_LANGUAGES)):
            matrix = np.frombuffer(b"".join(r.log_probability for r in held), np.float32).reshape(-1, BUCKETS)
            yield [r.lang for r in held], np.log(np.array([r.n_texts for r in held]) / self.n_texts), matrix


def _buckets(texts: list[str | None]) -> tuple[list[np.ndarray], np.ndarray]:
    """For each n-gram size, the bucket at every character of the padded texts; where each text starts."""
    lowered = [(t or "").lower() + _PAD for t in texts]
    starts = np.concatenate(([0], np.cumsum([len(t) for t in lowered])))
    points = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    total, out = np.zeros(len(points), np.uint32), []
    for k in range(max(SIZES)):
        shifted = np.zeros(len(points), np.uint32)
        shifted[: len(points) - k] = points[k:]
        total = (total + shifted + np.uint32(1)) * np.uint32(0x9E3779B1)
        total ^= total >> np.uint32(15)
        if k + 1 in SIZES:
            out.append((total * np.uint32(0x85EBCA6B)) >> np.uint32(32 - 15))
    return out, starts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in grouped(batches):
        names, label = np.unique(batch.column("lang").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
        buckets, starts = _buckets(batch.column("text").to_pylist())
        base = np.repeat(label.astype(np.int64) * BUCKETS, np.diff(starts))
        total = sum(np.bincount(base + b, minlength=len(names) * BUCKETS) for b in buckets).reshape(-1, BUCKETS)
        for name, row, texts in zip(names, total, np.bincount(label), strict=True):
            counts[name] = counts.get(name, 0) + np.append(row, texts)
    for name, row in counts.items():
        full = np.flatnonzero(row)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(full)), pa.array(full), pa.array(row[full])], names=["lang", "bucket", "n"])


def _row(group: pa.Table) -> pa.Table:
    """One language's row of the matrix from its counts; the bucket after the last one counts its texts."""
    counts = np.zeros(BUCKETS + 1)
    counts[group.column("bucket").to_numpy()] = group.column("n").to_numpy()
    ngrams = counts[:-1] + 0.5
    row = np.log(ngrams / ngrams.sum()).astype(np.float32)
    return pa.table(
        {"lang": group.column("lang")[:1], "n_texts": [int(counts[-1])], "log_probability": pa.array([row.tobytes()], pa.binary())}
    )


def train(documents: DataFrame) -> LanguageModel:
    """Learn from the text and lang of all ``documents`` where both are given."""
    labelled = documents.select("text", "lang").where("text is not null and lang is not null")
    counts = labelled.mapInArrow(_count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    learned = stored(counts.groupBy("lang").applyInArrow(_row, "lang string, n_texts long, log_probability binary"), "languages")
    return LanguageModel(learned, learned.agg(F.coalesce(F.sum("n_texts"), F.lit(0))).first()[0])


def _scorer(blocks: list[Broadcast]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in grouped(batches):
            texts = batch.column("text").to_pylist()
            buckets, starts = _buckets(texts)
            predicted = np.full(len(texts), UNKNOWN, object)
            # The highest total so far, and the sum of all languages' probabilities relative to it.
            highest, mass = np.full(len(texts), -np.inf), np.zeros(len(texts))
            for names, log_prior, log_probability in in_turn(blocks):
                totals = np.tile(log_prior, (len(texts), 1))
                for i, row in enumerate(log_probability):
                    each = sum(row[b] for b in buckets).astype(np.float64)
                    totals[:, i] += np.add.reduceat(each, starts[:-1])
                best = totals.argmax(axis=1)
                top = totals[np.arange(len(texts)), best]
                predicted = np.where(top > highest, np.array(names, object)[best], predicted)
                now = np.maximum(highest, top)
                mass = mass * np.exp(highest - now) + np.exp(totals - now[:, None]).sum(axis=1)
                highest = now
            known = np.array([bool(blocks) and t is not None and any(map(str.isalpha, t)) for t in texts])
            share = np.divide(1, mass, out=np.zeros(len(texts)), where=known)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.where(known, predicted, UNKNOWN), pa.string()), pa.array(share)],
                names=[*batch.schema.names, "lang_pred", "lang_score"],
            )

    return score


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and lang_score (the language's probability given the text) to each row.

    Only text is looked at. Null texts, texts without a letter, and all texts if nothing was
    learned, get ``und`` with score 0. Other columns, nulls and repeated rows pass unchanged;
    columns named like an added one are replaced.
    """
    documents = documents.drop(*ADDED)
    schema = documents.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("lang_score")).schema
    blocks = [documents.sparkSession.sparkContext.broadcast(block) for block in model.blocks()]
    return documents.mapInArrow(_scorer(blocks), schema)


def in_known_language(documents: DataFrame, model: LanguageModel, min_score: float = 0.5) -> DataFrame:
    """The rows of ``documents`` whose text is in a learned language with at least ``min_score``; all columns stay."""
    rows, columns = set_aside(documents, set(ADDED))
    found = identify(rows, model)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") >= min_score)).select(*columns)
