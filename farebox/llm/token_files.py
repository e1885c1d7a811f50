"""Write a corpus as token ids in patched frame-of-reference blocks, and read it back.

A token file is a folder any Spark reader can open:

* ``blocks``: one row per document in ascending doc_id order: part, place (row in its part),
  doc_id, start_in_part, n_tokens, ``blocks`` (the packed ids) and ``block_starts`` (the byte at
  which each block of up to 1,024 ids begins, so a stretch of ids can be read by itself);
* ``parts``: the number of ids before each part.

A block stores its smallest id and each id's distance from it in a fixed number of bits. The
width is the percentile of the distances' bit lengths that makes the block smallest; distances
that need more bits go to a list of exceptions (place and value).
"""

from __future__ import annotations

import posixpath
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox._udf import ship_by_value
from farebox.llm.text_arrays import grouped, span_hashes, utf8, word_spans

ship_by_value(__name__)

BLOCK = 1024
HEADER = np.dtype([("least", "<u4"), ("n", "<u2"), ("width", "u1"), ("spare", "u1"), ("exceptions", "<u4")])
EXCEPTION_BYTES = 6
_BITS = np.frexp(np.arange(2**16, dtype=float))[1].astype(np.uint8)
# The pieces a worker process remembers; it starts anew beyond this.
MOST_PIECES = 2_000_000
# A text may be cut between an ASCII letter and one of these, as well as at white space, without
# changing its tokens. The apostrophe can begin a contraction and "|" occurs in special tokens.
_CUT_BEFORE = np.zeros(256, bool)
_CUT_BEFORE[list(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{}~")] = True
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True


class PieceEncoder:
    """Encodes texts piece by piece and remembers each distinct piece's ids, if the tokenizer allows it."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()
        # Some tokenizers encode the white space between words too; their texts are not cut.
        self._by_piece = True
        probe = " It's a  first\n\nline, 3.5 times\tas l\u00f6ng "
        cut, _ = self.encode(pa.array([probe]), 0)
        self._by_piece = np.array_equal(cut[:-1], self._encode_each([probe])[0])

    def _forget(self) -> None:
        self._hashes = np.zeros(0, np.uint64)
        self._slots = np.zeros(0, np.int64)
        self._edges = np.zeros(1, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _encode_each(self, pieces: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[np.ndarray]:
        """All-letter pieces are one word each, so many can be encoded as one text and parted at word ends."""
        if not words or not self._ends_word.any():
            return self._encode_each(words)
        ids = self._encode_each([" ".join(words)])[0]
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(ends) != len(words) or ends[-1] != len(ids):
            return self._encode_each(words)
        return np.split(ids, ends[:-1])

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        plain = np.array([p.lower().isalpha() for p in pieces], bool)
        at = [np.flatnonzero(plain), np.flatnonzero(~plain)]
        encoded = [x for k in range(0, len(at[0]), 1000) for x in self._encode_words([pieces[i] for i in at[0][k : k + 1000]])]
        encoded += self._encode_each([pieces[i] for i in at[1]])
        slots = len(self._edges) - 1 + np.arange(len(pieces))
        self._edges = np.concatenate((self._edges, self._edges[-1] + np.cumsum([len(x) for x in encoded], dtype=np.int64)))
        self._ids = np.concatenate((self._ids, *encoded))
        merged = np.concatenate((self._hashes, hashes[np.concatenate(at)]))
        order = np.argsort(merged)
        self._hashes, self._slots = merged[order], np.concatenate((self._slots, slots))[order]

    def _encode_whole(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.append(x, np.uint32(end_id)) for x in self._encode_each([t or "" for t in texts.to_pylist()])]
        return np.concatenate([np.zeros(0, np.uint32), *ids]), np.concatenate(([0], np.cumsum([len(x) for x in ids], dtype=np.int64)))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, each followed by ``end_id``, and where each text starts."""
        if not self._by_piece:
            return self._encode_whole(texts, end_id)
        data, edges = utf8(texts)
        starts, ends, _ = word_spans(data, edges)
        cuts = np.flatnonzero(_LETTER[data[:-1]] & _CUT_BEFORE[data[1:]]) + 1
        edge = np.zeros(len(data) + 1, bool)
        edge[edges] = True
        cuts = cuts[~edge[cuts]]
        starts = np.insert(starts, np.searchsorted(starts, cuts), cuts)
        ends = np.insert(ends, np.searchsorted(ends, cuts), cuts)
        if len(self._hashes) > MOST_PIECES:
            self._forget()
        distinct, example, piece = np.unique(span_hashes(data, starts, ends, fold=False), return_index=True, return_inverse=True)
        at = np.searchsorted(self._hashes, distinct)
        found = at < len(self._hashes)
        found[found] = self._hashes[at[found]] == distinct[found]
        new = np.flatnonzero(~found)
        if len(new):
            raw = data.tobytes()
            self._learn(distinct[new], [raw[starts[i] : ends[i]].decode() for i in example[new]])
        slot = self._slots[np.searchsorted(self._hashes, distinct)][piece]
        lengths = self._edges[slot + 1] - self._edges[slot]
        before = np.concatenate(([0], np.cumsum(lengths)))
        ids = self._ids[np.repeat(self._edges[slot] - before[:-1], lengths) + np.arange(before[-1])]
        text_starts = before[np.searchsorted(starts, edges)]
        out = np.full(len(ids) + len(texts), end_id, np.uint32)
        out[np.arange(len(ids)) + np.repeat(np.arange(len(texts)), np.diff(text_starts))] = ids
        return out, text_starts + np.arange(len(texts) + 1)


def pack(ids: np.ndarray, starts: np.ndarray) -> tuple[list[bytes], list[np.ndarray]]:
    """Pack each stretch ``ids[starts[i]:starts[i + 1]]`` into blocks; also where its blocks begin."""
    per_text = -(-np.diff(starts) // BLOCK)
    first_block = np.concatenate(([0], np.cumsum(per_text)))
    number = np.arange(first_block[-1]) - np.repeat(first_block[:-1], per_text)
    begin = np.repeat(starts[:-1], per_text) + number * BLOCK
    n = np.minimum(np.repeat(starts[1:], per_text) - begin, BLOCK)
    used = np.arange(BLOCK) < n[:, None]
    values = ids[np.minimum(begin[:, None] + np.arange(BLOCK), max(len(ids) - 1, 0))].astype(np.int64)
    least = np.where(used, values, 2**32).min(axis=1, initial=2**32)
    values = np.where(used, values - least[:, None], 0)
    bits = _BITS[values] if values.max(initial=0) < 2**16 else np.frexp(values.astype(float))[1]
    held = np.bincount((np.arange(len(n))[:, None] * 33 + bits).ravel(), minlength=33 * len(n)).reshape(-1, 33)
    longer = BLOCK - np.cumsum(held, axis=1)
    width = (n[:, None] * np.arange(33) + 8 * EXCEPTION_BYTES * longer).argmin(axis=1)
    packed: list[bytes] = [b""] * len(n)
    for w in np.unique(width):
        rows = np.flatnonzero(width == w)
        if w == 16:  # whole bytes need no shifting
            lines = values[rows].astype("<u2").view(np.uint8)
        else:
            digits = ((values[rows].astype(np.uint32)[:, :, None] >> np.arange(w, dtype=np.uint32)) & np.uint32(1)).astype(np.uint8)
            lines = np.packbits(digits.reshape(len(rows), -1), axis=1, bitorder="little")
        for row, line in zip(rows, lines, strict=True):
            over = np.flatnonzero(bits[row] > w)
            header = np.array([(least[row], n[row], w, 0, len(over))], HEADER).tobytes()
            exceptions = over.astype("<u2").tobytes() + values[row][over].astype("<u4").tobytes()
            packed[row] = header + line[: -(-n[row] * w // 8)].tobytes() + exceptions
    sizes = np.concatenate(([0], np.cumsum([len(p) for p in packed])))
    texts = [b"".join(packed[a:b]) for a, b in zip(first_block[:-1], first_block[1:], strict=True)]
    return texts, [sizes[a:b] - sizes[a] for a, b in zip(first_block[:-1], first_block[1:], strict=True)]


def unpack(blocks: bytes) -> np.ndarray:
    """The ids of consecutive blocks."""
    out, at = [np.zeros(0, np.uint32)], 0
    while at < len(blocks):
        head = np.frombuffer(blocks, HEADER, 1, at)[0]
        n, w, over = int(head["n"]), int(head["width"]), int(head["exceptions"])
        at += HEADER.itemsize
        size = -(-n * w // 8)
        if w == 16:
            values = np.frombuffer(blocks, "<u2", n, at).astype(np.int64)
        else:
            digits = np.unpackbits(np.frombuffer(blocks, np.uint8, size, at), count=n * w, bitorder="little")
            values = (digits.reshape(n, w) @ (2.0 ** np.arange(w))).astype(np.int64) if w else np.zeros(n, np.int64)
        at += size
        values[np.frombuffer(blocks, "<u2", over, at)] = np.frombuffer(blocks, "<u4", over, at + 2 * over)
        at += EXCEPTION_BYTES * over
        out.append((values + int(head["least"])).astype(np.uint32))
    return np.concatenate(out)


BLOCKS_SCHEMA = "part int, place long, doc_id long, start_in_part long, n_tokens long, blocks binary, block_starts array<long>"


def write_tokens(documents: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every text and write a token file at ``path``, in ascending doc_id order.

    Null texts count as empty and hold ``end_id`` alone. Null ids come first; rows with equal ids
    keep the table's order. Other columns are ignored. An empty table gives a file without rows.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    spark = documents.sparkSession
    # A worker process keeps its copy of a broadcast dict, and with it the encoder, for later tasks.
    shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place, start, held = TaskContext.get().partitionId(), 0, 0, shared.value
        for batch in grouped(batches):
            encoder = held["encoder"] = held.get("encoder") or PieceEncoder(held["definition"])
            ids, starts = encoder.encode(batch.column("text"), end_id)
            blocks, block_starts = pack(ids, starts)
            rows = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(rows, part, np.int32)),
                    pa.array(place + np.arange(rows)),
                    batch.column("doc_id"),
                    pa.array(start + starts[:-1]),
                    pa.array(np.diff(starts)),
                    pa.array(blocks, pa.binary()),
                    pa.array(block_starts, pa.list_(pa.int64())),
                ],
                names=[c.split()[0] for c in BLOCKS_SCHEMA.split(", ")],
            )
            place, start = place + rows, start + int(starts[-1])

    in_order = (
        documents.select(F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("tie_"))
        .repartitionByRange("doc_id", "tie_")
        .sortWithinPartitions("doc_id", "tie_")
        .select("doc_id", "text")
    )
    in_order.mapInArrow(encode, BLOCKS_SCHEMA).write.parquet(posixpath.join(path, "blocks"))
    sizes = spark.read.parquet(posixpath.join(path, "blocks")).groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ids_before")).write.parquet(
        posixpath.join(path, "parts")
    )


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a token file with ``start``, the number of ids of all documents before each."""
    blocks = spark.read.parquet(posixpath.join(path, "blocks"))
    parts = spark.read.parquet(posixpath.join(path, "parts"))
    return blocks.join(F.broadcast(parts), "part").withColumn("start", F.col("ids_before") + F.col("start_in_part"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token file: doc_id, start, n_tokens, ids (array of long)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [unpack(b).astype(np.int64) for b in batch.column("blocks").to_pylist()]
            columns = [batch.column(c) for c in ("doc_id", "start", "n_tokens")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(ids, pa.list_(pa.int64()))], names=["doc_id", "start", "n_tokens", "ids"])

    return read_blocks(spark, path).select("doc_id", "start", "n_tokens", "blocks").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids array<long>"
    )


def checksums(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a token file: doc_id, start, n_tokens, ids_crc32 (of its ids as 32-bit integers)."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [unpack(b) for b in batch.column("blocks").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("start"),
                    pa.array([len(i) for i in ids], pa.int64()),
                    pa.array([zlib.crc32(i.astype("<u4").tobytes()) for i in ids], pa.int64()),
                ],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return read_blocks(spark, path).select("doc_id", "start", "blocks").mapInArrow(
        digest, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
