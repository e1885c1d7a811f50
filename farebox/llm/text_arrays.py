"""Work on whole Arrow batches of text as numpy arrays, without a Python object per word.

Functions here take the bytes of many texts laid end to end. Words are runs of bytes other than
ASCII white space; a hash of a word depends on its bytes only, with A-Z counted as a-z.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farebox._udf import ship_by_value

ship_by_value(__name__)

# Texts are handled in groups of about this many bytes; a longer text is a group of its own.
GROUP_BYTES = 2**20
_CHUNK = 2**20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, 9, 10, 11, 12, 13]] = False


def mixed(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every bit depends on every other."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_CODE = mixed(np.arange(1, 257, dtype=np.uint64))
_FOLDED_CODE = _BYTE_CODE.copy()
_FOLDED_CODE[65:91] = _BYTE_CODE[97:123]
_POWERS = np.cumprod(np.full(_CHUNK + 1, _FACTOR))


def grouped(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``GROUP_BYTES`` of text each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + GROUP_BYTES, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end (null: none), and where each text starts; one more entry is the end."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[edges[0] : edges[-1]]
    return data, edges - edges[0]


def word_spans(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the number of the first word of each text (and the end)."""
    edge = np.zeros(len(data) + 1, bool)
    edge[edges] = True
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IS_WORD[data]
    before, here = inside[:-1], inside[1:]
    starts = np.flatnonzero(here & (~before | edge))
    ends = np.flatnonzero(before & (~here | edge))
    return starts, ends, np.searchsorted(starts, edges)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """A 64-bit hash of each span's bytes; spans are in order and do not overlap."""
    codes = _FOLDED_CODE if fold else _BYTE_CODE
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        origin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, origin + _CHUNK, "right")))
        size = int(ends[last - 1] - origin)
        powers = _POWERS if size <= _CHUNK else np.cumprod(np.full(size + 1, _FACTOR))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(codes[data[origin : origin + size]] * powers[:size], out=sums[1:])
        a, b = starts[first:last] - origin, ends[first:last] - origin
        out[first:last] = (sums[b] - sums[a]) * _POWERS[_CHUNK - a]
        first = last
    return mixed(out)


def run_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``size`` words within a text, and where each text's runs start.

    A text with fewer words, but not none, has one run: all its words.
    """
    counts = np.diff(first)
    end = np.repeat(first[1:], counts)
    at = np.arange(len(words))
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    total = np.zeros(len(words), np.uint64)
    for k in range(size):
        total += np.where(at + k < end, padded[k : k + len(words)], np.uint64(0)) * _POWERS[2 * k + 1]
    is_run = (at + size <= end) | (at == np.repeat(first[:-1], counts))
    return mixed(total[is_run]), np.concatenate(([0], np.cumsum(is_run)))[first]


def sums_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of ``values`` over each text's stretch."""
    sums = np.concatenate((np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(values)))
    return sums[first[1:]] - sums[first[:-1]]
