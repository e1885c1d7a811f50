"""Quality rules on repetition inside a text, from a suffix array over its words.

The suffixes of all texts of a batch are sorted at once by doubling: ranks by the first word,
then by the first 2, 4, 8 words and so on, going on only with suffixes that are still tied. A
text's number is part of the first rank, so repeats never join two texts. The ranks of each step
give the common prefix of neighbouring suffixes. The deepest common-prefix interval that holds a
suffix is the longest run of words that starts there and occurs again in the text; the union of
those runs is what maximal repeated substrings cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox._udf import ship_by_value
from farebox.llm.text_arrays import grouped, span_hashes, sums_by_text, utf8, word_spans

ship_by_value(__name__)

# A repeat counts from this many words on.
LEAST_REPEAT = 5
MIN_WORDS, MAX_REPEATED_PERCENT, MAX_LONGEST_REPEAT = 10, 20, 100
SYMBOLS = r"[#*$%&|<>]"

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, longest_repeat long"


def longest_repeats(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest run that starts there and at another word of its text."""
    n = len(codes)
    if not n:
        return np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    end = np.repeat(first[1:], np.diff(first))
    order = np.lexsort((codes, text))
    new = np.ones(n, bool)
    new[1:] = (np.diff(text[order]) != 0) | (codes[order][1:] != codes[order][:-1])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    levels, width = [rank], 1
    while True:
        held = np.bincount(rank, minlength=n)
        tied = np.flatnonzero(held[rank] > 1)
        if not len(tied):
            break
        after = tied + width
        key = rank[tied] * (n + 1) + np.where(after < end[tied], rank[np.minimum(after, n - 1)] + 1, 0)
        order = np.argsort(key)
        key, old, at = key[order], rank[tied][order], np.arange(len(tied))
        group = np.maximum.accumulate(np.where(np.diff(old, prepend=-1) != 0, at, 0))
        split = np.maximum.accumulate(np.where(np.diff(key, prepend=-1) != 0, at, 0))
        rank = rank.copy()
        rank[tied[order]] = old + split - group
        levels.append(rank)
        width *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    # Neighbours that share no first word have no common prefix.
    pair = np.flatnonzero(levels[0][suffixes[:-1]] == levels[0][suffixes[1:]])
    a, b = suffixes[pair].copy(), suffixes[pair + 1].copy()
    common = np.zeros(len(pair), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        inside = (a < end[suffixes[pair]]) & (b < end[suffixes[pair]])
        same = inside & (levels[k][np.minimum(a, n - 1)] == levels[k][np.minimum(b, n - 1)])
        step = same * 2**k
        common, a, b = common + step, a + step, b + step
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, suffixes[pair], common)
    np.maximum.at(longest, suffixes[pair + 1], common)
    return longest


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    lines = pc.split_pattern(texts, "\n")
    flat = lines.flatten()
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(lines).to_numpy(zero_copy_only=False))
    keep = pc.match_substring_regex(flat, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False).astype(bool)
    codes = flat.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)[keep]
    text = text[keep]
    distinct = np.unique(text * (len(flat) + 1) + codes) // (len(flat) + 1)
    return np.bincount(text, minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in grouped(batches):
        texts = pc.fill_null(batch.column("text"), "")
        data, edges = utf8(texts)
        starts, ends, first = word_spans(data, edges)
        longest = longest_repeats(span_hashes(data, starts, ends, fold=False), first)
        at = np.arange(len(longest))
        reach = np.maximum.accumulate(np.where(longest >= LEAST_REPEAT, at + longest, 0)) if len(at) else at
        longest_by_text = np.zeros(len(texts), np.int64)
        np.maximum.at(longest_by_text, np.repeat(np.arange(len(texts)), np.diff(first)), longest)
        # Code points are the bytes that do not continue a character.
        characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        measures = [
            np.diff(first),
            sums_by_text(characters[ends] - characters[starts], first),
            pc.count_substring_regex(texts, SYMBOLS).to_numpy(zero_copy_only=False),
            _repeated_lines(texts),
            sums_by_text(reach > at, first),
            longest_by_text,
        ]
        kept = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays(
            [batch.column(c) for c in kept] + [pa.array(np.asarray(m, np.int64)) for m in measures],
            names=kept + [m.split()[0] for m in MEASURES.split(", ")],
        )


def repetition_rules(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    max_repeated_percent: int = MAX_REPEATED_PERCENT,
    max_longest: int = MAX_LONGEST_REPEAT,
) -> DataFrame:
    """Measure each text's repetition and say whether it is worth keeping.

    ``documents`` has text and columns to carry along, whose names must differ from the new ones:
    n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines equal to an earlier
    line), n_repeat_words (words inside a run of at least five that occurs twice), longest_repeat,
    base_failed (too few words, or too many repeated ones) and kept (not failed, and no run longer
    than ``max_longest`` words occurs twice). Null and empty texts have no words and are not kept.
    Repeated rows are judged alike; whole texts of any length count.
    """
    carried = [f for f in documents.schema.fields if f.name != "text"]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in carried] + [MEASURES])
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    return (
        documents.mapInArrow(_measure, schema)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("longest_repeat") <= max_longest))
    )
