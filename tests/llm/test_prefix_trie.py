"""The prefix trie against a plain recursive count, on made-up conversations with odd rows."""

from __future__ import annotations

import hashlib
import random

import pytest

from farebox.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth long, node long, cost string"


def conversation(draw, conv_id, length, choices):
    return [(conv_id, i, "user" if i % 2 == 0 else "assistant", f"made-up {draw.randrange(choices)}" * draw.randrange(1, 3), 0, 0, "x") for i in range(length)]


@pytest.fixture(scope="module")
def rows():
    """Short conversations that often agree, copies of one, a long one and one that leaves it midway."""
    draw = random.Random(2)
    out = [r for c in range(300) for r in conversation(draw, c * 3, draw.randrange(1, 12), 2)]
    out += [(c, *r[1:]) for c in range(1001, 1101) for r in out if r[0] == 30]
    long = conversation(draw, 5000, 300, 50)
    out += long + [(4999, *r[1:]) for r in long[:170]] + [(4998, *r[1:]) for r in long[:100]] + [(4998, 200, "user", "another end", 0, 0, "x")]
    out += [(7, None, None, None, None, None, None), (7, 1, "user", None, 1, 1, ""), (8, None, "", "", 0, 0, ""), (None, 1, "user", "no id", 0, 0, "")]
    return [*out, out[0], out[0]]


def expected(rows, conversations):
    sequences = {c: [] for c in conversations}
    for c, turn, role, text, *_ in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        sequences.setdefault(c, []).append((role or "", text or ""))
    members = {}
    for c, turns in sequences.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    totals = {p: [0, 0, 0] for p in members}
    for p in sorted(members, key=len, reverse=True):
        totals[p][1] = totals[p][1] or 1
        totals[p][2] += (len(members[p]) - 1) * len(p[-1][1].encode()) if p else 0
        if p:
            above = totals[p[:-1]]
            above[0] += 1
            above[1] += totals[p][1]
            above[2] += totals[p][2]
    return {
        (
            min(m), len(p), min(members[p[:-1]]) if p else None, len(m), *totals[p],
            hashlib.sha256(",".join(map(str, sorted(c for c in m if len(sequences[c]) == len(p)))).encode()).hexdigest(),
        )
        for p, m in members.items()
    }


def test_trie_equals_recursive_count(spark, rows, monkeypatch):
    monkeypatch.setattr(prefix_trie, "PIECE_IDS", 7)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(6)
    known = [0, 3, 77001, 77002]
    trie = prefix_trie.build(turns, spark.createDataFrame([(c,) for c in [*known, None]], "conv_id long"))
    nodes = prefix_trie.with_end_digests(trie)
    assert nodes.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    got = [tuple(r) for r in nodes.collect()]
    want = expected(rows, known)
    assert len(got) == len(want) and set(got) == want


def test_without_turns(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.build(nothing).nodes.count() == 0
    only = prefix_trie.build(nothing, spark.createDataFrame([(4,), (2,)], "conv_id long")).nodes.collect()
    assert [tuple(r) for r in only] == [(2, 0, None, 2, 0, 1, 0)]
