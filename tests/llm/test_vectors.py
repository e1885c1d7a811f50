"""Vector codes and exact search against brute force, on made-up vectors with odd rows."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from farebox.llm import vector_codes, vector_search

SCHEMA = "vec_id long, embedding array<float>, label int, code string, query long, score string, pivot int"


@pytest.fixture(scope="module")
def rows():
    """Clustered vectors, a third of them equal, with missing and unusable ones; labels may be null."""
    draw = np.random.default_rng(3)
    middles = draw.normal(0, 0.3, (6, 16))
    out = []
    for i in range(900):
        vector = (middles[0] if i % 3 == 0 else middles[i % 6] + draw.normal(0, 0.05, 16)).astype(np.float32).tolist()
        out.append((i * 7 % 1801, vector, None if i % 11 == 0 else i % 4, "x", 1, "y", 2))
    odd = [None, [], [0.5] * 15 + [None], [0.5] * 15 + [float("nan")], [float("inf")] + [0.5] * 15]
    return [*out, *((5000 + 20 * i, v, 1, None, None, None, None) for i, v in enumerate(odd)), (6000, [0.0] * 16, 2, "", 0, "", 0)]


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def whole(rows, scale):
    kept = [r for r in rows if r[1] and all(x is not None and np.isfinite(x) for x in r[1])]
    return kept, np.floor(np.array([r[1] for r in kept], np.float32).astype(float) * scale).astype(np.int64)


def test_codes_equal_lloyds_rounds_done_in_full(vectors, rows):
    kept, points = whole(sorted(rows, key=lambda r: r[0]), 4096)
    parts = points.reshape(len(points), 8, -1)
    book = parts[:16].transpose(1, 0, 2).copy()

    def squares(p):
        return ((parts[:, p, None] - book[p][None]) ** 2).sum(axis=2)

    for _ in range(6):
        own = [squares(p).argmin(axis=1) for p in range(8)]
        for p in range(8):
            for e in range(16):
                if (own[p] == e).any():
                    book[p, e] = parts[own[p] == e, p].sum(axis=0) // (own[p] == e).sum()
    code = np.stack([squares(p).argmin(axis=1) for p in range(8)], axis=1)
    error = sum(squares(p).min(axis=1) for p in range(8))
    by_label = {}
    for r, e in zip(kept, error, strict=True):
        by_label[r[2]] = by_label.get(r[2], 0) + e

    coded, books = vector_codes.compress(vectors)
    got = {r.vec_id: (bytes(r.code), r.error, r.label_error) for r in vector_codes.with_label_errors(coded).collect()}
    assert got == {r[0]: (bytes(c.tolist()), e, by_label[r[2]]) for r, c, e in zip(kept, code, error, strict=True)}
    assert books.sha256() == hashlib.sha256(",".join(str(x) for x in book.ravel()).encode()).hexdigest()
    some = kept[40]
    assert np.abs(books.decode(got[some[0]][0]) - some[1]).max() < 0.3


def test_active_entries_give_what_a_full_scan_gives():
    draw = np.random.default_rng(1)
    for _ in range(50):
        points, before = draw.integers(-4, 4, (60, 2)), draw.integers(-4, 4, (7, 2))
        now = np.where(draw.random((7, 1)) < 0.5, before, draw.integers(-4, 4, (7, 2)))
        distances = ((points[:, None] - before[None]) ** 2).sum(axis=2)
        which, distance = vector_codes.reassign(points, distances.argmin(axis=1), distances.min(axis=1), before, now)
        full = ((points[:, None] - now[None]) ** 2).sum(axis=2)
        assert (which == full.argmin(axis=1)).all() and (distance == full.min(axis=1)).all()


def test_few_or_no_vectors(vectors):
    few, _ = vector_codes.compress(vectors.where("vec_id in (0, 7, 5000)"))
    assert sorted((r.vec_id, r.error) for r in few.collect()) == [(0, 0), (7, 0)]
    none, books = vector_codes.compress(vectors.where("vec_id = 5000"))
    assert vector_codes.with_label_errors(none).count() == 0 and books.sha256() == hashlib.sha256(b"").hexdigest()


def test_unequal_lengths_are_refused(spark):
    mixed = spark.createDataFrame([(1, [0.5, 0.5], 1), (2, [0.5], 1)], "vec_id long, embedding array<float>, label int")
    with pytest.raises(Exception, match="different lengths|do not divide"):
        vector_codes.compress(mixed.coalesce(1), parts=1)


@pytest.mark.parametrize("query_bytes", [2**24, 4000])
def test_search_equals_brute_force(vectors, rows, monkeypatch, query_bytes):
    monkeypatch.setattr(vector_search, "QUERY_BYTES", query_bytes)
    monkeypatch.setattr(vector_search, "ANNULUS_ROWS", 50)
    kept, points = whole(rows, 64)
    ids = np.array([r[0] for r in kept])
    want = set()
    for i in np.flatnonzero(ids % 20 == 0):
        scores = points @ points[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:20]
        want |= {(ids[i], rank + 1, ids[j], scores[j]) for rank, j in enumerate(order)}
    index = vector_search.build_index(vectors, pivots=12)
    got = vector_search.search(index, vectors.where("vec_id % 20 = 0"), 20).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_search_of_few_or_no_vectors(vectors):
    few = vectors.where("vec_id in (0, 7, 14, 5000)")
    found = vector_search.search(vector_search.build_index(few), few.where("vec_id = 0"), 20).collect()
    assert [(r.query_id, r["rank"]) for r in found] == [(0, 1), (0, 2)]
    nothing = vectors.where("vec_id = 5000")
    assert vector_search.search(vector_search.build_index(nothing), few, 20).count() == 0
