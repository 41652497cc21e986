from __future__ import annotations

import math

import numpy as np
import pytest

from staylens.llm.vector_codes import compress_vectors, nearest_entries

SCHEMA = "vec_id long, embedding array<double>, label int, code string, _parts string"


def brute_force(rows, parts=8, entries=16, rounds=6):
    """The same codebooks and codes with Python integers and a full search."""
    kept = sorted((i is None, i or 0, [math.floor(4096 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = max(-(-max(len(v) for *_, v in kept) // parts), 1)
    cut = [[(v + [0] * (parts * width))[p * width:(p + 1) * width] for p in range(parts)] for *_, v in kept]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = [[] for _ in books[p]]
            for c in cut:
                members[nearest(c[p], books[p])[1]].append(c[p])
            books[p] = [[sum(x) // len(m) for x in zip(*m)] if m else e for m, e in zip(members, books[p])]
    coded = [[nearest(c[p], books[p]) for p in range(parts)] for c in cut]
    return sorted(((None if no else i, "".join(f"{k:02x}" for _, k in c), sum(d for d, _ in c)) for (no, i, _), c in zip(kept, coded)), key=str), books


def test_search_finds_the_first_of_the_nearest_entries():
    random = np.random.default_rng(1)
    books = random.integers(-4, 5, (3, 16, 4))
    books[:, 9] = books[:, 2]
    parts = random.integers(-5, 6, (500, 3, 4))
    distance = np.square(parts[:, :, None] - books).sum(axis=3)
    entry, best = nearest_entries(parts, books)
    assert (entry == distance.argmin(axis=2)).all() and (best == distance.min(axis=2)).all()


@pytest.mark.parametrize("size, n", [(16, 300), (13, 60), (8, 5)])
def test_matches_brute_force(spark, size, n):
    random = np.random.default_rng(size)
    rows = [(i, (random.normal(size=size) * 0.3).round(2).tolist()) for i in range(n)]
    rows += [(n, rows[0][1]), (n + 1, None), (n + 2, [None, 1.0]), (n + 3, [float("nan")] * size), (n + 4, [float("-inf")] * size), (n + 5, []),
             (0, rows[1][1]), (None, rows[2][1])]
    df = spark.createDataFrame([(*r, None, "x", "y") for r in rows], SCHEMA).repartition(3)
    coded, books = compress_vectors(df)
    known, known_books = brute_force(rows)
    assert books.tolist() == known_books
    assert coded.columns == ["vec_id", "label", "code", "error"]
    assert sorted(((r["vec_id"], r["code"], r["error"]) for r in coded.collect()), key=str) == known


def test_large_components_and_empty_tables(spark):
    df = spark.createDataFrame([(1, [1e300] * 8, None, None, None), (2, [-1e300] * 8, None, None, None), (3, [0.5] * 8, None, None, None)], SCHEMA)
    assert {r["error"] for r in compress_vectors(df)[0].collect()} == {0}
    assert compress_vectors(df.limit(0))[0].count() == 0
