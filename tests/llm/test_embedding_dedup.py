from __future__ import annotations

import numpy as np
import pytest

from staylens.llm import embedding_dedup
from staylens.llm.embedding_dedup import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string, kept int"


def brute_force(rows, least=0.9):
    """Links per vector and the smallest id reachable, by comparing all pairs."""
    usable = [(i, np.array(v, np.float64)) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    ids = [i for i, _ in usable]
    x = np.array([v / np.linalg.norm(v) for _, v in usable])
    near = x @ x.T >= least
    label = np.array(ids)
    while True:
        new = np.array([label[row].min() for row in near])
        if (new == label).all():
            break
        label = new
    known = {i: (int(n) - 1, int(c)) for i, n, c in zip(ids, near.sum(axis=1), label)}
    return {i: known.get(i, (0, i)) for i, _ in rows}


def test_snapshot_recall(spark, data_dir, monkeypatch):
    vectors = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet")
    known = brute_force([(r["vec_id"], r["embedding"]) for r in vectors.collect()])
    for block in (embedding_dedup.BLOCK_ROWS, 40):
        monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block)
        rows = near_duplicate_vectors(vectors).collect()
        assert len(rows) == len(known)
        assert all(r["n_links"] <= known[r["vec_id"]][0] for r in rows)
        assert sum(r["n_links"] for r in rows) >= 0.98 * sum(n for n, _ in known.values())
        assert np.mean([r["component_id"] == known[r["vec_id"]][1] for r in rows]) >= 0.98
        assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in rows)


@pytest.mark.parametrize("size", [64, 384])
def test_recall_in_large_groups(spark, size):
    """Three groups of near copies, the largest with a third of all vectors, among unrelated ones."""
    random = np.random.default_rng(7)
    vectors = random.normal(size=(2_400, size))
    for first, end, noise in [(0, 800, 0.27), (800, 950, 0.2), (950, 1_000, 0.1)]:
        vectors[first + 1:end] = vectors[first] + noise * vectors[first + 1:end]
    rows = list(enumerate(vectors.tolist()))
    known = brute_force(rows)
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert all(r["n_links"] <= known[r["vec_id"]][0] for r in found)
    for first, end in [(0, 800), (800, 950), (950, 1_000)]:
        links = sum(known[i][0] for i in range(first, end))
        assert links > (end - first) ** 2 / 2
        assert sum(r["n_links"] for r in found if first <= r["vec_id"] < end) >= 0.98 * links
    assert np.mean([r["component_id"] == known[r["vec_id"]][1] for r in found]) >= 0.98


@pytest.mark.parametrize("size", [64, 384])
def test_pairs_just_similar_enough_among_vectors_with_a_common_direction(spark, size):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(4_000, size)) + random.normal(size=size)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    turn = random.normal(size=(1_000, size))
    turn -= (turn * vectors[:1_000]).sum(axis=1, keepdims=True) * vectors[:1_000]
    turn /= np.linalg.norm(turn, axis=1, keepdims=True)
    cosine = random.uniform(0.901, 0.92, size=(1_000, 1))
    vectors[1_000:2_000] = cosine * vectors[:1_000] + np.sqrt(1 - cosine ** 2) * turn
    rows = list(enumerate(vectors.tolist()))
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sum(r["n_links"] for r in found) >= 0.95 * sum(n for n, _ in brute_force(rows).values())


def test_share_of_comparisons_falls_as_the_table_grows():
    random, shares = np.random.default_rng(5), []
    for n in (4_000, 64_000):
        sample = random.normal(size=(6_000, 64)) + 1
        sample /= np.linalg.norm(sample, axis=1, keepdims=True)
        pivots = embedding_dedup.Pivots(sample, max(embedding_dedup.LEAST_PIVOTS, 2 * int(n ** 0.5)), 0.9)
        nearest, shared = embedding_dedup.choose_setting(pivots, sample[:2_000], 0.9, 0.97)
        near = pivots.nearest(sample[:1_000], nearest)
        names = np.zeros((1_000, len(pivots.vectors)))
        np.put_along_axis(names, near, 1, axis=1)
        shares.append((np.triu(names @ names.T, 1) >= shared).mean())
    assert shares[1] < shares[0] < 0.02


def test_vectors_without_an_id_link_others(spark):
    angles = [(3, 0.0), (None, 0.4), (2, 0.8), (None, 2.5), (None, 2.6)]
    df = spark.createDataFrame([(i, [float(np.cos(a)), float(np.sin(a))]) for i, a in angles], "vec_id long, embedding array<double>")
    found = sorted((r["vec_id"] or 0, r["n_links"], r["component_id"] or 0) for r in near_duplicate_vectors(df).collect())
    assert found == [(0, 1, 0), (0, 1, 0), (0, 2, 2), (2, 1, 2), (3, 1, 2)]


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    given = [[1, 0, 0], [2, 0, 0], [1, 0, 0], [0, 1, 0], [0, 1, 0.1], [-1, 0, 0], None, [], [0, 0, 0], [nan, 1, 0], [inf, 0, 0], [None, 1, 0],
             [1e-30, 0, 0], [3e38, 3e36, 0]]
    rows = [(i, v and [x if x is None else float(x) for x in v]) for i, v in enumerate(given)]
    df = spark.createDataFrame([(*r, None, "x", 1) for r in rows], SCHEMA)
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_duplicate_vectors(df).collect()} == brute_force(rows)
    assert near_duplicate_vectors(df.limit(0)).count() == 0
    assert near_duplicate_vectors(df.where("vec_id in (6, 7, 8)")).count() == 3
