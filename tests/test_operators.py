"""Aggregates, sampling, silhouette and tree attributions against brute force."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.operators import aggregates as A
from staylens.operators.attribution import Tree, ensemble_shap, row_attributions, tree_shap


def test_histogram_puts_maximum_in_last_bin_and_counts_everything(spark):
    vals = [1.0, 1.0, 2.5, 7.0, 10.0, 10.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    h = A.histogram(df, "v", 3).orderBy("bin").collect()
    assert [r["bin"] for r in h] == [1, 2, 3]
    assert [r["n"] for r in h] == [3, 0, 3]
    assert h[0]["bin_lo"] == 1.0 and h[-1]["bin_hi"] == 10.0


def test_histogram_of_constant_column(spark):
    df = spark.createDataFrame([(4.0,), (4.0,)], "v double")
    h = A.histogram(df, "v", 5).orderBy("bin").collect()
    assert [r["n"] for r in h] == [2, 0, 0, 0, 0]


def test_top_share_with_too_few_hosts_is_zero(spark):
    counts = spark.createDataFrame([(i, 1 + i % 3) for i in range(99)], "host_id long, n_listings long")
    r = A.top_share(counts, "n_listings", 0.01).first()
    assert r["top_hosts"] == 0 and r["top_listings"] == 0 and r["top_share_pct"] == 0.0


def test_top_share_takes_part_of_a_tied_size(spark):
    sizes = [50, 20, 20, 20] + [1] * 296
    counts = spark.createDataFrame([(i, s) for i, s in enumerate(sizes)], "host_id long, n_listings long")
    r = A.top_share(counts, "n_listings", 0.01).first()
    assert r["n_hosts"] == 300 and r["top_hosts"] == 3
    assert r["top_listings"] == 90
    assert r["top_share_pct"] == pytest.approx(90 * 100 / sum(sizes))


def test_tail_repeats_counts_copies_beyond_the_first(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 9, 9, 9]], "p double")
    r = A.tail_repeats(df, "p", 0.5).first()
    assert r["n_tail"] == 3 and r["n_repeats"] == 2


def test_sample_n_is_exact_and_independent_of_partitioning(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "key")
    a = {r[0] for r in A.sample_n(df.repartition(3), 700, "key", 42).collect()}
    b = {r[0] for r in A.sample_n(df.repartition(11), 700, "key", 42).collect()}
    assert len(a) == 700 and a == b
    assert len(A.sample_n(df, 10_000, "key").collect()) == 5000


def test_large_sample_uses_the_bracket_and_equals_the_top_k(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "key").repartition(6)
    small = {r[0] for r in A.sample_n(df, 7000, "key", 5).collect()}
    large = A.sample_n(df, 7000, "key", 5, top_k_limit=10, accuracy=500).collect()
    assert len(large) == 7000 and {r[0] for r in large} == small
    assert A.sample_n(df, 10 ** 12, "key", top_k_limit=10).count() == 20000


def _brute_silhouette(x, labels):
    n = len(x)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    s = np.zeros(n)
    for i in range(n):
        own = labels == labels[i]
        if own.sum() <= 1:
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        s[i] = 0.0 if max(a, b) == 0 else (b - a) / max(a, b)
    return s.mean()


def _cond_exp(tree, x, subset, j=0):
    if tree.left[j] < 0:
        return tree.value[j]
    f = tree.feature[j]
    if f in subset:
        nxt = tree.left[j] if x[f] <= tree.threshold[j] else tree.right[j]
        return _cond_exp(tree, x, subset, nxt)
    lw, rw = tree.cover[tree.left[j]], tree.cover[tree.right[j]]
    return (lw * _cond_exp(tree, x, subset, tree.left[j]) + rw * _cond_exp(tree, x, subset, tree.right[j])) / (lw + rw)


def test_tree_shap_matches_exact_shapley_values():
    tree = Tree(left=np.array([1, 3, 5, -1, -1, 7, -1, -1, -1]), right=np.array([2, 4, 6, -1, -1, 8, -1, -1, -1]),
                feature=np.array([0, 1, 0, -1, -1, 2, -1, -1, -1]),
                threshold=np.array([0.5, 0.3, 0.8, 0, 0, 0.2, 0, 0, 0.0]),
                value=np.array([0, 0, 0, 1.0, 2.0, 0, 3.0, 4.0, 5.0]),
                cover=np.array([100, 60, 40, 20, 40, 25, 15, 10, 15.0]))
    x = np.random.default_rng(0).random((6, 4))
    phi = tree_shap(tree, x)
    m = x.shape[1]
    for r in range(len(x)):
        exact = np.zeros(m)
        for i in range(m):
            others = [k for k in range(m) if k != i]
            for size in range(m):
                for sub in itertools.combinations(others, size):
                    w = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)
                    exact[i] += w * (_cond_exp(tree, x[r], set(sub) | {i}) - _cond_exp(tree, x[r], set(sub)))
        assert np.allclose(phi[r], exact)
        assert phi[r].sum() + tree.expected_value() == pytest.approx(tree.predict(x[r:r + 1])[0])


def test_attributions_add_up_to_spark_model_output(spark):
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.regression import GBTRegressor
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 4))
    y = x[:, 0] * 2 + np.where(x[:, 1] > 0, 1.0, -1.0) + 0.1 * rng.normal(size=300)
    df = spark.createDataFrame([(i, [float(v) for v in row], float(t)) for i, (row, t) in enumerate(zip(x, y))],
                               "listing_id long, features array<double>, label double")
    data = df.withColumn("fvec", array_to_vector("features"))
    model = GBTRegressor(featuresCol="fvec", labelCol="label", maxIter=5, maxDepth=3, seed=3).fit(data)
    pred = {r["listing_id"]: r["prediction"] for r in model.transform(data).select("listing_id", "prediction").collect()}
    for r in row_attributions(model, df).collect():
        assert sum(r["shap"]) + r["base_value"] == pytest.approx(pred[r["listing_id"]], abs=1e-9)


def test_ensemble_average_adds_up():
    t = Tree(np.array([1, -1, -1]), np.array([2, -1, -1]), np.array([0, -1, -1]), np.array([0.0, 0, 0]),
             np.array([0, 1.0, 3.0]), np.array([10, 4, 6.0]))
    x = np.array([[-1.0], [1.0]])
    phi, base = ensemble_shap([t, t], [1.0, 1.0], x, average=True)
    assert np.allclose(phi.sum(axis=1) + base, t.predict(x))
