"""Statistics against brute-force NumPy/pandas versions on rows built here."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from staylens.functions import distributions as D
from staylens.operators import inference as I


def brute_mann_whitney(a, b):
    v = pd.Series(list(a) + list(b), dtype=float)
    r = v.rank(method="average")
    n1, n2 = len(a), len(b)
    u1 = r[:n1].sum() - n1 * (n1 + 1) / 2
    t = v.value_counts().to_numpy(dtype=float)
    n = n1 + n2
    sigma = math.sqrt(n1 * n2 / 12 * ((n + 1) - (t ** 3 - t).sum() / (n * (n - 1))))
    return u1, sigma


def test_mann_whitney_small_known_answer(spark):
    rows = [(1.0, True), (2.0, True), (2.0, True), (2.0, False), (3.0, False)]
    df = spark.createDataFrame(rows, "v double, g boolean")
    res = I.mann_whitney_cohens_d(df, "v", F.col("g"), "two-sided")
    assert res.statistic == pytest.approx(1.0)


@pytest.mark.parametrize("alternative", ["greater", "two-sided"])
def test_mann_whitney_matches_brute_force_with_ties(spark, alternative):
    rng = np.random.default_rng(7)
    a = rng.integers(0, 40, 700).astype(float)
    b = rng.integers(5, 45, 500).astype(float)
    rows = [(float(x), True) for x in a] + [(float(x), False) for x in b] + [(None, True), (3.0, None)]
    df = spark.createDataFrame(rows, "v double, g boolean").repartition(7)
    res = I.mann_whitney_cohens_d(df, "v", F.col("g"), alternative)
    u1, sigma = brute_mann_whitney(a, b)
    assert res.statistic == pytest.approx(u1)
    mu = len(a) * len(b) / 2
    if alternative == "greater":
        p = D.norm_sf((u1 - mu - 0.5) / sigma)
    else:
        p = min(1.0, 2 * D.norm_sf((max(u1, len(a) * len(b) - u1) - mu - 0.5) / sigma))
    assert res.p_value == pytest.approx(p, rel=1e-9)
    pooled = ((len(a) - 1) * a.var(ddof=1) + (len(b) - 1) * b.var(ddof=1)) / (len(a) + len(b) - 2)
    assert res.effect_size == pytest.approx((a.mean() - b.mean()) / math.sqrt(pooled))


def test_weighted_rows_equal_repeated_rows(spark):
    rows = [(4.5, True, 3), (4.9, True, 1), (4.5, False, 2), (4.0, False, 4)]
    weighted = spark.createDataFrame(rows, "v double, g boolean, w long")
    repeated = spark.createDataFrame([(v, g) for v, g, w in rows for _ in range(w)], "v double, g boolean")
    a = I.mann_whitney_cohens_d(weighted, "v", F.col("g"), "greater", weight="w")
    b = I.mann_whitney_cohens_d(repeated, "v", F.col("g"), "greater")
    assert a.statistic == pytest.approx(b.statistic)
    assert a.p_value == pytest.approx(b.p_value)
    assert a.effect_size == pytest.approx(b.effect_size)


def test_anova_matches_numpy(spark):
    rng = np.random.default_rng(3)
    groups = {g: rng.normal(mu, 2.0, n) for g, mu, n in [("a", 1.0, 40), ("b", 1.5, 55), ("c", 0.5, 31)]}
    df = spark.createDataFrame([(g, float(x)) for g, xs in groups.items() for x in xs], "g string, v double")
    res = I.one_way_anova(df, "v", "g")
    allv = np.concatenate(list(groups.values()))
    ssb = sum(len(x) * (x.mean() - allv.mean()) ** 2 for x in groups.values())
    ssw = sum(((x - x.mean()) ** 2).sum() for x in groups.values())
    k, n = 3, len(allv)
    assert res.statistic == pytest.approx((ssb / (k - 1)) / (ssw / (n - k)))
    assert res.effect_size == pytest.approx(ssb / (ssb + ssw))


def test_ols_matches_numpy_least_squares(spark):
    rng = np.random.default_rng(11)
    n = 500
    x = rng.normal(size=(n, 3))
    y = 2.0 + x @ np.array([1.5, -0.7, 0.2]) + rng.normal(scale=0.5, size=n)
    df = spark.createDataFrame([(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(x, y)],
                               "a double, b double, c double, y double")
    mom = I.moments(df, ["y", "a", "b", "c"])
    fit = I.ols_from_moments(mom, "y", ["a", "b", "c"])
    fit.sse = I.refine_sse(df, fit, "y", ["a", "b", "c"])
    design = np.column_stack([np.ones(n), x])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert np.allclose(fit.coef, coef, rtol=1e-8)
    resid = y - design @ coef
    sigma2 = resid @ resid / (n - 4)
    se = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * sigma2)
    assert np.allclose(fit.std_err, se, rtol=1e-8)
    assert fit.r_squared == pytest.approx(1 - resid @ resid / ((y - y.mean()) @ (y - y.mean())))
    eig = np.linalg.eigvalsh(design.T @ design)
    eig_fit = np.linalg.eigvalsh(fit.xtx)
    assert math.sqrt(eig_fit.max() / eig_fit.min()) == pytest.approx(math.sqrt(eig.max() / eig.min()), rel=1e-8)


def test_ordered_square_diff_sum_matches_numpy(spark):
    rng = np.random.default_rng(5)
    keys = rng.permutation(3000)
    vals = rng.normal(size=3000)
    df = spark.createDataFrame([(int(k), float(v)) for k, v in zip(keys, vals)], "k long, e double").repartition(5)
    got = df.sparkSession.range(1).select(I.ordered_square_diff_sum(df, "k", "e", buckets=16)).first()[0]
    ordered = vals[np.argsort(keys)]
    assert got == pytest.approx(float(np.sum(np.diff(ordered) ** 2)), rel=1e-9)


def test_distribution_functions_known_values():
    assert D.t_ppf(0.975, 10) == pytest.approx(2.2281388519649385, rel=1e-10)
    assert D.t_ppf(0.975, 1) == pytest.approx(12.706204736174698, rel=1e-9)
    assert D.t_sf_two_sided(2.2281388519649385, 10) == pytest.approx(0.05, rel=1e-9)
    assert D.f_sf(3.0, 2, 20) == pytest.approx(1.3 ** -10, rel=1e-10)
    assert D.norm_sf(1.959963984540054) == pytest.approx(0.025, rel=1e-12)
    assert D.betainc(2.0, 3.0, 0.5) == pytest.approx(0.6875)


def test_omnibus_statistic_is_chi_squared_under_normality():
    rng = np.random.default_rng(2)
    stats = []
    for _ in range(200):
        e = rng.normal(size=400)
        m2 = ((e - e.mean()) ** 2).mean()
        skew = ((e - e.mean()) ** 3).mean() / m2 ** 1.5
        kurt = ((e - e.mean()) ** 4).mean() / m2 ** 2
        stats.append(I.skew_z(skew, 400) ** 2 + I.kurtosis_z(kurt, 400) ** 2)
    # chi-squared with 2 degrees of freedom has mean 2 and a 5% upper tail above 5.99
    assert 1.6 < np.mean(stats) < 2.4
    assert 0.02 < np.mean(np.array(stats) > 5.991) < 0.09
