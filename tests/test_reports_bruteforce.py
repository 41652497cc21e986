"""Regression, hypothesis, segmentation and attribution reports against plain NumPy versions."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from staylens.plans import gate, inference
from staylens.plans.base import Snapshot, valid


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def regression(spark, base):
    rows = inference.regression_rows(Snapshot(spark, base)).toPandas()
    x = rows[inference.REGRESSION_PREDICTORS].to_numpy(dtype=float)
    return x, rows["price"].to_numpy(dtype=float)


def least_squares(x, y):
    design = np.column_stack([np.ones(len(y)), x])
    coef = np.linalg.lstsq(design, y, rcond=None)[0]
    rest = y - design @ coef
    return coef, 1 - rest @ rest / ((y - y.mean()) @ (y - y.mean())), rest @ rest


def test_fit_stats(spark, base, regression):
    x, y = regression
    _, r2, sse = least_squares(x, y)
    n, k = x.shape
    got = inference.ols_fit_stats(spark, base).first()
    likelihood = -n / 2 * (math.log(2 * math.pi * sse / n) + 1)
    assert (got["n_obs"], got["df_model"], got["df_resid"]) == (n, k, n - k - 1)
    assert got["r_squared"] == pytest.approx(r2, rel=1e-7)
    assert got["f_statistic"] == pytest.approx(r2 / k / ((1 - r2) / (n - k - 1)), rel=1e-7)
    assert got["log_likelihood"] == pytest.approx(likelihood, rel=1e-9)
    assert got["aic"] == pytest.approx(2 * (k + 1) - 2 * likelihood, rel=1e-9)


def test_log_price_regression(spark, base, regression):
    x, y = regression
    coef, r2, _ = least_squares(x[y > 0], np.log(y[y > 0]))
    got = inference.log_price_ols(spark, base).toPandas()
    assert np.allclose(got["coef"], coef, rtol=1e-6, atol=1e-12)
    assert np.allclose(got["r_squared"], r2, rtol=1e-7)


def test_variance_inflation(spark, base, regression):
    x, _ = regression
    got = {r["feature"]: r["VIF"] for r in inference.variance_inflation(spark, base).collect()}
    for i, name in enumerate(inference.REGRESSION_PREDICTORS):
        _, r2, _ = least_squares(np.delete(x, i, axis=1), x[:, i])
        assert got[name] == pytest.approx(1 / (1 - r2), rel=1e-6)


def test_room_type_price_test(spark, base):
    rows = valid(Snapshot(spark, base).priced).select("room_type", "price_clean").toPandas()
    a, b = (rows.loc[rows["room_type"] == t, "price_clean"].to_numpy() for t in ("Entire home/apt", "Private room"))
    u = (a[:, None] > b).sum() + (a[:, None] == b).sum() / 2
    n, (_, ties) = len(a) + len(b), np.unique(np.concatenate([a, b]), return_counts=True)
    sd = math.sqrt(len(a) * len(b) / 12 * (n + 1 - (ties.astype(float) ** 3 - ties).sum() / (n * (n - 1))))
    pooled = ((len(a) - 1) * a.var(ddof=1) + (len(b) - 1) * b.var(ddof=1)) / (n - 2)
    got = inference.room_type_price_test(spark, base).first()
    assert got["statistic"] == u
    assert got["p_value"] == pytest.approx(math.erfc((u - len(a) * len(b) / 2 - 0.5) / sd / math.sqrt(2)) / 2, rel=1e-9)
    assert got["effect_size"] == pytest.approx((a.mean() - b.mean()) / math.sqrt(pooled), rel=1e-9)


def test_quality_gate_splits_every_table(spark, data_dir):
    base = f"{data_dir}/odd"
    gate.snapshot_quality_gate(spark, base)
    for table in ("listings", "calendar", "reviews", "neighbourhoods"):
        raw = spark.read.parquet(f"{base}/{table}.parquet")
        bad = gate.quarantined_rows(spark, base, table)
        split = gate.accepted_rows(spark, base, table).unionByName(bad.drop("broken_rules")).select(raw.columns)
        assert split.count() == raw.count() and raw.exceptAll(split).isEmpty()
        assert bad.filter(F.size("broken_rules") == 0).isEmpty()
