"""Exact medians per group and column profiles, against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from staylens.operators.aggregates import group_medians


@pytest.mark.parametrize("draw", [lambda r, n: r.normal(size=n), lambda r, n: r.integers(0, 3, n).astype(float)], ids=["distinct", "ties"])
def test_group_medians_are_exact(spark, draw):
    random = np.random.default_rng(2)
    groups = {"one": 1, "two": 2, "three": 3, "even": 4_000, "odd": 4_001, None: 57, "large": 60_000}
    values = {g: draw(random, n) for g, n in groups.items()}
    rows = spark.createDataFrame([(g, float(v)) for g, vs in values.items() for v in vs] + [("one", None), ("empty", None)], "g string, v double").repartition(5)
    found = {r["g"]: r["m"] for r in group_medians(rows, "g", "v", "m").collect()}
    assert found == {g: pytest.approx(np.median(v), abs=1e-12) for g, v in values.items()}
