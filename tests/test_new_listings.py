"""Prices for listings that a saved model has not seen, and features learned from other rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from staylens.operators import features as FE
from staylens.plans.base import Snapshot
from staylens.plans.explore import host_dimension


@pytest.fixture(scope="module")
def snapshot(spark, data_dir):
    return Snapshot(spark, f"{data_dir}/sf0.01")


def test_levels_come_from_the_rows_they_were_learned_from(snapshot):
    rows = FE.feature_rows(snapshot.master, host_dimension(snapshot.listings)).cache()
    levels = FE.learn_levels(rows, keep_types=2)
    counts = {r[0]: r[1] for r in rows.groupBy("property_type").count().collect() if r[0] is not None}
    top = sorted(sorted(counts, key=lambda v: (-counts[v], v))[:2])
    assert levels.common_types == top and levels.property_types == sorted([*top, "Other"])
    changed = rows.withColumn("property_type", F.when(F.col("listing_id") % 2 == 0, F.lit("made-up type")).otherwise(F.lit(top[1])))
    table = FE.apply_levels(changed, levels)
    assert table.columns == FE.apply_levels(rows, levels).columns
    indicators = [F.col(f"`prop_{v}`").cast("int") for v in levels.property_types[1:]]
    assert {r[0] for r in table.where("listing_id % 2 = 0").select(sum(indicators, F.lit(0))).collect()} == {0}
