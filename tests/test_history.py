from __future__ import annotations

import datetime

import pytest

from staylens.operators.history import apply_snapshot, read_history
from staylens.sources.tables import stage_path

JAN, FEB, MAR = (datetime.date(2026, m, 1) for m in (1, 2, 3))


def test_versions_over_three_snapshots(spark):
    folder = stage_path(spark, "history_test", "versions")
    table = lambda rows: spark.createDataFrame(rows, "id long, price string, room string, note string")
    with pytest.raises(ValueError, match="no snapshot"):
        read_history(spark, folder)
    apply = lambda rows, day: apply_snapshot(table(rows), day, folder, tracked=["price", "room"])
    assert apply([(1, "5", None, "a"), (2, "6", "x", "a"), (3, None, "x", "a")], JAN) == {"new": 3, "changed": 0, "gone": 0}
    # 1 differs in an untracked column only, 2 is gone, 3 gets a price
    assert apply([(1, "5", None, "b"), (3, "7", "x", "a")], FEB) == {"new": 0, "changed": 1, "gone": 1}
    march = [(1, "5", None, "b"), (2, "6", "x", "a"), (3, "7", None, "a")]
    expected = {(1, JAN, None, "5", None), (2, JAN, FEB, "6", "x"), (2, MAR, None, "6", "x"),
                (3, JAN, FEB, None, "x"), (3, FEB, MAR, "7", "x"), (3, MAR, None, "7", None)}
    for _ in range(2):
        assert apply(march, MAR) == {"new": 1, "changed": 1, "gone": 0}
        rows = read_history(spark, folder).select("id", "valid_from", "valid_to", "price", "room").collect()
        assert len(rows) == 6 and {tuple(r) for r in rows} == expected
    assert apply([], MAR) == {"new": 0, "changed": 0, "gone": 2}
    assert read_history(spark, folder).where("valid_to IS NULL").count() == 0
