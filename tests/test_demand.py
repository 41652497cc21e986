from __future__ import annotations

import numpy as np
import pandas as pd

from staylens.plans.demand import demand_forecast, forecast_demand


def test_history_columns_match_pandas_and_backtest_beats_repeating(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    got = demand_forecast(spark, base).toPandas()
    reviews, listings = (pd.read_parquet(f"{base}/{t}.parquet") for t in ("reviews", "listings"))
    rows = reviews[["listing_id", "date"]].merge(listings[["id", "neighbourhood_cleansed"]], left_on="listing_id", right_on="id")
    month = pd.PeriodIndex(pd.to_datetime(rows["date"]), freq="M")
    end = month.max()
    counts = rows.groupby([rows["neighbourhood_cleansed"], month]).size()
    assert sorted(set(got["year_month"])) == [str(end + i) for i in range(12)]
    assert set(got["neighbourhood"]) == set(rows.loc[month < end, "neighbourhood_cleansed"])
    assert np.isfinite(got["forecast"]).all() and (got["forecast"] >= 0).all()
    for name, g in got.groupby("neighbourhood"):
        n = lambda m: counts.get((name, m), 0)
        assert len(g) == 12 and all(r.last_year == n(pd.Period(r.year_month) - 12) for r in g.itertuples())
        assert np.allclose(g["baseline_mae"], np.mean([abs(n(end - i) - n(end - i - 12)) for i in range(1, 13)]))
    assert (got["backtest_mae"] <= got["baseline_mae"]).all() and got["backtest_mae"].sum() < got["baseline_mae"].sum()


def test_steady_growth_is_followed(spark):
    start = 2020 * 12
    rows = [("a", start + i, 100 * 2 ** (i // 12)) for i in range(36)] + [("new", start + 36, 5), ("late", start + 35, 1)]
    got = forecast_demand(spark.createDataFrame(rows, "neighbourhood string, month int, n long")).toPandas()
    a = got[got["neighbourhood"] == "a"]
    assert np.allclose(a["forecast"], 800, rtol=0.02) and (a["last_year"] == 400).all()
    assert set(got["neighbourhood"]) == {"a", "late"}
    assert forecast_demand(spark.createDataFrame([], "neighbourhood string, month int, n long")).count() == 0
