"""Jobs without reference SQL, checked against pandas/NumPy versions of the same rows."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from staylens.functions import distributions as D
from staylens.operators import sentiment as SE
from staylens.plans import guidance, inference, pricing, reviews
from staylens.plans.base import Snapshot, valid


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.01"


def test_correlation_matrix_matches_pandas(spark, base):
    rows = inference.regression_rows(Snapshot(spark, base)).toPandas()
    expected = rows[inference.REGRESSION_COLUMNS].corr()
    got = inference.regression_correlation_matrix(spark, base).toPandas()
    assert len(got) == 64
    for r in got.itertuples():
        assert r.r == pytest.approx(expected.loc[r.row_var, r.col_var], rel=1e-9, abs=1e-12)


def test_price_intervals_match_t_formula(spark, base):
    rows = valid(Snapshot(spark, base).priced).select("room_type", "price_clean").toPandas()
    got = inference.room_type_price_intervals(spark, base).toPandas().set_index("room_type")
    for room, g in rows.groupby("room_type"):
        n, m, s = len(g), g["price_clean"].mean(), g["price_clean"].std(ddof=1)
        half = D.t_ppf(0.975, n - 1) * s / np.sqrt(n)
        assert got.loc[room, "n"] == n
        assert got.loc[room, "ci_lower_95"] == pytest.approx(m - half, abs=0.006)
        assert got.loc[room, "ci_upper_95"] == pytest.approx(m + half, abs=0.006)


def test_build_features_levels_and_rows(spark, base):
    feats, levels = pricing.write_features(spark, base)
    pdf = feats.toPandas()
    assert len(levels.property_types) <= 11
    assert set(levels.indicator_names()) <= set(pdf.columns)
    assert f"room_{sorted(levels.room_types)[0]}" not in pdf.columns
    assert pdf["review_scores_rating"].notna().all()
    assert (pdf["accommodates_x_bedrooms"] == pdf["accommodates"] * pdf["bedrooms"]).all()
    snap = Snapshot(spark, base)
    valid_ids = set(r[0] for r in valid(snap.priced).filter(F.col("neighbourhood_cleansed").isNotNull())
                    .select("id").collect())
    assert set(pdf["listing_id"]) <= valid_ids


def test_review_sample_is_exact_and_cut(spark, data_dir):
    base = f"{data_dir}/odd"
    sample = reviews.prepare_review_sample(spark, base, n=500).toPandas()
    assert len(sample) == 500
    assert sample["comment_text"].notna().all()
    assert (sample["comment_text"].str.len() <= 500).all()
    all_rows = reviews.prepare_review_sample(spark, base, n=10 ** 9).count()
    with_comments = Snapshot(spark, base).reviews.filter(F.col("comments").isNotNull()).count()
    assert all_rows == with_comments


def test_sentiment_scores_do_not_depend_on_batch_size(spark, data_dir):
    sample = reviews.prepare_review_sample(spark, f"{data_dir}/odd", n=300)
    a = {r["id"]: r["score"] for r in SE.score_reviews(sample, batch_size=1).collect()}
    b = {r["id"]: r["score"] for r in SE.score_reviews(sample, batch_size=64).collect()}
    assert a == pytest.approx(b)
    assert all(-1.0 <= v <= 1.0 for v in a.values())


def test_word_scores_cover_the_whole_comment(spark, tmp_path):
    # Made-up reviews
    texts = ["Great, GREAT place; not dirty", "", "x" * 600 + " awful awful", "goods great_ sauber!", "good " * 2_000]
    rows = [(1, i, t) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "listing_id long, id long, comments string").withColumn("date", F.current_date()).write.parquet(f"{tmp_path}/reviews.parquet")
    counts = [(1, 2), (0, 0), (2, 0), (0, 1), (0, 2_000)]
    found = {r["id"]: r for r in reviews.score_review_sentiment(spark, str(tmp_path)).collect()}
    for i, (negative, positive) in enumerate(counts):
        assert found[i]["score"] == pytest.approx(SE.softmax_score(np.array([[negative, 1.0, positive]]))[0])
        assert found[i]["comment_text"] == texts[i][:500]
    logits = lambda batch: np.array([[len(t) % 3, 1.0, len(t) % 5] for t in batch])
    sample = reviews.prepare_review_sample(spark, str(tmp_path))
    assert [{r["id"]: r["score"] for r in SE.score_reviews(sample, logits, batch_size=n).collect()} for n in (1, 64)] == [
        {i: pytest.approx(SE.softmax_score(logits([t[:500]]))[0]) for i, t in enumerate(texts)}] * 2


def test_divergence_extremes_match_sorting(spark):
    rows = [(i, float(s), 4.0, float(s) - 0.5) for i, s in enumerate([0.3, -0.2, 0.9, 0.9, -0.7, 0.1, 0.0])]
    svr = spark.createDataFrame(rows, "listing_id long, avg_sentiment_score double, review_scores_rating double, "
                                      "divergence double")
    got = SE.divergence_extremes(svr, n=3).toPandas()
    pdf = pd.DataFrame(rows, columns=["listing_id", "s", "r", "divergence"])
    high = pdf.sort_values(["divergence", "listing_id"], ascending=[False, True]).head(3)["listing_id"].tolist()
    low = pdf.sort_values(["divergence", "listing_id"], ascending=[True, True]).head(3)["listing_id"].tolist()
    assert got[got.side == "high"].sort_values("rank")["listing_id"].tolist() == high
    assert got[got.side == "low"].sort_values("rank")["listing_id"].tolist() == low


def test_nearest_ranks_only_pairs_that_a_step_can_settle(spark, monkeypatch):
    """Pairs farther than a step's cell width are not kept; shared spots, rare groups and null groups get the same neighbours as by brute force."""
    random = np.random.default_rng(3)
    spots = [(float(a), float(b)) for a, b in random.normal(13, 0.01, (40, 2))]
    points = [(i, "a" if i < 55 else "b" if i < 58 else None, *spots[i % 40]) for i in range(60)]
    rows = spark.createDataFrame(points, "id long, group string, latitude double, longitude double")
    frame, kept = type(rows), []
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self: kept.append(checkpoint(self)) or kept[-1])
    got = {(r["id"], r["price"]) for r in guidance.nearest(rows, rows.withColumn("price", F.col("id") * 1.0), 3).collect()}

    steps = [x for x in kept if "km" in x.columns]
    assert len(steps) > 2
    for width, pairs in zip(guidance.CELLS, steps):
        assert pairs.where(F.col("km") >= guidance.KM_PER_DEGREE * width).isEmpty()
    expected = set()
    for i, group, lat, lon in points:
        others = sorted((np.sqrt((lat - y) ** 2 + (lon - x) ** 2), j) for j, g, y, x in points if j != i and g == group and g)
        expected |= {(i, float(j)) for _, j in others[:3]}
    assert got == expected
