"""Review sentiment learned from ratings: quality, independence of a listing's own rating, later reviews."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from staylens.operators import review_learning as RL
from staylens.operators import sentiment as SE
from staylens.plans import reviews
from staylens.plans.base import Snapshot


def test_words_of_spaced_and_unspaced_scripts(spark):
    # Made-up review texts
    rows = spark.createDataFrame([("Great<br/>great stay, 10/10",), ("很干净 ok",), (" ",)], "t string")
    assert [r[0] for r in rows.select(RL.review_words(F.col("t"))).collect()] == [["great", "stay", "10"], ["很干", "净", "ok"], []]


def test_scores_follow_ratings_of_listings_never_seen(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    scored = reviews.learn_review_sentiment(spark, base).cache()
    snap = Snapshot(spark, base)
    assert scored.count() == snap.reviews.where("comments is not null").select("id").distinct().count()
    assert scored.where("score is null or abs(score) > 1").isEmpty()
    n, r, _ = SE.pearson_with_p(SE.sentiment_vs_rating(scored, snap.listings), "avg_sentiment_score", "review_scores_rating")
    assert n > 1_000 and r > 0.4
    later = spark.createDataFrame([(1, 1, "Dirty, noisy and smelly"), (2, 1, "Spotless, comfortable and friendly"), (3, 1, "")],
                                  "id long, listing_id long, comments string")  # made-up reviews
    score = {r["id"]: r["score"] for r in reviews.score_later_reviews(spark, later, base).collect()}
    assert score[1] < -0.5 < 0 == score[3] < score[2]


def test_a_listings_own_rating_and_row_order_leave_its_scores_alone(spark):
    # Made-up reviews: words 'w0' to 'w6' in turn
    texts = spark.range(400).select("id", (F.col("id") % 40).alias("listing_id"), F.concat(F.lit("stay w"), F.col("id") % 7).alias("comments"))
    ratings = spark.range(40).select(F.col("id").alias("listing_id"), (F.lit(5.0) - F.col("id") % 7 / 10).alias("rating"))

    def scores(texts, ratings):
        found = RL.score_with_effects(texts, RL.learn_word_effects(texts, ratings, shrinkage=5), RL.listing_fold())
        return {r["id"]: r["score"] for r in found.collect()}

    before = scores(texts, ratings)
    assert before == scores(texts.orderBy(F.desc("id")).repartition(3), ratings)
    changed = scores(texts, ratings.withColumn("rating", F.when(F.col("listing_id") == 3, 1.0).otherwise(F.col("rating"))))
    assert changed != before
    assert all(changed[i] == before[i] for i in before if i % 40 == 3)


def test_no_rated_listing_gives_neutral_scores(spark):
    texts = spark.createDataFrame([(1, 1, "good")], "id long, listing_id long, comments string")
    none = spark.createDataFrame([], "listing_id long, rating double")
    assert RL.score_with_effects(texts, RL.learn_word_effects(texts, none), RL.listing_fold()).first()["score"] == pytest.approx(0.0)
