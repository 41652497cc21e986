"""Review text jobs: languages, the seeded review sample and its sentiment scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions.languages import language, letters, writing_system
from staylens.operators import sentiment as SE
from staylens.operators.review_learning import learn_word_effects, listing_fold, score_with_effects
from staylens.plans.base import Snapshot
from staylens.sources.tables import read_stage, write_stage


def prepare_review_sample(spark: SparkSession, base: str, n: int = 5000, seed: int = 42,
                          chars: int = 500) -> DataFrame:
    return SE.prepare_reviews(Snapshot(spark, base).reviews, n, seed, chars)


def score_review_sentiment(spark: SparkSession, base: str, scorer: SE.Scorer | None = None,
                           n: int = 5000, seed: int = 42) -> DataFrame:
    """Sentiment score of each sampled review: P(positive) - P(negative).

    ``scorer`` maps a batch of texts to (negative, neutral, positive) logits;
    without one the word-list baseline is used. The whole comment is scored;
    only the text shown is cut.
    """
    whole = prepare_review_sample(spark, base, n, seed, chars=2**31 - 1)
    return SE.score_reviews(whole, scorer).withColumn("comment_text", F.substring("comment_text", 1, 500))


def learn_review_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Score every review by words whose effect is learned from the ratings of other listings.

    The learned effects are stored for ``score_later_reviews``.
    """
    snap = Snapshot(spark, base)
    reviews = snap.reviews.where("comments is not null").select("id", "listing_id", "comments").dropDuplicates(["id"])
    ratings = snap.listings.groupBy(F.col("id").alias("listing_id")).agg(F.max("review_scores_rating").alias("rating"))
    effects = write_stage(learn_word_effects(reviews, ratings), spark, "review_word_effects", base)
    return score_with_effects(reviews, effects, listing_fold())


def score_later_reviews(spark: SparkSession, reviews: DataFrame, base: str) -> DataFrame:
    """Score reviews (id, listing_id, comments) that came after the snapshot ``base``, with what was learned there."""
    return score_with_effects(reviews.where("comments is not null"), read_stage(spark, "review_word_effects", base))


def review_language_mix(spark: SparkSession, base: str) -> DataFrame:
    """Reviews per year, writing system and language, to size what a multilingual sentiment model must handle."""
    text = F.regexp_replace(F.coalesce("comments", F.lit("")), r"(?i)<br\s*/?>", " ")
    rows = (Snapshot(spark, base).reviews.select(F.date_format("date", "yyyy").alias("year"), text.alias("text"))
            .withColumn("letters", letters(F.col("text"))).withColumn("writing_system", writing_system(F.col("letters")))
            .withColumn("language", language(F.col("text"), F.col("letters"), F.col("writing_system"))))
    counts = rows.groupBy("year", "writing_system", "language").agg(F.count(F.lit(1)).alias("n_reviews"))
    of_year = F.sum("n_reviews").over(Window.partitionBy("year"))
    return counts.withColumns({
        "share_pct": F.col("n_reviews") * 100 / of_year,
        "system_share_pct": F.sum("n_reviews").over(Window.partitionBy("year", "writing_system")) * 100 / of_year,
    })
