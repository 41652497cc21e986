"""Review sentiment: sampling, scoring, categories and comparison with ratings.

Without a scorer, cue words are counted by built-in expressions. A scorer turns
a batch of texts into three-class logits (negative, neutral, positive) inside
``mapInPandas``, so texts move to Python in Arrow batches. The score is
P(positive) - P(negative) of the softmax.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from staylens.operators.aggregates import ranked, sample_n
from staylens.session import ship_package

# Upper bounds of the sentiment categories on the score scale [-1, 1].
NEGATIVE_MAX, NEUTRAL_MAX = -0.05, 0.05

Scorer = Callable[[list[str]], np.ndarray]


def prepare_reviews(reviews: DataFrame, n: int | None = 5000, seed: int = 42, chars: int = 500) -> DataFrame:
    """Reviews with non-null comments, an exact seeded sample of n (all when None), text cut to ``chars``."""
    rows = reviews.filter(F.col("comments").isNotNull())
    if n is not None:
        rows = sample_n(rows, n, "id", seed)
    return rows.select("listing_id", "id", "date", F.substring("comments", 1, chars).alias("comment_text"))


def softmax_score(logits: np.ndarray) -> np.ndarray:
    """P(positive) - P(negative) from rows of (negative, neutral, positive) logits."""
    z = logits - logits.max(axis=1, keepdims=True)
    e = np.exp(z)
    p = e / e.sum(axis=1, keepdims=True)
    return p[:, 2] - p[:, 0]


# Cue words: English first, then a few common German, French and Spanish ones.
POSITIVE = ["great", "good", "excellent", "amazing", "perfect", "clean", "comfortable", "friendly",
            "helpful", "lovely", "beautiful", "wonderful", "recommend", "spotless", "cozy", "nice",
            "fantastic", "stunning", "responsive", "quiet", "toll", "super", "sauber", "parfait",
            "propre", "excelente", "limpio", "genial"]
NEGATIVE = ["bad", "dirty", "noisy", "terrible", "awful", "broken", "rude", "poor", "smelly",
            "disappointing", "worst", "uncomfortable", "cancelled", "canceled", "problem", "unsafe",
            "schmutzig", "laut", "sale", "bruyant", "sucio", "ruidoso"]


def word_score(text: Column) -> Column:
    """The score of the whole text by a small multilingual word list.

    Logits are the counts of negative and positive cue words, with a neutral
    logit of one; it is a baseline, not a substitute for a trained model.
    """
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}_]+")
    negative, positive = [F.size(F.filter(words, lambda w: w.isin(cues))) for cues in (NEGATIVE, POSITIVE)]
    most = F.greatest(negative, positive, F.lit(1))
    n, neutral, p = [F.exp(x - most) for x in (negative, F.lit(1), positive)]
    return (p - n) / (n + neutral + p)


def score_reviews(reviews: DataFrame, scorer: Scorer | None = None, text: str = "comment_text",
                  batch_size: int = 32) -> DataFrame:
    """Add ``score`` in [-1, 1]: by the word list, or from the scorer's logits, batch by batch inside tasks."""
    if scorer is None:
        return reviews.withColumn("score", word_score(F.col(text)))
    ship_package(reviews.sparkSession)
    schema = StructType(list(reviews.schema.fields) + [StructField("score", DoubleType())])

    def run(batches):
        for pdf in batches:
            texts = pdf[text].tolist()
            scores = np.empty(len(texts))
            for s in range(0, len(texts), batch_size):
                scores[s:s + batch_size] = softmax_score(np.asarray(scorer(texts[s:s + batch_size]), dtype=float))
            yield pdf.assign(score=scores)

    return reviews.mapInPandas(run, schema)


def sentiment_category(score: str = "score"):
    s = F.col(score)
    return (F.when((s > -1) & (s <= NEGATIVE_MAX), F.lit("Negative"))
            .when((s > NEGATIVE_MAX) & (s <= NEUTRAL_MAX), F.lit("Neutral"))
            .when((s > NEUTRAL_MAX) & (s <= 1), F.lit("Positive")))


def sentiment_buckets(scored: DataFrame) -> DataFrame:
    return scored.groupBy(sentiment_category().alias("sentiment_category")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"))


def sentiment_vs_rating(scored: DataFrame, listings: DataFrame) -> DataFrame:
    """Mean review score per listing beside its rating rescaled from [1, 5] to [-1, 1]."""
    per = scored.groupBy("listing_id").agg(F.avg("score").alias("avg_sentiment_score"))
    rated = listings.filter(F.col("review_scores_rating").isNotNull()).select(
        F.col("id").alias("listing_id"), "review_scores_rating")
    norm = (F.col("review_scores_rating") - 1) / 4 * 2 - 1
    return per.join(rated, "listing_id", "inner").select(
        "listing_id", "avg_sentiment_score", "review_scores_rating", norm.alias("rating_normalized"),
        (F.col("avg_sentiment_score") - norm).alias("divergence"))


def divergence_extremes(svr: DataFrame, n: int = 5) -> DataFrame:
    cols = ["listing_id", "avg_sentiment_score", "review_scores_rating", "divergence"]
    high = ranked(svr, F.col("divergence").desc(), F.col("listing_id").asc(), k=n)
    low = ranked(svr, F.col("divergence").asc(), F.col("listing_id").asc(), k=n)
    return high.select(F.lit("high").alias("side"), "rank", *cols).unionByName(
        low.select(F.lit("low").alias("side"), "rank", *cols))


def divergence_evidence(scored_reviews: DataFrame, extremes: DataFrame, n: int = 3, chars: int = 300,
                        text: str = "comments") -> DataFrame:
    """The n newest reviews (largest id, copies once) of each extreme listing, shortened.

    ``extremes`` is at most two lists of a few listings, broadcast as such;
    the per-listing top n is a group limit applied in every task before the
    shuffle, so a listing with very many reviews never lands whole in one task.
    """
    from pyspark.sql import Window
    picks = extremes.select("side", "listing_id")
    rows = scored_reviews.filter(F.col(text).isNotNull()).join(
        F.broadcast(picks.select("listing_id").distinct()), "listing_id", "left_semi")
    w = Window.partitionBy("listing_id").orderBy(F.col("id").desc())
    top = rows.withColumn("__r", F.dense_rank().over(w)).filter(F.col("__r") <= n).dropDuplicates(["id"])
    return top.join(F.broadcast(picks), "listing_id").select(
        "side", "listing_id", "id", "date", "score", F.substring(text, 1, chars).alias("comment_excerpt"))


def pearson_with_p(df: DataFrame, x: str, y: str) -> tuple[int, float | None, float | None]:
    from staylens.functions import distributions as D
    from staylens.operators.temporal_geo import guarded_corr
    r = df.agg(F.count(F.lit(1)).alias("n"), guarded_corr(x, y).alias("r")).first()
    n, rv = int(r["n"]), r["r"]
    if rv is None or n < 2 or (isinstance(rv, float) and math.isnan(rv)):
        return n, None, None
    if n < 3:
        return n, float(rv), None
    if abs(rv) >= 1.0:
        return n, float(rv), 0.0
    t = rv * math.sqrt((n - 2) / (1 - rv * rv))
    return n, float(rv), D.t_sf_two_sided(t, n - 2)

