"""A sentiment score for reviews, learned from the ratings of the reviewed listings.

A word is as positive as the listings it is written about are well rated.
Its effect is the mean rating of the reviews that use it, less the mean rating
of all reviews, shrunk towards zero when few reviews use it. No word list,
labelled text or pretrained model is involved, so any language in the reviews
is learned alike.

Listings are dealt into folds. Reviews are scored with effects that leave out
their own listing's fold, so a listing's rating never reaches the scores of its
own reviews. Leaving a fold out is a subtraction of its sums: one pass over the
words serves all folds. Ratings and effects are summed as whole numbers, so
scores don't depend on the order of rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5
UNIT = 1_000_000  # ratings and effects are kept in millionths
SHRINKAGE = 200  # reviews that a word's mean is balanced against

# Scripts written without spaces are cut into pairs of letters.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"
WORD = rf"[{UNSPACED}]{{1,2}}|[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED}]]+"


def review_words(text: Column) -> Column:
    """The distinct lower-case words of a review; <br/> is a line break."""
    plain = F.lower(F.regexp_replace(text, r"(?i)<br\s*/?>", "\n"))
    return F.array_distinct(F.regexp_extract_all(plain, F.lit(WORD), F.lit(0)))


def listing_fold(listing: str = "listing_id", folds: int = FOLDS, seed: int = 42) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.lit("sentiment"), F.col(listing)), F.lit(folds)).cast("int")


def learn_word_effects(reviews: DataFrame, ratings: DataFrame, folds: int = FOLDS, shrinkage: int = SHRINKAGE, seed: int = 42) -> DataFrame:
    """Columns word and effects: one effect per left-out fold, and last the effect learned from all listings.

    ``reviews`` holds listing_id and comments, ``ratings`` listing_id and
    rating, once per listing. Effects are millionths of twice their usual size,
    so that a single typical word moves a score by about a half.
    """
    rated = reviews.join(ratings.where("rating is not null"), "listing_id").select(
        listing_fold(folds=folds, seed=seed).alias("fold"), F.round(F.col("rating") * UNIT).cast("long").alias("rating"), review_words(F.col("comments")).alias("words"))

    def sums(name: str) -> list[Column]:
        value = F.col(name) if name == "rating" else F.lit(1)
        return [F.coalesce(F.sum(F.when(F.col("fold") == k, value)), F.lit(0)).alias(f"{name}_{k}") for k in range(folds)]

    def without(row, name: str, k: int):
        return reduce(lambda a, b: a + b, [row[f"{name}_{i}"] for i in range(folds) if i != k])

    total = rated.agg(*sums("n"), *sums("rating")).first()
    usual = [without(total, "rating", k) / max(without(total, "n", k), 1) for k in range(folds + 1)]
    words = rated.select("fold", "rating", F.explode("words").alias("word")).groupBy("word").agg(*sums("n"), *sums("rating"))
    c = {name: F.col(name) for name in words.columns}
    effects = words.select("word", *[without(c, "n", k).alias(f"uses_{k}") for k in range(folds + 1)],
                           *[F.round((without(c, "rating", k) - without(c, "n", k) * usual[k]) / (without(c, "n", k) + shrinkage)).cast("long").alias(f"effect_{k}")
                             for k in range(folds + 1)]).cache()
    size = effects.agg(*[F.sqrt(F.sum(F.col(f"uses_{k}") * F.col(f"effect_{k}").cast("decimal(20,0)") * F.col(f"effect_{k}")).cast("double")
                                / F.sum(f"uses_{k}")) for k in range(folds + 1)]).first()
    return effects.select("word", F.array(*[F.round(F.col(f"effect_{k}") * UNIT / (2 * (size[k] or 1.0))).cast("long") for k in range(folds + 1)]).alias("effects"))


def score_with_effects(reviews: DataFrame, effects: DataFrame, fold: Column | None = None) -> DataFrame:
    """id, listing_id and score in [-1, 1] of each review: its words' effects over the root of their number, squashed.

    ``fold`` names the effects to use; by default those learned from all
    listings, for reviews that came later. Texts without a known word score 0.
    Ids are unique and comments not null.
    """
    fold = F.lit(-1) if fold is None else fold + 1
    words = reviews.select("id", "listing_id", fold.alias("_at"), review_words(F.col("comments")).alias("_words"))
    words = words.select("id", "listing_id", "_at", F.size("_words").alias("_n"), F.explode_outer("_words").alias("word"))
    found = words.join(effects, "word", "left").groupBy("id", "listing_id", "_n").agg(F.sum(F.element_at("effects", F.col("_at"))).alias("_sum"))
    score = F.tanh(F.col("_sum") / UNIT / F.sqrt(F.greatest("_n", F.lit(1))))
    return found.select("id", "listing_id", F.coalesce(score, F.lit(0.0)).alias("score"))
