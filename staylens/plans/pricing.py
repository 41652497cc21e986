"""Price-model jobs: features, design matrix, split, fits, comparison, persistence, scoring.

The feature table is written as the ml_features stage together with its
category levels. Fitted models are saved under the stage root; the best one
is stored with a fingerprint of the rows it was trained on, so reload,
scoring and attribution jobs reuse it instead of refitting.
"""

from __future__ import annotations

import hashlib
import json
import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.attribution import attribution_table, row_attributions
from staylens.functions.columns import round_half_away
from staylens.operators import cleaning, warehouse
from staylens.operators import features as FE
from staylens.operators import prediction as PR
from staylens.operators.joins import join_small
from staylens.plans.base import Snapshot, report
from staylens.plans.explore import host_dimension
from staylens.sources.tables import read_stage, write_stage

log = logging.getLogger("staylens")

FEATURE_SUMMARY_COLUMNS = ["listing_id", "price", "review_scores_rating", "amenities_count",
                            "accommodates_x_bedrooms", "occupancy_rate_pct", "neighbourhood_median_price"]


def write_features(spark: SparkSession, base: str) -> tuple[DataFrame, FE.FeatureLevels]:
    """Build the feature table, write it and its levels as stages, report has_reviews counts."""
    snap = Snapshot(spark, base)
    feats, levels = FE.build_features(snap.master, host_dimension(snap.listings))
    stored = write_stage(feats, spark, "ml_features", base)
    write_stage(spark.createDataFrame([(json.dumps(asdict(levels)),)], "levels string"), spark, "ml_features_levels", base)
    counts = {str(r[0]): r[1] for r in stored.groupBy("has_reviews").count().collect()}
    report("build_features has_reviews", counts)
    return stored, levels


def build_features(spark: SparkSession, base: str) -> DataFrame:
    return write_features(spark, base)[0].select(*FEATURE_SUMMARY_COLUMNS)


def matrix_of(spark: SparkSession, base: str) -> DataFrame:
    feats, _ = write_features(spark, base)
    names = FE.feature_names(feats)
    dropped = FE.incomplete_rows(feats, names).count()
    report("model_matrix", {"dropped_for_null_features": dropped})
    return FE.model_matrix(feats, names)


def model_matrix(spark: SparkSession, base: str) -> DataFrame:
    return matrix_of(spark, base)


def split_matrix(spark: SparkSession, base: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    return PR.holdout_split(matrix_of(spark, base), "listing_id", test, seed)


def holdout_split(spark: SparkSession, base: str) -> DataFrame:
    return split_matrix(spark, base).select("listing_id", "split")


def _train(split: DataFrame) -> DataFrame:
    return split.filter(F.col("split") == "train")


def fit_linear_price(spark: SparkSession, base: str) -> DataFrame:
    split = split_matrix(spark, base).cache()
    names = split.select("feature_names").first()[0]
    model = PR.fit(PR.linear_estimator(), _train(split))
    rows = [("intercept", float(model.intercept))] + [(n, float(b)) for n, b in zip(names, model.coefficients)]
    return spark.createDataFrame(rows, "term string, coef double")


def _scored_rows(model, split: DataFrame) -> DataFrame:
    return PR.score(model, split.withColumn("actual_price", F.expm1("label")),
                    keep=["listing_id", "split", "actual_price"])


def fit_forest_price(spark: SparkSession, base: str) -> DataFrame:
    split = split_matrix(spark, base).cache()
    return _scored_rows(PR.fit(PR.forest_estimator(), _train(split)), split)


def fit_boosted_price(spark: SparkSession, base: str) -> DataFrame:
    split = split_matrix(spark, base).cache()
    return _scored_rows(PR.fit(PR.boosted_estimator(), _train(split)), split)


def cross_validated_mae(spark: SparkSession, base: str, folds: int = 5) -> DataFrame:
    train = _train(split_matrix(spark, base)).cache()
    maes = PR.cross_validated_maes(PR.estimators(), train, folds)
    return spark.createDataFrame([(k, float(v)) for k, v in maes.items()], "model string, cv_mae double")


def _fingerprint(split: DataFrame, base: str) -> str:
    """Names the rows, their split and the model settings; the order and partitioning of rows don't matter."""
    row = F.xxhash64("listing_id", "split", "label", "features", "feature_names")
    r = split.agg(F.count(F.lit(1)), F.bit_xor(row), F.sum(F.pmod(row, F.lit(1 << 31)))).first()
    return hashlib.sha1(json.dumps([base, *r, PR.settings()]).encode()).hexdigest()


def fit_and_compare(spark: SparkSession, split: DataFrame, folds: int, folder: str) -> tuple[DataFrame, list[str]]:
    """Fit the three models on train rows, measure them on test rows and save them in ``folder``.

    With ``folds``, each is cross-validated as well. Returns the comparison
    table and the model names, best first; ``best`` and ``best_tree`` (for
    attributions) are saved last, so that finding ``best`` means all are there.
    """
    train = PR.fold_column(_train(split), folds=max(folds, 1)).cache()
    test = split.filter(F.col("split") == "test").withColumn("actual_price", F.expm1("label")).cache()
    names = split.select("feature_names").first()[0]
    fitted = PR.fit_side_by_side(PR.estimators(), train, [None, *range(folds)])
    rows = []
    for name, (model, *without_fold) in fitted.items():
        PR.save_model(spark, f"{folder}/{name}", model, name, names)
        m = PR.regression_metrics(PR.score(model, test, keep=["actual_price"])).first()
        rows.append((name, m["mae"], m["rmse"], m["mape_pct"], PR.held_out_mae(without_fold, train) if folds else None))
    table = spark.createDataFrame(rows, "model string, mae double, rmse double, mape double, cv double")
    mae = round_half_away("mae", 2)
    linear_mae = table.filter(F.col("model") == PR.LINEAR).select(mae).scalar()
    out = table.select(
        "model", mae.alias("test_mae"), round_half_away("rmse", 2).alias("test_rmse"),
        round_half_away("mape", 1).alias("test_mape_pct"), round_half_away("cv", 2).alias("cv_mae"),
        round_half_away((linear_mae - mae) / linear_mae * F.lit(100.0), 1).alias("pct_improvement_vs_linear"),
    )
    order = [r[0] for r in sorted(rows, key=lambda r: (r[1], PR.MODEL_NAMES.index(r[0])))]
    best_tree = next(name for name in order if name != PR.LINEAR)
    PR.save_model(spark, f"{folder}/best_tree", fitted[best_tree][0], best_tree, names)
    PR.save_model(spark, f"{folder}/best", fitted[order[0]][0], order[0], names)
    return out, order


def train_price_models(spark: SparkSession, base: str) -> DataFrame:
    """Fit, score, cross-validate and compare the three models; keep the best."""
    split = split_matrix(spark, base).cache()
    table, order = fit_and_compare(spark, split, folds=5, folder=_fingerprint(split, base))
    report("train_price_models", {"best": order[0]})
    return write_stage(table.coalesce(1), spark, "model_comparison", base)


def saved_model(spark: SparkSession, name: str):
    """A saved model, its kind and feature names; None when there is none."""
    try:
        return PR.load_model(spark, name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise


def best_model(spark: SparkSession, base: str, which: str = "best"):
    """The best model for this snapshot, its kind and feature names, and the split matrix.

    Models are stored under the fingerprint of their rows and settings, so
    those of other snapshots stay; they are fitted when not there yet.
    """
    split = split_matrix(spark, base).cache()
    folder = _fingerprint(split, base)
    found = saved_model(spark, f"{folder}/{which}") if saved_model(spark, f"{folder}/best") else None
    if not found:
        fit_and_compare(spark, split, folds=0, folder=folder)
        found = PR.load_model(spark, f"{folder}/{which}")
    return (*found, split)


def model_reload_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score test rows with the model in memory and with a copy saved and loaded in a new session."""
    model, name, names, split = best_model(spark, base)
    test = split.filter(F.col("split") == "test")
    copy = f"reload-{uuid.uuid4().hex}"
    PR.save_model(spark, copy, model, name, names)
    reloaded, _, _ = PR.load_model(spark.newSession(), copy)
    before = PR.score(model, test, keep=["listing_id", "features"]).withColumnRenamed(
        "predicted_price", "predicted_before")
    return PR.score(reloaded, before, keep=["listing_id", "predicted_before"]).withColumnRenamed(
        "predicted_price", "predicted_after")


def score_frame(model, names: list[str], rows: DataFrame) -> DataFrame:
    """Align any table with some feature columns to the model and predict prices."""
    return PR.score(model, FE.align_features(rows, names), keep=["listing_id"])


def score_listings(spark: SparkSession, base: str) -> DataFrame:
    model, _, names, _ = best_model(spark, base)
    return score_frame(model, names, read_stage(spark, "ml_features", base))


def feature_attributions(spark: SparkSession, base: str) -> DataFrame:
    """What each feature adds to the best tree model's log price, for every test row.

    The attributions are stored first, as ranking the features reads them again.
    """
    model, _, names, split = best_model(spark, base, "best_tree")
    per_row = row_attributions(model, split.filter(F.col("split") == "test"))
    return attribution_table(write_stage(per_row, spark, "feature_attributions", base), names)


def save_price_model(spark: SparkSession, listings: DataFrame, calendar: DataFrame, name: str) -> None:
    """Fit boosted trees to one snapshot and save them as ``name`` with all that features take from other listings.

    That is the category levels, the median rating, the room counts of each
    room type and the median price of each neighbourhood.
    """
    clean = cleaning.clean_listings(listings)
    master = write_stage(warehouse.enrich_listings(clean, warehouse.calendar_occupancy(calendar)), spark, "model_listings", name)
    feats, levels = FE.build_features(master, host_dimension(listings))
    names = FE.feature_names(feats)
    split = PR.holdout_split(FE.model_matrix(feats, names)).cache()
    PR.save_model(spark, name, PR.fit(PR.boosted_estimator(), _train(split)), PR.BOOSTED, names)
    split.unpersist()
    medians = [F.median(c).alias(f"usual_{c}") for c in cleaning.ROOM_COUNT_COLUMNS]
    write_stage(spark.createDataFrame([(json.dumps(asdict(levels)),)], "levels string"), spark, "model_levels", name)
    write_stage(master.groupBy("room_type").agg(*medians).unionByName(master.agg(*medians), allowMissingColumns=True), spark, "model_rooms", name)
    write_stage(master.select("neighbourhood_cleansed", "neighbourhood_median_price").where("neighbourhood_cleansed is not null").distinct(),
                spark, "model_neighbourhoods", name)


def price_listings(spark: SparkSession, listings: DataFrame, calendar: DataFrame, name: str) -> DataFrame:
    """Suggest a price for each raw listing with the model saved as ``name``: id, price_clean and predicted_price.

    A suggestion depends on the saved model, the listing's own row and its own
    calendar rows. Values the model never saw set no indicator, and features
    that stay null count as 0.
    """
    model, _, names = PR.load_model(spark, name)
    levels = FE.FeatureLevels(**json.loads(read_stage(spark, "model_levels", name).first()["levels"]))
    rooms = read_stage(spark, "model_rooms", name)
    overall = rooms.where("room_type is null").drop("room_type").first()
    counts = cleaning.ROOM_COUNT_COLUMNS
    rows = cleaning.review_flags(cleaning.clean_flags(cleaning.flag_missing(cleaning.add_clean_price(listings))))
    rows = warehouse.attach_occupancy(rows, warehouse.calendar_occupancy(calendar))
    rows = join_small(rows, rooms.where("room_type is not null"), "room_type", "left")
    rows = rows.withColumns({c: F.coalesce(c, f"usual_{c}", F.lit(overall[f"usual_{c}"])) for c in counts})
    rows = join_small(rows, read_stage(spark, "model_neighbourhoods", name), "neighbourhood_cleansed", "left")
    features = FE.align_features(FE.apply_levels(FE.own_columns(rows, "host_is_superhost"), levels), names, "price")
    return PR.score(model, features, keep=["listing_id", "price"]).select(
        F.col("listing_id").alias("id"), F.col("price").alias("price_clean"), "predicted_price")


def market_transfer(rows: DataFrame, market: str) -> DataFrame:
    """Fit a price model in each market and measure it in all: train_market, test_market, n_test, mae, rmse, mape_pct.

    ``rows`` are ``feature_rows`` with a ``market`` column of few values.
    Category levels and the median rating come from the market that a model was
    trained in; errors are those of hold-out rows, in price units.
    """
    spark = rows.sparkSession
    markets = FE.distinct_values(rows, market)

    def errors(trained: str) -> list[tuple]:
        levels = FE.learn_levels(rows.where(F.col(market) == trained))
        matrix = {m: PR.holdout_split(FE.model_matrix(FE.apply_levels(rows.where(F.col(market) == m), levels))) for m in markets}
        model = PR.fit(PR.boosted_estimator(), _train(matrix[trained]))
        return [(trained, m, *PR.regression_metrics(PR.score(model, split.where("split = 'test'").withColumn("actual_price", F.expm1("label")), keep=["actual_price"])).first())
                for m, split in matrix.items()]

    with ThreadPoolExecutor(max_workers=4) as pool:
        found = [r for part in pool.map(errors, markets) for r in part]
    return spark.createDataFrame(found, "train_market string, test_market string, n_test long, mae double, rmse double, mape_pct double")


# --- reference SQL (DuckDB) stating what the feature table holds ---------------

def _build_features_sql() -> str:
    from staylens.plans.warehouse import MASTER_LISTINGS_SQL
    return MASTER_LISTINGS_SQL + """
, h AS (
  SELECT DISTINCT host_id, host_name,
         CASE host_is_superhost WHEN 't' THEN true WHEN 'f' THEN false END AS host_is_superhost,
         host_listings_count,
         CASE host_identity_verified WHEN 't' THEN true WHEN 'f' THEN false END AS host_identity_verified,
         CASE host_has_profile_pic WHEN 't' THEN true WHEN 'f' THEN false END AS host_has_profile_pic
  FROM listings
), r AS (
  SELECT m.id AS listing_id, m.price_clean AS price, m.review_scores_rating,
         coalesce(len(list_filter(string_split(regexp_replace(m.amenities, '[\\[\\]"]', '', 'g'), ','),
                                  lambda x: NOT regexp_matches(x, '^\\s*$'))), 0) AS amenities_count,
         CAST(m.accommodates AS DOUBLE) * m.bedrooms_i AS accommodates_x_bedrooms,
         m.occupancy_rate_pct, m.neighbourhood_median_price
  FROM m JOIN h ON m.host_id = h.host_id
  WHERE m.price_clean IS NOT NULL AND NOT m.flagged AND m.neighbourhood_cleansed IS NOT NULL
), med AS (SELECT median(review_scores_rating) AS x FROM r)
SELECT listing_id, price, coalesce(review_scores_rating, med.x) AS review_scores_rating, amenities_count,
       accommodates_x_bedrooms, occupancy_rate_pct, neighbourhood_median_price
FROM r, med
"""


BUILD_FEATURES_SQL = _build_features_sql()
