"""Hypothesis tests, confidence intervals, correlations and the price regression.

Every job aggregates its rows in Spark and returns a small result table.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions import distributions as D
from staylens.functions.columns import is_weekend, round_half_away
from staylens.operators import inference as I
from staylens.operators.joins import semi_join_small
from staylens.plans.base import Snapshot, valid
from staylens.session import ship_package
from staylens.plans.explore import host_dimension, neighbourhood_dimension

TEST_SCHEMA = ("hypothesis string, test string, statistic double, p_value double, "
               "effect_size double, effect_size_type string")
MANN_WHITNEY = "Mann-Whitney U"
ANOVA = "One-way ANOVA"
COHENS_D = "Cohen's d"
ETA_SQUARED = "eta-squared"

# Response and predictors of the price regression, in design order.
REGRESSION_RESPONSE = "price"
REGRESSION_PREDICTORS = ["number_of_reviews", "review_scores_rating", "occupancy_rate_pct",
                         "accommodates", "bedrooms", "bathrooms", "beds"]
REGRESSION_COLUMNS = [REGRESSION_RESPONSE] + REGRESSION_PREDICTORS


def _test_row(spark: SparkSession, hypothesis: str, test: str, res: I.TestResult, effect_type: str) -> DataFrame:
    return spark.createDataFrame([(hypothesis, test, res.statistic, res.p_value, res.effect_size, effect_type)],
                                 TEST_SCHEMA)


def room_type_price_test(spark: SparkSession, base: str) -> DataFrame:
    """Entire homes against private rooms, one-sided: are entire homes dearer?"""
    rows = valid(Snapshot(spark, base).priced)
    rt = F.col("room_type")
    first = F.when(rt == "Entire home/apt", True).when(rt == "Private room", False)
    res = I.mann_whitney_cohens_d(rows, "price_clean", first, "greater")
    return _test_row(spark, "H1", MANN_WHITNEY, res, COHENS_D)


def superhost_rating_test(spark: SparkSession, base: str) -> DataFrame:
    """Superhosts against other hosts on review rating, one-sided.

    Ratings are counted per (host, rating) before the join to the host
    dimension, so a host with many listings adds one row per distinct
    rating rather than one per listing; the join's fan-out is kept as weight.
    """
    snap = Snapshot(spark, base)
    rated = snap.listings.filter(F.col("review_scores_rating").isNotNull())
    per_host = rated.groupBy("host_id", "review_scores_rating").agg(F.count(F.lit(1)).alias("w"))
    joined = per_host.join(host_dimension(snap.listings).select("host_id", "host_is_superhost"), "host_id")
    res = I.mann_whitney_cohens_d(joined, "review_scores_rating", F.col("host_is_superhost"), "greater", weight="w")
    return _test_row(spark, "H2", MANN_WHITNEY, res, COHENS_D)


def review_count_price_test(spark: SparkSession, base: str, cut: int = 10) -> DataFrame:
    rows = valid(Snapshot(spark, base).priced)
    first = F.col("number_of_reviews") > cut
    res = I.mann_whitney_cohens_d(rows, "price_clean", first, "two-sided")
    return _test_row(spark, "H3", MANN_WHITNEY, res, COHENS_D)


def neighbourhood_price_anova(spark: SparkSession, base: str, min_n: int = 30) -> DataFrame:
    """Valid prices across neighbourhoods with at least ``min_n`` listings (all listings counted)."""
    priced = Snapshot(spark, base).priced
    big = neighbourhood_dimension(priced).filter(F.col("neighbourhood_listing_count") >= min_n).select(
        F.col("neighbourhood").alias("neighbourhood_cleansed"))
    rows = semi_join_small(valid(priced), big, "neighbourhood_cleansed")
    res = I.one_way_anova(rows, "price_clean", "neighbourhood_cleansed")
    return _test_row(spark, "H4", ANOVA, res, ETA_SQUARED)


def weekend_min_nights_test(spark: SparkSession, base: str) -> DataFrame:
    """Minimum stays on weekend against weekday calendar days, two-sided."""
    cal = Snapshot(spark, base).calendar
    res = I.mann_whitney_cohens_d(cal, "minimum_nights", is_weekend("date"), "two-sided")
    return _test_row(spark, "H5 (adapted)", MANN_WHITNEY, res, COHENS_D)


def hypothesis_suite(spark: SparkSession, base: str) -> DataFrame:
    """The five tests, one row each, written as the results table."""
    from staylens.sources.tables import write_stage
    parts = [room_type_price_test, superhost_rating_test, review_count_price_test,
             neighbourhood_price_anova, weekend_min_nights_test]
    with ThreadPoolExecutor(max_workers=len(parts)) as pool:
        results = list(pool.map(lambda f: f(spark, base).collect(), parts))
    rows = [r for part in results for r in part]
    out = spark.createDataFrame(rows, TEST_SCHEMA)
    return write_stage(out.coalesce(1), spark, "hypothesis_test_results", base)


def _t_quantiles(p: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([D.t_ppf(a, b) if b and b > 0 else float("nan") for a, b in zip(p, dof)])


def t_quantile(p, dof):
    """Student-t quantile as a column, evaluated per aggregated row in Arrow batches."""
    return F.pandas_udf(_t_quantiles, "double")(p, dof)


def room_type_price_intervals(spark: SparkSession, base: str, confidence: float = 0.95) -> DataFrame:
    """Mean valid price per room type with a Student-t interval."""
    ship_package(spark)
    rows = valid(Snapshot(spark, base).priced)
    g = rows.groupBy("room_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg("price_clean").alias("m"), F.stddev_samp("price_clean").alias("s"))
    t = t_quantile(F.lit((1 + confidence) / 2), (F.col("n") - 1).cast("double"))
    half = t * F.col("s") / F.sqrt(F.col("n").cast("double"))
    ok = F.col("n") >= 2
    return g.select(
        "room_type", "n", round_half_away("m", 2).alias("mean_price"),
        F.when(ok, round_half_away(F.col("m") - half, 2)).alias("ci_lower_95"),
        F.when(ok, round_half_away(F.col("m") + half, 2)).alias("ci_upper_95"),
    )


# --- regression ----------------------------------------------------------------

def regression_rows(snap: Snapshot) -> DataFrame:
    """COMPLETE rows: valid listings with the response and all seven predictors present."""
    m = valid(snap.master)
    return m.select(
        F.col("id").alias("listing_id"),
        F.col("price_clean").alias("price"),
        *[F.col(c).cast("double").alias(c) for c in REGRESSION_PREDICTORS],
    ).na.drop(subset=REGRESSION_COLUMNS)


def regression_correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    rows = regression_rows(Snapshot(spark, base))
    mom = I.moments(rows, REGRESSION_COLUMNS)
    r = I.correlation(mom)
    out = []
    for i, a in enumerate(REGRESSION_COLUMNS):
        for j, b in enumerate(REGRESSION_COLUMNS):
            val = 1.0 if i == j and np.isfinite(mom.cov[i, i]) and mom.cov[i, i] > 0 else r[i, j]
            out.append((a, b, None if not np.isfinite(val) else float(val)))
    return spark.createDataFrame(out, "row_var string, col_var string, r double")


def price_correlations(spark: SparkSession, base: str) -> DataFrame:
    from staylens.operators.aggregates import ranked
    m = regression_correlation_matrix(spark, base).filter(F.col("col_var") == REGRESSION_RESPONSE)
    return ranked(m.select(F.col("row_var").alias("variable"), "r"),
                  F.col("r").desc_nulls_last(), F.col("variable").asc()).select("rank", "variable", "r")


def _fit(rows: DataFrame, y: str = REGRESSION_RESPONSE) -> I.OlsFit:
    mom = I.moments(rows, [y] + REGRESSION_PREDICTORS)
    fit = I.ols_from_moments(mom, y, REGRESSION_PREDICTORS)
    fit.sse = I.refine_sse(rows, fit, y, REGRESSION_PREDICTORS)
    return fit


COEF_SCHEMA = "term string, coef double, std_err double, t double, p_value double, ci_lower double, ci_upper double"


def ols_coefficients(spark: SparkSession, base: str) -> DataFrame:
    fit = _fit(regression_rows(Snapshot(spark, base)).cache())
    return spark.createDataFrame(I.coefficient_table(fit), COEF_SCHEMA)


def fit_stats_row(fit: I.OlsFit) -> tuple:
    n, p = fit.n, fit.p
    r2 = fit.r_squared
    df_model, df_resid = p - 1, n - p
    f = (r2 / df_model) / ((1 - r2) / df_resid) if r2 < 1 else float("inf")
    ll = fit.log_likelihood()
    return (n, df_model, df_resid, r2, 1 - (1 - r2) * (n - 1) / df_resid, f,
            D.f_sf(f, df_model, df_resid), ll, 2 * p - 2 * ll, p * math.log(n) - 2 * ll)


def ols_fit_stats(spark: SparkSession, base: str) -> DataFrame:
    fit = _fit(regression_rows(Snapshot(spark, base)).cache())
    return spark.createDataFrame([fit_stats_row(fit)], (
        "n_obs bigint, df_model bigint, df_resid bigint, r_squared double, adj_r_squared double, "
        "f_statistic double, f_p_value double, log_likelihood double, aic double, bic double"))


def ols_diagnostics(spark: SparkSession, base: str) -> DataFrame:
    """Residual skew, kurtosis, Jarque-Bera, omnibus, Durbin-Watson (by listing id) and condition number."""
    rows = regression_rows(Snapshot(spark, base)).cache()
    fit = _fit(rows)
    res = rows.select("listing_id", I.residual(fit, REGRESSION_RESPONSE, REGRESSION_PREDICTORS).alias("e"))
    dw_num = I.ordered_square_diff_sum(res, "listing_id", "e")
    r = res.agg(F.count(F.lit(1)).alias("n"), F.skewness("e").alias("s"), F.kurtosis("e").alias("k"),
                F.sum(F.col("e") * F.col("e")).alias("sse")).select("*", dw_num.alias("dw")).first()
    n, skew, kurt = float(r["n"]), float(r["s"]), float(r["k"]) + 3.0
    jb = n / 6.0 * (skew ** 2 + (kurt - 3.0) ** 2 / 4.0)
    omni = I.skew_z(skew, n) ** 2 + I.kurtosis_z(kurt, n) ** 2
    eig = np.linalg.eigvalsh(fit.xtx)
    cond = math.sqrt(eig.max() / eig.min()) if eig.min() > 0 else float("inf")
    return spark.createDataFrame([(skew, kurt, jb, D.chi2_sf_2df(jb), omni, D.chi2_sf_2df(omni),
                                   float(r["dw"]) / float(r["sse"]), cond)], (
        "skew double, kurtosis double, jarque_bera double, jb_p_value double, omnibus double, "
        "omnibus_p_value double, durbin_watson double, condition_number double"))


def log_price_ols(spark: SparkSession, base: str) -> DataFrame:
    """The regression on ln(price) over rows with a positive price, with both R-squared."""
    rows = regression_rows(Snapshot(spark, base)).filter(F.col("price") > 0).withColumn(
        "log_price", F.log(F.col("price"))).cache()
    fit = _fit(rows, "log_price")
    plain = _fit(rows, REGRESSION_RESPONSE)
    table = [t + (fit.r_squared, plain.r_squared) for t in I.coefficient_table(fit)]
    return spark.createDataFrame(table, COEF_SCHEMA + ", r_squared double, r_squared_price double")


def variance_inflation(spark: SparkSession, base: str) -> DataFrame:
    rows = regression_rows(Snapshot(spark, base)).cache()
    mom = I.moments(rows, REGRESSION_PREDICTORS)
    corr = I.correlation(mom)
    vif = np.diag(np.linalg.pinv(corr))
    fit = I.ols_from_moments(I.moments(rows, REGRESSION_COLUMNS), REGRESSION_RESPONSE, REGRESSION_PREDICTORS)
    out = [("const", float(fit.n * fit.xtx_inv[0, 0]))] + [(c, float(v)) for c, v in zip(REGRESSION_PREDICTORS, vif)]
    return spark.createDataFrame(out, "feature string, VIF double")


# --- reference SQL (DuckDB) stating what the correlation jobs return ---------------

def _correlation_sql() -> str:
    from staylens.plans.warehouse import MASTER_LISTINGS_SQL
    source = {"price": "price_clean", "number_of_reviews": "number_of_reviews",
              "review_scores_rating": "review_scores_rating", "occupancy_rate_pct": "occupancy_rate_pct",
              "accommodates": "accommodates", "bedrooms": "bedrooms_i", "bathrooms": "bathrooms_i", "beds": "beds_i"}
    cols = ", ".join(f"CAST({source[c]} AS DOUBLE) AS {c}" for c in REGRESSION_COLUMNS)
    complete = " AND ".join(f"{c} IS NOT NULL" for c in REGRESSION_COLUMNS)
    cells = "\n  UNION ALL ".join(
        f"SELECT '{a}' AS row_var, '{b}' AS col_var, corr({a}, {b}) AS r FROM rows"
        for a in REGRESSION_COLUMNS for b in REGRESSION_COLUMNS)
    return MASTER_LISTINGS_SQL + f"""
, rows AS (
  SELECT * FROM (SELECT {cols} FROM m WHERE price_clean IS NOT NULL AND NOT flagged) WHERE {complete}
), cells AS (
  {cells}
)
"""


REGRESSION_CORRELATION_MATRIX_SQL = _correlation_sql() + """
SELECT row_var, col_var, CASE WHEN isnan(r) THEN NULL ELSE r END AS r FROM cells
"""

PRICE_CORRELATIONS_SQL = _correlation_sql() + """
SELECT CAST(row_number() OVER (ORDER BY r DESC NULLS LAST, row_var ASC) AS INTEGER) AS rank,
       row_var AS variable, r
FROM cells WHERE col_var = 'price'
"""
