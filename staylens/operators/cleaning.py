"""Cleaning of the raw listings snapshot.

``clean_listings`` keeps every row: it drops the columns the source always
leaves empty, parses price, flags missing and implausibly high prices, turns
``t``/``f`` text into booleans, parses dates strictly, imputes room counts by
room-type median and adds review flags and price per bedroom.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.columns import clean_flag, clean_money, safe_ratio, strict_date
from staylens.operators.joins import join_small

# Columns the listings export always leaves empty; they are dropped.
EMPTY_SOURCE_COLUMNS = [
    "neighborhood_overview", "host_since", "host_response_time", "host_response_rate",
    "host_acceptance_rate", "host_thumbnail_url", "host_neighbourhood",
    "host_total_listings_count", "host_verifications", "neighbourhood",
    "neighbourhood_group_cleansed", "calendar_updated", "license", "instant_bookable",
]

# Text flags written as t/f by the export.
FLAG_COLUMNS = ["host_is_superhost", "host_has_profile_pic", "host_identity_verified", "has_availability"]

# Date columns written as text by the export.
DATE_COLUMNS = ["last_scraped", "first_review", "last_review", "calendar_last_scraped"]

# Room counts imputed by room-type median.
ROOM_COUNT_COLUMNS = ["bathrooms", "bedrooms", "beds"]

# Share of priced listings above which a price counts as an artifact.
ARTIFACT_QUANTILE = 0.99


def drop_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Drop the named columns; names that are absent are ignored."""
    present = [n for n in names if n in df.columns]
    return df.drop(*present) if present else df


def add_clean_price(df: DataFrame, src: str = "price", out: str = "price_clean") -> DataFrame:
    return df.withColumn(out, clean_money(F.col(src), src))


def flag_missing(df: DataFrame, col: str = "price_clean", out: str = "price_missing") -> DataFrame:
    return df.withColumn(out, F.col(col).isNull())


def exact_quantile(df: DataFrame, col: str, q: float) -> Column:
    """The exact ``q`` quantile (linear interpolation) of the non-null values, as a scalar.

    It is a scalar subquery: computed once by a partial/final aggregation
    that keeps one count per distinct value, then used as a constant.
    """
    return df.select(F.percentile(F.col(col), F.lit(q))).scalar()


def flag_above_quantile(df: DataFrame, col: str = "price_clean", q: float = ARTIFACT_QUANTILE,
                        out: str = "price_likely_artifact") -> DataFrame:
    """True when strictly above the exact quantile; a null value gives false."""
    cut = exact_quantile(df, col, q)
    return df.withColumn(out, F.coalesce(F.col(col) > cut, F.lit(False)))


def clean_flags(df: DataFrame, cols: list[str] = FLAG_COLUMNS) -> DataFrame:
    return df.withColumns({c: clean_flag(c) for c in cols if c in df.columns})


def parse_dates(df: DataFrame, cols: list[str] = DATE_COLUMNS) -> DataFrame:
    return df.withColumns({c: strict_date(c) for c in cols if c in df.columns})


def impute_group_median(df: DataFrame, cols: list[str] = ROOM_COUNT_COLUMNS,
                        by: str = "room_type") -> DataFrame:
    """Fill nulls with the group median, then with the median of the filled column.

    Group medians come from one grouped aggregation (partial per task, so a
    hot group never lands whole in one task) and are attached with a
    size-checked broadcast join.
    """
    stats = df.groupBy(by).agg(*[F.median(c).alias(f"__grp_{c}") for c in cols])
    joined = join_small(df, stats, by, "left")
    filled = joined.withColumns({c: F.coalesce(F.col(c), F.col(f"__grp_{c}")) for c in cols})
    filled = filled.drop(*[f"__grp_{c}" for c in cols])
    overall = filled.select(F.struct(*[F.median(c).alias(c) for c in cols])).scalar()
    return filled.withColumns({c: F.coalesce(F.col(c), overall.getField(c)) for c in cols})


def review_flags(df: DataFrame, count_col: str = "number_of_reviews") -> DataFrame:
    n = F.col(count_col)
    return df.withColumns({
        "has_reviews": F.coalesce(n > 0, F.lit(False)),
        "is_new_listing": F.coalesce(n == 0, F.lit(False)),
    })


def add_price_per_bedroom(df: DataFrame) -> DataFrame:
    return df.withColumn("price_per_bedroom", safe_ratio("price_clean", "bedrooms"))


def price_flags(raw: DataFrame, q: float = ARTIFACT_QUANTILE) -> DataFrame:
    """Raw listings plus ``price_clean``, ``price_missing`` and ``price_likely_artifact``.

    The light base for reports that only need the price population.
    """
    df = add_clean_price(raw)
    df = flag_missing(df)
    return flag_above_quantile(df, q=q)


def clean_listings(raw: DataFrame, q: float = ARTIFACT_QUANTILE) -> DataFrame:
    """The cleaned listings table; the row count never changes."""
    df = drop_columns(raw, EMPTY_SOURCE_COLUMNS)
    df = price_flags(df, q)
    df = clean_flags(df)
    df = parse_dates(df)
    df = impute_group_median(df)
    df = review_flags(df)
    return add_price_per_bedroom(df)


def range_violations(df: DataFrame) -> DataFrame:
    """Counts of negative prices and impossible coordinates; nulls never count."""
    return df.agg(
        F.count_if(F.col("price_clean") < 0).alias("negative_prices"),
        F.count_if((F.col("latitude") < -90) | (F.col("latitude") > 90)).alias("invalid_latitude"),
        F.count_if((F.col("longitude") < -180) | (F.col("longitude") > 180)).alias("invalid_longitude"),
    )
