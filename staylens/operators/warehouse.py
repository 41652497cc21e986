"""Calendar occupancy, the listing master table and the star schema.

The calendar is reduced to one row per listing before it meets the listings
(aggregate before join), so the join never sees the calendar's row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.columns import pct, round_half_away
from staylens.operators.joins import join_small

HOST_COLUMNS = ["host_id", "host_name", "host_is_superhost", "host_listings_count",
                "host_identity_verified", "host_has_profile_pic"]
PROPERTY_COLUMNS = ["property_type", "room_type", "accommodates", "bedrooms", "bathrooms", "beds"]
NEIGHBOURHOOD_STAT_COLUMNS = ["neighbourhood_listing_count", "neighbourhood_median_price",
                              "neighbourhood_avg_rating"]


def calendar_occupancy(calendar: DataFrame) -> DataFrame:
    """Per listing id: days, booked days (``available = 'f'``), booked %, mean minimum
    nights and the first and last date.

    A plain grouped aggregation: each task pre-aggregates its rows per id, so
    a listing exported once per bed and day costs one partial row per task.
    Minimum nights are summed as exact integers, so the mean does not depend
    on row order or partitioning.
    """
    totals = calendar.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("total_days"),
        F.count_if(F.col("available") == F.lit("f")).alias("booked_days"),
        F.sum(F.col("minimum_nights").cast("decimal(38,0)")).alias("min_nights_sum"),
        F.min("date").alias("calendar_start"),
        F.max("date").alias("calendar_end"),
    )
    return finish_occupancy(totals)


def finish_occupancy(totals: DataFrame) -> DataFrame:
    """Occupancy columns from per-listing totals (shared by the batch and streaming jobs)."""
    return totals.select(
        "listing_id",
        F.col("total_days").cast("bigint"),
        F.col("booked_days").cast("bigint"),
        round_half_away(pct("booked_days", "total_days"), 2).alias("occupancy_rate_pct"),
        (F.col("min_nights_sum").cast("double") / F.col("total_days").cast("double")).alias("avg_minimum_nights"),
        "calendar_start", "calendar_end",
    )


def attach_occupancy(listings: DataFrame, occupancy: DataFrame) -> DataFrame:
    """Left join on ``id = listing_id``: listings without calendar rows keep nulls."""
    occ = occupancy.select("listing_id", "booked_days", "occupancy_rate_pct", "avg_minimum_nights")
    return listings.join(occ, listings["id"] == occ["listing_id"], "left")


def neighbourhood_stats(clean: DataFrame, key: str = "neighbourhood_cleansed") -> DataFrame:
    """Per non-null neighbourhood: rows, median non-null price (flagged included)
    and mean non-null rating."""
    return (
        clean.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("neighbourhood_listing_count"),
            F.median("price_clean").alias("neighbourhood_median_price"),
            F.avg("review_scores_rating").alias("neighbourhood_avg_rating"),
        )
    )


def enrich_listings(clean: DataFrame, occupancy: DataFrame) -> DataFrame:
    """The listing master table: one row per cleaned listing."""
    df = attach_occupancy(clean, occupancy)
    df = df.withColumn("estimated_revenue_365d",
                       F.col("price_clean") * F.col("estimated_occupancy_l365d").cast("double"))
    stats = neighbourhood_stats(clean)
    df = join_small(df, stats, "neighbourhood_cleansed", "left")
    return df.withColumn("review_frequency", F.coalesce(F.col("reviews_per_month"), F.lit(0.0)))


def dim_host(master: DataFrame) -> DataFrame:
    """Distinct host attribute combinations; a host can have several rows."""
    return master.select(*HOST_COLUMNS).distinct()


def dim_neighbourhood(master: DataFrame) -> DataFrame:
    return master.select(
        F.col("neighbourhood_cleansed").alias("neighbourhood"), *NEIGHBOURHOOD_STAT_COLUMNS
    ).distinct()


def dim_property(master: DataFrame) -> DataFrame:
    return master.select(F.col("id").alias("listing_id"), *PROPERTY_COLUMNS).distinct()


def fact_listings(master: DataFrame) -> DataFrame:
    return master.select(
        F.col("id").alias("listing_id"),
        "host_id",
        F.col("neighbourhood_cleansed").alias("neighbourhood"),
        F.col("price_clean").alias("price"),
        "price_missing", "price_likely_artifact", "occupancy_rate_pct", "booked_days",
        "estimated_revenue_365d", "number_of_reviews", "has_reviews", "is_new_listing",
        "review_scores_rating", "review_frequency", "price_per_bedroom",
    )


def star_tables(master: DataFrame) -> dict[str, DataFrame]:
    return {
        "dim_host": dim_host(master),
        "dim_neighbourhood": dim_neighbourhood(master),
        "dim_property": dim_property(master),
        "fact_listings": fact_listings(master),
    }
