"""Batch jobs from the raw exports to the published star schema.

Each job takes a Spark session and a snapshot folder holding
``listings.parquet``, ``calendar.parquet``, ``reviews.parquet`` and
``neighbourhoods.parquet``. Stage-writing jobs overwrite their stage, so a rerun
after a stop at any point gives the same outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.columns import pct, round_half_away
from staylens.operators import cleaning, warehouse
from staylens.plans.base import Snapshot, observed, report
from staylens.sources.tables import publish_table, table_counts, write_stage

CLEAN_COLUMNS = [
    "id", "price_clean", "price_missing", "price_likely_artifact", "host_is_superhost",
    "host_has_profile_pic", "host_identity_verified", "has_availability", "last_scraped",
    "first_review", "last_review", "calendar_last_scraped", "bathrooms", "bedrooms", "beds",
    "has_reviews", "is_new_listing", "price_per_bedroom",
]
OCCUPANCY_COLUMNS = ["listing_id", "total_days", "booked_days", "occupancy_rate_pct",
                     "avg_minimum_nights", "calendar_start", "calendar_end"]
MASTER_COLUMNS = ["id", "listing_id", "booked_days", "occupancy_rate_pct", "avg_minimum_nights",
                  "estimated_revenue_365d", "neighbourhood_listing_count",
                  "neighbourhood_median_price", "neighbourhood_avg_rating", "review_frequency"]
STAR_TABLES = ["dim_host", "dim_neighbourhood", "dim_property", "fact_listings"]


def write_clean_listings(spark: SparkSession, base: str) -> DataFrame:
    """Clean the raw listings, report quality counts and write the listings_clean stage."""
    snap = Snapshot(spark, base)
    clean, obs = observed(
        snap.clean, "clean_listings",
        rows=F.count(F.lit(1)),
        negative_prices=F.count_if(F.col("price_clean") < 0),
        invalid_latitude=F.count_if((F.col("latitude") < -90) | (F.col("latitude") > 90)),
        invalid_longitude=F.count_if((F.col("longitude") < -180) | (F.col("longitude") > 180)),
        price_missing=F.count_if(F.col("price_missing")),
        flagged=F.count_if(F.col("price_likely_artifact")),
    )
    stored = write_stage(clean, spark, "listings_clean", base)
    m = obs.get
    rows = max(m["rows"], 1)
    report("clean_listings", {**m, "pct_price_missing": round(100.0 * m["price_missing"] / rows, 2),
                              "pct_flagged": round(100.0 * m["flagged"] / rows, 2)})
    return stored


def clean_listings(spark: SparkSession, base: str) -> DataFrame:
    return write_clean_listings(spark, base).select(*CLEAN_COLUMNS)


def write_calendar_occupancy(spark: SparkSession, base: str) -> DataFrame:
    return write_stage(Snapshot(spark, base).occupancy, spark, "calendar_occupancy", base)


def calendar_occupancy(spark: SparkSession, base: str) -> DataFrame:
    """One occupancy row per calendar listing id, written as the calendar_occupancy stage."""
    return write_calendar_occupancy(spark, base).select(*OCCUPANCY_COLUMNS)


def write_master(spark: SparkSession, base: str, clean: DataFrame, occupancy: DataFrame) -> DataFrame:
    master, obs = observed(warehouse.enrich_listings(clean, occupancy), "enrich_listings",
                           without_calendar=F.count_if(F.col("listing_id").isNull()))
    stored = write_stage(master, spark, "listings_master", base)
    report("enrich_listings", obs.get)
    return stored


def enrich_listings(spark: SparkSession, base: str) -> DataFrame:
    """The listing master table, written as the listings_master stage."""
    snap = Snapshot(spark, base)
    return write_master(spark, base, snap.clean, snap.occupancy).select(*MASTER_COLUMNS)


def publish_star(master: DataFrame) -> DataFrame:
    """Publish the four star tables from one stored master and list them."""
    spark = master.sparkSession
    for name, df in warehouse.star_tables(master).items():
        publish_table(df, name)
    counts = table_counts(spark, STAR_TABLES)
    report("build_star_schema", {r["table_name"]: r["n_rows"] for r in counts.collect()})
    return counts


def build_star_schema(spark: SparkSession, base: str) -> DataFrame:
    """Build the master once (as a stage), publish the star tables, return their row counts."""
    snap = Snapshot(spark, base)
    master = write_stage(snap.master, spark, "listings_master", base)
    return publish_star(master)


def refresh_warehouse(spark: SparkSession, base: str) -> DataFrame:
    """Raw files to published star schema; every stage is fully replaced."""
    clean = write_clean_listings(spark, base)
    occupancy = write_calendar_occupancy(spark, base)
    master = write_master(spark, base, clean, occupancy)
    return publish_star(master)


def dim_host(spark: SparkSession, base: str) -> DataFrame:
    return publish_table(Snapshot(spark, base).dim_host, "dim_host")


def dim_neighbourhood(spark: SparkSession, base: str) -> DataFrame:
    return publish_table(Snapshot(spark, base).dim_neighbourhood, "dim_neighbourhood")


def dim_property(spark: SparkSession, base: str) -> DataFrame:
    return publish_table(Snapshot(spark, base).dim_property, "dim_property")


def fact_listings(spark: SparkSession, base: str) -> DataFrame:
    return publish_table(Snapshot(spark, base).fact, "fact_listings")


def neighbourhood_stats(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.neighbourhood_stats(Snapshot(spark, base).clean)


def range_violations(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.range_violations(Snapshot(spark, base).clean)


def price_flag_counts(spark: SparkSession, base: str) -> DataFrame:
    """Missing prices, the artifact cut, flagged rows and listings without calendar rows."""
    snap = Snapshot(spark, base)
    priced = snap.priced
    cut = cleaning.exact_quantile(priced, "price_clean", snap.q)
    cal_ids = snap.calendar.select("listing_id").distinct()
    without = priced.join(cal_ids, priced["id"] == cal_ids["listing_id"], "left_anti")
    return priced.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_listings"),
        F.count_if(F.col("price_missing")).cast("bigint").alias("n_price_missing"),
    ).select(
        "n_listings", "n_price_missing",
        round_half_away(pct("n_price_missing", "n_listings"), 2).alias("pct_price_missing"),
        cut.alias("price_cut"),
        priced.select(F.count_if(F.col("price_likely_artifact")).cast("bigint")).scalar().alias("n_flagged"),
        without.select(F.count(F.lit(1)).cast("bigint")).scalar().alias("n_without_calendar"),
    )


# --- reference SQL (DuckDB) stating what some jobs return ----------------------

CALENDAR_OCCUPANCY_SQL = """
SELECT listing_id, count(*) AS total_days, count(*) FILTER (WHERE available = 'f') AS booked_days,
       sign(count(*) FILTER (WHERE available = 'f') * 100.0 / count(*))
         * floor(abs(count(*) FILTER (WHERE available = 'f') * 100.0 / count(*)) * 100 + 0.5) / 100
         AS occupancy_rate_pct,
       CAST(sum(minimum_nights) AS DOUBLE) / count(*) AS avg_minimum_nights,
       min(date) AS calendar_start, max(date) AS calendar_end
FROM calendar GROUP BY listing_id
"""

NEIGHBOURHOOD_STATS_SQL = """
SELECT neighbourhood_cleansed, count(*) AS neighbourhood_listing_count,
       median(CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE)) AS neighbourhood_median_price,
       avg(review_scores_rating) AS neighbourhood_avg_rating
FROM listings WHERE neighbourhood_cleansed IS NOT NULL GROUP BY neighbourhood_cleansed
"""

PRICE_FLAG_COUNTS_SQL = """
WITH p AS (SELECT id, CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE) AS x FROM listings),
cut AS (SELECT quantile_cont(x, 0.99) AS c FROM p WHERE x IS NOT NULL)
SELECT count(*) AS n_listings, count(*) FILTER (WHERE x IS NULL) AS n_price_missing,
       sign(count(*) FILTER (WHERE x IS NULL) * 100.0 / count(*))
         * floor(abs(count(*) FILTER (WHERE x IS NULL) * 100.0 / count(*)) * 100 + 0.5) / 100 AS pct_price_missing,
       any_value(cut.c) AS price_cut,
       count(*) FILTER (WHERE x > cut.c) AS n_flagged,
       count(*) FILTER (WHERE id NOT IN (SELECT listing_id FROM calendar)) AS n_without_calendar
FROM p, cut
"""

DIM_HOST_SQL = """
SELECT DISTINCT host_id, host_name,
       CASE host_is_superhost WHEN 't' THEN true WHEN 'f' THEN false END AS host_is_superhost,
       host_listings_count,
       CASE host_identity_verified WHEN 't' THEN true WHEN 'f' THEN false END AS host_identity_verified,
       CASE host_has_profile_pic WHEN 't' THEN true WHEN 'f' THEN false END AS host_has_profile_pic
FROM listings
"""

RANGE_VIOLATIONS_SQL = """
SELECT count(*) FILTER (WHERE CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE) < 0) AS negative_prices,
       count(*) FILTER (WHERE latitude < -90 OR latitude > 90) AS invalid_latitude,
       count(*) FILTER (WHERE longitude < -180 OR longitude > 180) AS invalid_longitude
FROM listings
"""

CLEANED_LISTINGS_SQL = """
WITH p AS (
  SELECT *, CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE) AS price_clean FROM listings
), cut AS (
  SELECT quantile_cont(price_clean, 0.99) AS c FROM p WHERE price_clean IS NOT NULL
), g AS (
  SELECT room_type, median(bathrooms) AS gba, median(bedrooms) AS gbe, median(beds) AS gbd
  FROM p WHERE room_type IS NOT NULL GROUP BY room_type
), f1 AS (
  SELECT p.*, coalesce(p.bathrooms, g.gba) AS ba1, coalesce(p.bedrooms, g.gbe) AS be1, coalesce(p.beds, g.gbd) AS bd1
  FROM p LEFT JOIN g ON p.room_type = g.room_type
), o AS (
  SELECT median(ba1) AS oba, median(be1) AS obe, median(bd1) AS obd FROM f1
), c AS (
  SELECT f1.*, coalesce(ba1, o.oba) AS bathrooms_i, coalesce(be1, o.obe) AS bedrooms_i,
         coalesce(bd1, o.obd) AS beds_i, coalesce(f1.price_clean > cut.c, false) AS flagged
  FROM f1, o, cut
)
"""


def _flag_sql(col: str) -> str:
    return f"CASE {col} WHEN 't' THEN true WHEN 'f' THEN false END AS {col}"


def _date_sql(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END AS {col}")


CLEAN_LISTINGS_SQL = CLEANED_LISTINGS_SQL + f"""
SELECT id, price_clean, price_clean IS NULL AS price_missing, flagged AS price_likely_artifact,
       {_flag_sql('host_is_superhost')}, {_flag_sql('host_has_profile_pic')},
       {_flag_sql('host_identity_verified')}, {_flag_sql('has_availability')},
       {_date_sql('last_scraped')}, {_date_sql('first_review')}, {_date_sql('last_review')},
       {_date_sql('calendar_last_scraped')},
       bathrooms_i AS bathrooms, bedrooms_i AS bedrooms, beds_i AS beds,
       coalesce(number_of_reviews > 0, false) AS has_reviews, coalesce(number_of_reviews = 0, false) AS is_new_listing,
       CASE WHEN bedrooms_i = 0 THEN NULL ELSE price_clean / bedrooms_i END AS price_per_bedroom
FROM c
"""

DIM_PROPERTY_SQL = CLEANED_LISTINGS_SQL + """
SELECT DISTINCT id AS listing_id, property_type, room_type, accommodates, bedrooms_i AS bedrooms,
       bathrooms_i AS bathrooms, beds_i AS beds
FROM c
"""

MASTER_LISTINGS_SQL = CLEANED_LISTINGS_SQL + """
, occ AS (
  SELECT listing_id, count(*) FILTER (WHERE available = 'f') AS booked_days,
         sign(count(*) FILTER (WHERE available = 'f') * 100.0 / count(*))
           * floor(abs(count(*) FILTER (WHERE available = 'f') * 100.0 / count(*)) * 100 + 0.5) / 100
           AS occupancy_rate_pct,
         CAST(sum(minimum_nights) AS DOUBLE) / count(*) AS avg_minimum_nights
  FROM calendar GROUP BY listing_id
), nb AS (
  SELECT neighbourhood_cleansed, count(*) AS neighbourhood_listing_count,
         median(price_clean) AS neighbourhood_median_price, avg(review_scores_rating) AS neighbourhood_avg_rating
  FROM c WHERE neighbourhood_cleansed IS NOT NULL GROUP BY neighbourhood_cleansed
), m AS (
  SELECT c.*, occ.listing_id, occ.booked_days, CAST(occ.occupancy_rate_pct AS DOUBLE) AS occupancy_rate_pct,
         occ.avg_minimum_nights, c.price_clean * c.estimated_occupancy_l365d AS estimated_revenue_365d,
         nb.neighbourhood_listing_count, nb.neighbourhood_median_price, nb.neighbourhood_avg_rating,
         coalesce(c.reviews_per_month, 0) AS review_frequency,
         CASE WHEN c.bedrooms_i = 0 THEN NULL ELSE c.price_clean / c.bedrooms_i END AS price_per_bedroom
  FROM c LEFT JOIN occ ON c.id = occ.listing_id
         LEFT JOIN nb ON c.neighbourhood_cleansed = nb.neighbourhood_cleansed
)
"""

ENRICH_LISTINGS_SQL = MASTER_LISTINGS_SQL + """
SELECT id, listing_id, booked_days, occupancy_rate_pct, avg_minimum_nights, estimated_revenue_365d,
       neighbourhood_listing_count, neighbourhood_median_price, neighbourhood_avg_rating, review_frequency
FROM m
"""

FACT_LISTINGS_SQL = MASTER_LISTINGS_SQL + """
SELECT id AS listing_id, host_id, neighbourhood_cleansed AS neighbourhood, price_clean AS price,
       price_clean IS NULL AS price_missing, flagged AS price_likely_artifact, occupancy_rate_pct, booked_days,
       estimated_revenue_365d, number_of_reviews, coalesce(number_of_reviews > 0, false) AS has_reviews,
       coalesce(number_of_reviews = 0, false) AS is_new_listing, review_scores_rating, review_frequency,
       price_per_bedroom
FROM m
"""

DIM_NEIGHBOURHOOD_SQL = MASTER_LISTINGS_SQL + """
SELECT DISTINCT neighbourhood_cleansed AS neighbourhood, neighbourhood_listing_count, neighbourhood_median_price,
       neighbourhood_avg_rating
FROM m
"""

STAR_TABLE_COUNTS_SQL = f"""
SELECT 'dim_host' AS table_name, (SELECT count(*) FROM ({DIM_HOST_SQL})) AS n_rows
UNION ALL SELECT 'dim_neighbourhood', (SELECT count(*) FROM ({DIM_NEIGHBOURHOOD_SQL}))
UNION ALL SELECT 'dim_property', (SELECT count(*) FROM ({DIM_PROPERTY_SQL}))
UNION ALL SELECT 'fact_listings', (SELECT count(*) FROM ({FACT_LISTINGS_SQL}))
"""
