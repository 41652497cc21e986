"""Descriptive, temporal and geographic reports and the dashboard's figures.

Populations: ALL listings; PRICED (a price); UNFLAGGED (price not above the
artifact cut, unpriced kept); VALID (priced and unflagged); RATED (a review
rating). Reports that do not need occupancy never touch the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.columns import amenity_count, round_half_away
from staylens.operators import aggregates as A
from staylens.operators import temporal_geo as G
from staylens.operators.cleaning import clean_flags
from staylens.operators.joins import join_small, semi_join_small
from staylens.plans.base import Snapshot, unflagged, valid

NBHD = "neighbourhood_cleansed"


def neighbourhood_dimension(priced: DataFrame) -> DataFrame:
    """One row per neighbourhood value with its listing count, median price
    (flagged included) and mean rating; a null neighbourhood gets null figures."""
    key = F.col(NBHD)
    agg = priced.groupBy(NBHD).agg(
        F.count(F.lit(1)).cast("bigint").alias("c"),
        F.median("price_clean").alias("m"),
        F.avg("review_scores_rating").alias("r"),
    )
    return agg.select(
        key.alias("neighbourhood"),
        F.when(key.isNotNull(), F.col("c")).alias("neighbourhood_listing_count"),
        F.when(key.isNotNull(), F.col("m")).alias("neighbourhood_median_price"),
        F.when(key.isNotNull(), F.col("r")).alias("neighbourhood_avg_rating"),
    )


def host_dimension(listings: DataFrame) -> DataFrame:
    return clean_flags(listings).select(
        "host_id", "host_name", "host_is_superhost", "host_listings_count",
        "host_identity_verified", "host_has_profile_pic").distinct()


# --- dashboard -------------------------------------------------------------

def dashboard_overview(spark: SparkSession, base: str) -> DataFrame:
    snap = Snapshot(spark, base)
    v = valid(snap.priced_with_occupancy())
    return v.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_listings"),
        round_half_away(F.median("price_clean"), 2).alias("median_price"),
        round_half_away(F.avg("price_clean"), 2).alias("mean_price"),
        round_half_away(F.avg("occupancy_rate_pct"), 1).alias("avg_occupancy"),
        F.count_distinct("host_id").cast("bigint").alias("total_hosts"),
        round_half_away(F.avg("review_scores_rating"), 2).alias("avg_rating"),
    )


def room_type_counts(spark: SparkSession, base: str) -> DataFrame:
    counts = A.counts_by(unflagged(Snapshot(spark, base).priced), "room_type")
    return A.ranked(counts, F.col("n").desc(), F.col("room_type").asc_nulls_last()).select(
        "rank", "room_type", "n")


def occupancy_by_room_type(spark: SparkSession, base: str) -> DataFrame:
    rows = unflagged(Snapshot(spark, base).priced_with_occupancy())
    agg = rows.groupBy("room_type").agg(round_half_away(F.avg("occupancy_rate_pct"), 1).alias("avg_occupancy_pct"))
    return A.ranked(agg, F.col("avg_occupancy_pct").desc_nulls_last(), F.col("room_type").asc_nulls_last()).select(
        "rank", "room_type", "avg_occupancy_pct")


def selected_listings(spark: SparkSession, base: str, room_types: list[str] | None = None,
                      neighbourhoods: list[str] | None = None, default_top: int = 5) -> DataFrame:
    """Unflagged listings of chosen room types and neighbourhoods.

    Choices are matched literally with ``isin``; an empty list selects
    nothing. By default every room type and the ``default_top`` largest
    neighbourhoods are chosen.
    """
    priced = Snapshot(spark, base).priced
    rows = unflagged(priced)
    if room_types is None:
        rows = rows.filter(F.col("room_type").isNotNull())
    else:
        rows = rows.filter(F.col("room_type").isin(list(room_types)))
    if neighbourhoods is None:
        top = A.ranked(A.counts_by(priced.filter(F.col(NBHD).isNotNull()), NBHD),
                       F.col("n").desc(), F.col(NBHD).asc(), k=default_top)
        return semi_join_small(rows, top.select(NBHD), NBHD)
    return rows.filter(F.col(NBHD).isin(list(neighbourhoods)))


def selection_summary(spark: SparkSession, base: str, **choices) -> DataFrame:
    """Price summary per room type for the choices that ``selected_listings`` takes."""
    return selected_listings(spark, base, **choices).groupBy("room_type").agg(
        round_half_away(F.median("price_clean"), 2).alias("median_price"),
        round_half_away(F.avg("price_clean"), 2).alias("mean_price"),
        F.count("price_clean").cast("bigint").alias("n_priced"),
    )


def selection_price_histogram(spark: SparkSession, base: str, bins: int = 40, **choices) -> DataFrame:
    """Prices of the chosen listings in equal-width bins that all room types share."""
    return A.histogram(selected_listings(spark, base, **choices), "price_clean", bins, by="room_type")


def selection_price_boxes(spark: SparkSession, base: str, **choices) -> DataFrame:
    """Box-plot figures of the chosen listings' prices per neighbourhood and room type."""
    rows = selected_listings(spark, base, **choices).select(F.col(NBHD).alias("neighbourhood"), "room_type", "price_clean")
    return A.box_stats(rows, "price_clean", "neighbourhood", "room_type")


def room_type_choices(spark: SparkSession, base: str) -> DataFrame:
    """The distinct room types in code point order, as a filter offers them."""
    types = Snapshot(spark, base).listings.select("room_type").distinct()
    return A.ranked(types, F.col("room_type").asc()).select(F.col("rank").alias("position"), "room_type")


def highest_valid_prices(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The dearest listings that the artifact cut let through."""
    rows = A.ranked(valid(Snapshot(spark, base).clean), F.col("price_clean").desc(), F.col("id").asc(), k=n)
    return rows.select("rank", F.col("id").alias("listing_id"), F.col("price_clean").alias("price"), "accommodates", "bedrooms",
                       (F.col("room_type") == "Hotel room").alias("is_hotel_room"))


PORTFOLIO_BANDS = ["single", "2-5", "6-20", "more"]


def host_portfolio_segments(spark: SparkSession, base: str) -> DataFrame:
    """Listings, mean valid price and mean occupancy by how many listings a host holds.

    Listings are summed per host first, so the host table meets one row per host.
    """
    valid_price = F.when(~F.col("price_likely_artifact"), F.col("price_clean"))
    hosts = Snapshot(spark, base).priced_with_occupancy().groupBy("host_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(valid_price).alias("price"), F.count(valid_price).alias("priced"),
        F.sum("occupancy_rate_pct").alias("occupancy"), F.count("occupancy_rate_pct").alias("counted"))
    band = F.when(F.col("n") == 1, "single").when(F.col("n") <= 5, "2-5").when(F.col("n") <= 20, "6-20").otherwise("more")
    sums = hosts.groupBy(band.alias("segment")).agg(
        F.count("host_id").alias("hosts"), *[F.sum(c).alias(c) for c in ("n", "price", "priced", "occupancy", "counted")])
    bands = spark.createDataFrame([(b,) for b in PORTFOLIO_BANDS], "segment string")
    return bands.join(sums, "segment", "left").select(
        "segment", F.coalesce("hosts", F.lit(0)).cast("bigint").alias("n_hosts"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n_listings"),
        F.try_divide("price", "priced").alias("mean_price"), F.try_divide("occupancy", "counted").alias("mean_occupancy_pct"))


def top_neighbourhoods_by_median_price(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    dim = neighbourhood_dimension(Snapshot(spark, base).priced)
    return A.ranked(dim, F.col("neighbourhood_median_price").desc_nulls_last(),
                    F.col("neighbourhood").asc_nulls_last(), k=n).select(
        "rank", "neighbourhood", "neighbourhood_median_price", "neighbourhood_listing_count")


def top_neighbourhoods_by_volume(spark: SparkSession, base: str, n: int = 8) -> DataFrame:
    dim = neighbourhood_dimension(Snapshot(spark, base).priced)
    return A.ranked(dim, F.col("neighbourhood_listing_count").desc_nulls_last(),
                    F.col("neighbourhood").asc_nulls_last(), k=n).select(
        "rank", "neighbourhood", "neighbourhood_listing_count")


def neighbourhood_rating_leaderboard(spark: SparkSession, base: str, min_n: int = 30, n: int = 5) -> DataFrame:
    dim = neighbourhood_dimension(Snapshot(spark, base).priced).filter(
        F.col("neighbourhood_listing_count") >= min_n)
    cols = ["neighbourhood", "neighbourhood_avg_rating", "neighbourhood_listing_count"]
    top = A.ranked(dim, F.col("neighbourhood_avg_rating").desc_nulls_last(),
                   F.col("neighbourhood").asc_nulls_last(), k=n)
    bottom = A.ranked(dim, F.col("neighbourhood_avg_rating").asc_nulls_first(),
                      F.col("neighbourhood").desc_nulls_first(), k=n)
    return top.select(F.lit("top").alias("side"), "rank", *cols).unionByName(
        bottom.select(F.lit("bottom").alias("side"), "rank", *cols))


def amenity_counts(spark: SparkSession, base: str) -> DataFrame:
    return Snapshot(spark, base).listings.select("id", amenity_count("amenities").alias("amenities_count"))


def room_type_summary(spark: SparkSession, base: str) -> DataFrame:
    rows = Snapshot(spark, base).priced_with_occupancy()
    agg = rows.groupBy("room_type").agg(
        F.avg("price_clean").alias("mean_price"),
        round_half_away(F.avg("occupancy_rate_pct"), 2).alias("avg_occupancy_pct"),
        F.count(F.lit(1)).cast("bigint").alias("n_listings"),
    ).withColumn("avg_price", round_half_away("mean_price", 2))
    return A.ranked(agg, F.col("avg_price").desc_nulls_last(), F.col("room_type").asc_nulls_last()).select(
        "rank", "room_type", "avg_price", "avg_occupancy_pct", "n_listings")


def superhost_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Mean rating by superhost flag over rated listings joined to the host dimension.

    Ratings are first summed per host, so the join meets one row per host
    rather than every listing of a large management company.
    """
    snap = Snapshot(spark, base)
    rated = snap.listings.filter(F.col("review_scores_rating").isNotNull())
    per_host = rated.groupBy("host_id").agg(
        F.sum("review_scores_rating").alias("s"), F.count(F.lit(1)).alias("c"))
    joined = per_host.join(host_dimension(snap.listings).select("host_id", "host_is_superhost"), "host_id")
    return joined.groupBy("host_is_superhost").agg(
        round_half_away(F.sum("s") / F.sum("c"), 3).alias("avg_rating"),
        F.sum("c").cast("bigint").alias("n_listings"),
    )


def high_rating_share(spark: SparkSession, base: str, cut: float = 4.8) -> DataFrame:
    return A.threshold_share(Snapshot(spark, base).listings, "review_scores_rating", cut)


def neighbourhood_room_type_counts(spark: SparkSession, base: str) -> DataFrame:
    counts = A.counts_by(Snapshot(spark, base).listings, NBHD, "room_type")
    return counts.select(F.col(NBHD).alias("neighbourhood"), "room_type", "n")


# --- distributions ---------------------------------------------------------

def price_summary(spark: SparkSession, base: str) -> DataFrame:
    return A.price_summary(valid(Snapshot(spark, base).priced))


def rating_summary(spark: SparkSession, base: str) -> DataFrame:
    return A.describe(Snapshot(spark, base).listings, "review_scores_rating")


def price_box_stats(spark: SparkSession, base: str) -> DataFrame:
    return A.box_stats(valid(Snapshot(spark, base).priced), "price_clean", "room_type")


def top_neighbourhood_medians(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    priced = Snapshot(spark, base).priced
    sizes = A.counts_by(priced.filter(F.col(NBHD).isNotNull()), NBHD, name="n_listings")
    top = A.ranked(sizes, F.col("n_listings").desc(), F.col(NBHD).asc(), k=n).drop("rank")
    rows = join_small(valid(priced), top, NBHD, "inner")
    med = rows.groupBy(NBHD, "n_listings").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_valid"),
        F.median("price_clean").alias("median_price"),
    )
    return A.ranked(med, F.col("median_price").desc(), F.col(NBHD).asc()).select(
        "rank", F.col(NBHD).alias("neighbourhood"), "n_listings", "n_valid", "median_price")


def listings_per_host_frame(listings: DataFrame) -> DataFrame:
    return A.counts_by(listings, "host_id", name="n_listings")


def listings_per_host(spark: SparkSession, base: str) -> DataFrame:
    return listings_per_host_frame(Snapshot(spark, base).listings)


def host_concentration(spark: SparkSession, base: str, fraction: float = 0.01) -> DataFrame:
    return A.top_share(listings_per_host_frame(Snapshot(spark, base).listings), "n_listings", fraction)


def listings_per_host_histogram(spark: SparkSession, base: str, bins: int = 50) -> DataFrame:
    return A.histogram(listings_per_host_frame(Snapshot(spark, base).listings), "n_listings", bins)


def rating_histogram(spark: SparkSession, base: str, bins: int = 30) -> DataFrame:
    return A.histogram(Snapshot(spark, base).listings, "review_scores_rating", bins)


# --- time ------------------------------------------------------------------

def monthly_booking_rate(spark: SparkSession, base: str) -> DataFrame:
    return G.monthly_calendar(Snapshot(spark, base).calendar).select(
        "year_month", "total_days", "booked_days", "booked_pct")


def calendar_price_free_availability(spark: SparkSession, base: str) -> DataFrame:
    """Open and blocked days ahead per neighbourhood and month.

    Days are counted per listing and month before the neighbourhood is joined.
    """
    snap = Snapshot(spark, base)
    months = snap.calendar.groupBy("listing_id", F.date_format("date", "yyyy-MM").alias("year_month")).agg(
        F.count_if(F.col("available") == "t").alias("open"), F.count_if(F.col("available") == "f").alias("blocked"))
    homes = snap.listings.select(F.col("id").alias("listing_id"), F.col(NBHD).alias("neighbourhood"))
    return months.join(homes, "listing_id", "left").groupBy("neighbourhood", "year_month").agg(
        F.sum("open").cast("bigint").alias("open_days"), F.sum("blocked").cast("bigint").alias("blocked_days"))


def monthly_min_nights(spark: SparkSession, base: str) -> DataFrame:
    return G.monthly_calendar(Snapshot(spark, base).calendar).select("year_month", "avg_min_nights")


def yearly_review_volume(spark: SparkSession, base: str) -> DataFrame:
    return G.yearly_counts(Snapshot(spark, base).reviews)


# --- geography -------------------------------------------------------------

GEO_COLUMNS = ["id", "latitude", "longitude", "price_clean", "review_scores_rating", NBHD]


def geo_points_frame(snap: Snapshot) -> DataFrame:
    return G.geo_points(unflagged(snap.priced)).select(*GEO_COLUMNS)


def geo_points(spark: SparkSession, base: str) -> DataFrame:
    return geo_points_frame(Snapshot(spark, base))


def map_points_sample(spark: SparkSession, base: str, n: int = 3000, seed: int = 42) -> DataFrame:
    return A.sample_n(geo_points_frame(Snapshot(spark, base)), n, "id", seed)


def distance_from_centroid(spark: SparkSession, base: str) -> DataFrame:
    return G.distance_from_centroid(geo_points_frame(Snapshot(spark, base))).select(
        "id", "price_clean", "distance_km")


def price_distance_correlation(spark: SparkSession, base: str) -> DataFrame:
    d = G.distance_from_centroid(geo_points_frame(Snapshot(spark, base)))
    return d.filter(F.col("price_clean").isNotNull()).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        G.guarded_corr("distance_km", "price_clean").alias("r"),
    )


def listing_density_grid(spark: SparkSession, base: str, cell_deg: float = 0.01) -> DataFrame:
    return G.density_grid(geo_points_frame(Snapshot(spark, base)), cell_deg)


# --- reference SQL (DuckDB) stating what some reports return -----------------

PRICED_LISTINGS_SQL = """
WITH p AS (
  SELECT *, CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE) AS price_clean FROM listings
), cut AS (
  SELECT quantile_cont(price_clean, 0.99) AS c FROM p WHERE price_clean IS NOT NULL
), f AS (
  SELECT p.*, coalesce(p.price_clean > cut.c, false) AS flagged FROM p, cut
), occ AS (
  SELECT listing_id,
         sign(count(*) FILTER (WHERE available = 'f') * 100.0 / count(*))
           * floor(abs(count(*) FILTER (WHERE available = 'f') * 100.0 / count(*)) * 100 + 0.5) / 100
           AS occupancy_rate_pct
  FROM calendar GROUP BY listing_id
), fo AS (
  SELECT f.*, CAST(occ.occupancy_rate_pct AS DOUBLE) AS occupancy_rate_pct
  FROM f LEFT JOIN occ ON f.id = occ.listing_id
)
"""

HIGH_RATING_SHARE_SQL = """
SELECT count(*) AS n_rated,
       count(*) FILTER (WHERE review_scores_rating >= 4.8) AS n_at_or_above,
       CAST(count(*) FILTER (WHERE review_scores_rating >= 4.8) AS DOUBLE) * 100 / nullif(count(*), 0)
         AS pct_at_or_above
FROM listings WHERE review_scores_rating IS NOT NULL
"""

NEIGHBOURHOOD_ROOM_TYPE_COUNTS_SQL = """
SELECT neighbourhood_cleansed AS neighbourhood, room_type, count(*) AS n
FROM listings GROUP BY neighbourhood_cleansed, room_type
"""

ROOM_TYPE_COUNTS_SQL = PRICED_LISTINGS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, room_type ASC NULLS LAST) AS INTEGER) AS rank,
       room_type, count(*) AS n
FROM f WHERE NOT flagged GROUP BY room_type
"""

OCCUPANCY_BY_ROOM_TYPE_SQL = PRICED_LISTINGS_SQL + """
, g AS (
  SELECT room_type, sign(avg(occupancy_rate_pct)) * floor(abs(avg(occupancy_rate_pct)) * 10 + 0.5) / 10
           AS avg_occupancy_pct
  FROM fo WHERE NOT flagged GROUP BY room_type
)
SELECT CAST(row_number() OVER (ORDER BY avg_occupancy_pct DESC NULLS LAST, room_type ASC NULLS LAST) AS INTEGER)
         AS rank, room_type, avg_occupancy_pct
FROM g
"""

DASHBOARD_OVERVIEW_SQL = PRICED_LISTINGS_SQL + """
SELECT count(*) AS total_listings,
       sign(median(price_clean)) * floor(abs(median(price_clean)) * 100 + 0.5) / 100 AS median_price,
       sign(avg(price_clean)) * floor(abs(avg(price_clean)) * 100 + 0.5) / 100 AS mean_price,
       sign(avg(occupancy_rate_pct)) * floor(abs(avg(occupancy_rate_pct)) * 10 + 0.5) / 10 AS avg_occupancy,
       count(DISTINCT host_id) AS total_hosts,
       sign(avg(review_scores_rating)) * floor(abs(avg(review_scores_rating)) * 100 + 0.5) / 100 AS avg_rating
FROM fo WHERE price_clean IS NOT NULL AND NOT flagged
"""

ROOM_TYPE_SUMMARY_SQL = PRICED_LISTINGS_SQL + """
, g AS (
  SELECT room_type,
         sign(avg(price_clean)) * floor(abs(avg(price_clean)) * 100 + 0.5) / 100 AS avg_price,
         sign(avg(occupancy_rate_pct)) * floor(abs(avg(occupancy_rate_pct)) * 100 + 0.5) / 100 AS avg_occupancy_pct,
         count(*) AS n_listings
  FROM fo GROUP BY room_type
)
SELECT CAST(row_number() OVER (ORDER BY avg_price DESC NULLS LAST, room_type ASC NULLS LAST) AS INTEGER) AS rank,
       room_type, avg_price, avg_occupancy_pct, n_listings
FROM g
"""

PRICE_SUMMARY_SQL = PRICED_LISTINGS_SQL + """
, v AS (SELECT price_clean AS x FROM f WHERE price_clean IS NOT NULL AND NOT flagged)
SELECT count(*) AS n,
       sign(avg(x)) * floor(abs(avg(x)) * 100 + 0.5) / 100 AS mean_price,
       sign(median(x)) * floor(abs(median(x)) * 100 + 0.5) / 100 AS median_price,
       sign(stddev_samp(x)) * floor(abs(stddev_samp(x)) * 100 + 0.5) / 100 AS std_price,
       sign(min(x)) * floor(abs(min(x)) * 100 + 0.5) / 100 AS min_price,
       sign(max(x)) * floor(abs(max(x)) * 100 + 0.5) / 100 AS max_price,
       sign(quantile_cont(x, 0.25)) * floor(abs(quantile_cont(x, 0.25)) * 100 + 0.5) / 100 AS q1,
       sign(quantile_cont(x, 0.75)) * floor(abs(quantile_cont(x, 0.75)) * 100 + 0.5) / 100 AS q3
FROM v
"""

RATING_SUMMARY_SQL = """
SELECT count(*) AS n, avg(review_scores_rating) AS mean, stddev_samp(review_scores_rating) AS std,
       min(review_scores_rating) AS min, quantile_cont(review_scores_rating, 0.25) AS p25,
       median(review_scores_rating) AS median, quantile_cont(review_scores_rating, 0.75) AS p75,
       max(review_scores_rating) AS max
FROM listings WHERE review_scores_rating IS NOT NULL
"""

LISTINGS_PER_HOST_SQL = """
SELECT host_id, count(*) AS n_listings FROM listings GROUP BY host_id
"""

MONTHLY_BOOKING_RATE_SQL = """
SELECT strftime(date, '%Y-%m') AS year_month, count(*) AS total_days,
       count(*) FILTER (WHERE available = 'f') AS booked_days,
       sign(count(*) FILTER (WHERE available = 'f') * 100.0 / count(*))
         * floor(abs(count(*) FILTER (WHERE available = 'f') * 100.0 / count(*)) * 100 + 0.5) / 100 AS booked_pct
FROM calendar GROUP BY 1
"""

MONTHLY_MIN_NIGHTS_SQL = """
SELECT strftime(date, '%Y-%m') AS year_month,
       sign(avg(minimum_nights)) * floor(abs(avg(minimum_nights)) * 100 + 0.5) / 100 AS avg_min_nights
FROM calendar GROUP BY 1
"""

YEARLY_REVIEW_VOLUME_SQL = """
SELECT strftime(date, '%Y') AS year, count(*) AS n_reviews FROM reviews WHERE date IS NOT NULL GROUP BY 1
"""

AMENITY_COUNTS_SQL = """
SELECT id, coalesce(len(list_filter(string_split(regexp_replace(amenities, '[\\[\\]"]', '', 'g'), ','),
                                    lambda x: NOT regexp_matches(x, '^\\s*$'))), 0) AS amenities_count
FROM listings
"""

GEO_POINTS_SQL = PRICED_LISTINGS_SQL + """
SELECT id, latitude, longitude, price_clean, review_scores_rating, neighbourhood_cleansed
FROM f WHERE NOT flagged AND latitude IS NOT NULL AND longitude IS NOT NULL
"""

LISTING_DENSITY_GRID_SQL = PRICED_LISTINGS_SQL + """
SELECT CAST(floor(latitude / 0.01) AS BIGINT) AS cell_lat, CAST(floor(longitude / 0.01) AS BIGINT) AS cell_lon,
       CAST(floor(latitude / 0.01) AS BIGINT) * 0.01 AS lat_lo, CAST(floor(longitude / 0.01) AS BIGINT) * 0.01 AS lon_lo,
       count(*) AS n
FROM f WHERE NOT flagged AND latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2
"""

TOP_NEIGHBOURHOODS_BY_VOLUME_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, neighbourhood_cleansed ASC NULLS LAST) AS INTEGER) AS rank,
       neighbourhood_cleansed AS neighbourhood, count(*) AS neighbourhood_listing_count
FROM listings GROUP BY neighbourhood_cleansed
ORDER BY rank LIMIT 8
"""

SUPERHOST_RATINGS_SQL = """
WITH h AS (
  SELECT DISTINCT host_id, host_name,
         CASE host_is_superhost WHEN 't' THEN true WHEN 'f' THEN false END AS host_is_superhost,
         host_listings_count,
         CASE host_identity_verified WHEN 't' THEN true WHEN 'f' THEN false END AS host_identity_verified,
         CASE host_has_profile_pic WHEN 't' THEN true WHEN 'f' THEN false END AS host_has_profile_pic
  FROM listings
)
SELECT h.host_is_superhost,
       sign(avg(l.review_scores_rating)) * floor(abs(avg(l.review_scores_rating)) * 1000 + 0.5) / 1000 AS avg_rating,
       count(*) AS n_listings
FROM listings l JOIN h ON l.host_id = h.host_id
WHERE l.review_scores_rating IS NOT NULL
GROUP BY h.host_is_superhost
"""

NEIGHBOURHOOD_DIMENSION_SQL = """
WITH p AS (
  SELECT *, CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE) AS price_clean FROM listings
), d AS (
  SELECT neighbourhood_cleansed AS neighbourhood,
         CASE WHEN neighbourhood_cleansed IS NOT NULL THEN count(*) END AS neighbourhood_listing_count,
         CASE WHEN neighbourhood_cleansed IS NOT NULL THEN median(price_clean) END AS neighbourhood_median_price,
         CASE WHEN neighbourhood_cleansed IS NOT NULL THEN avg(review_scores_rating) END AS neighbourhood_avg_rating
  FROM p GROUP BY neighbourhood_cleansed
)
"""

TOP_NEIGHBOURHOODS_BY_MEDIAN_PRICE_SQL = NEIGHBOURHOOD_DIMENSION_SQL + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY neighbourhood_median_price DESC NULLS LAST,
                                         neighbourhood ASC NULLS LAST) AS INTEGER) AS rank,
         neighbourhood, neighbourhood_median_price, neighbourhood_listing_count
  FROM d
) WHERE rank <= 5
"""

NEIGHBOURHOOD_RATING_LEADERBOARD_SQL = NEIGHBOURHOOD_DIMENSION_SQL + """
, big AS (SELECT * FROM d WHERE neighbourhood_listing_count >= 30)
SELECT * FROM (
  SELECT 'top' AS side,
         CAST(row_number() OVER (ORDER BY neighbourhood_avg_rating DESC NULLS LAST, neighbourhood ASC NULLS LAST)
              AS INTEGER) AS rank,
         neighbourhood, neighbourhood_avg_rating, neighbourhood_listing_count
  FROM big
) WHERE rank <= 5
UNION ALL
SELECT * FROM (
  SELECT 'bottom' AS side,
         CAST(row_number() OVER (ORDER BY neighbourhood_avg_rating ASC NULLS FIRST, neighbourhood DESC NULLS FIRST)
              AS INTEGER) AS rank,
         neighbourhood, neighbourhood_avg_rating, neighbourhood_listing_count
  FROM big
) WHERE rank <= 5
"""

TOP_NEIGHBOURHOOD_MEDIANS_SQL = PRICED_LISTINGS_SQL + """
, sizes AS (
  SELECT neighbourhood_cleansed, count(*) AS n_listings,
         row_number() OVER (ORDER BY count(*) DESC, neighbourhood_cleansed ASC) AS r
  FROM f WHERE neighbourhood_cleansed IS NOT NULL GROUP BY neighbourhood_cleansed
), med AS (
  SELECT s.neighbourhood_cleansed, s.n_listings, count(*) AS n_valid, median(f.price_clean) AS median_price
  FROM f JOIN sizes s ON f.neighbourhood_cleansed = s.neighbourhood_cleansed
  WHERE s.r <= 10 AND f.price_clean IS NOT NULL AND NOT f.flagged
  GROUP BY s.neighbourhood_cleansed, s.n_listings
)
SELECT CAST(row_number() OVER (ORDER BY median_price DESC, neighbourhood_cleansed ASC) AS INTEGER) AS rank,
       neighbourhood_cleansed AS neighbourhood, n_listings, n_valid, median_price
FROM med
"""

PRICE_BOX_STATS_SQL = PRICED_LISTINGS_SQL + """
, v AS (SELECT room_type, price_clean AS x FROM f WHERE price_clean IS NOT NULL AND NOT flagged)
, q AS (
  SELECT room_type, count(*) AS n, quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3
  FROM v GROUP BY room_type
)
SELECT q.room_type, any_value(q.n) AS n, any_value(q.q1) AS q1, any_value(q.median) AS median,
       any_value(q.q3) AS q3,
       min(v.x) FILTER (WHERE v.x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(v.x) FILTER (WHERE v.x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE v.x < q.q1 - 1.5 * (q.q3 - q.q1) OR v.x > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN v ON q.room_type IS NOT DISTINCT FROM v.room_type
GROUP BY q.room_type
"""

RATING_HISTOGRAM_SQL = """
WITH v AS (SELECT review_scores_rating AS x FROM listings WHERE review_scores_rating IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 30.0 AS w FROM v),
c AS (
  SELECT CAST(CASE WHEN b.w > 0 THEN least(floor((v.x - b.lo) / b.w) + 1, 30) ELSE 1 END AS INTEGER) AS bin,
         count(*) AS n
  FROM v, b GROUP BY 1
)
SELECT CAST(g.bin AS INTEGER) AS bin, b.lo + (g.bin - 1) * b.w AS bin_lo,
       CASE WHEN g.bin = 30 THEN b.hi ELSE b.lo + g.bin * b.w END AS bin_hi,
       coalesce(c.n, 0) AS n
FROM range(1, 31) AS g(bin) CROSS JOIN b LEFT JOIN c ON c.bin = g.bin
"""

HOST_CONCENTRATION_SQL = """
WITH c AS (SELECT host_id, count(*) AS n FROM listings GROUP BY host_id),
h AS (SELECT count(*) AS n_hosts, CAST(floor(count(*) * 0.01) AS BIGINT) AS top_hosts, sum(n) AS total FROM c),
r AS (SELECT n, row_number() OVER (ORDER BY n DESC) AS rn FROM c)
SELECT h.n_hosts, h.top_hosts,
       CAST(coalesce((SELECT sum(n) FROM r WHERE rn <= h.top_hosts), 0) AS BIGINT) AS top_listings,
       CAST(h.total AS BIGINT) AS total_listings,
       coalesce((SELECT sum(n) FROM r WHERE rn <= h.top_hosts), 0) * 100.0 / h.total AS top_share_pct
FROM h
"""

DISTANCE_FROM_CENTROID_SQL = PRICED_LISTINGS_SQL + """
, pts AS (SELECT id, latitude, longitude, price_clean FROM f
          WHERE NOT flagged AND latitude IS NOT NULL AND longitude IS NOT NULL)
, ctr AS (SELECT avg(latitude) AS lat, avg(longitude) AS lon FROM pts)
SELECT id, price_clean, 111 * sqrt(pow(latitude - ctr.lat, 2) + pow(longitude - ctr.lon, 2)) AS distance_km
FROM pts, ctr
"""

PRICE_DISTANCE_CORRELATION_SQL = DISTANCE_FROM_CENTROID_SQL.replace(
    "SELECT id, price_clean, 111 * sqrt", ", dist AS (SELECT id, price_clean, 111 * sqrt").rstrip() + """)
SELECT count(*) AS n, corr(distance_km, price_clean) AS r FROM dist WHERE price_clean IS NOT NULL
"""

SELECTION_SUMMARY_SQL = PRICED_LISTINGS_SQL + """
, top AS (
  SELECT neighbourhood_cleansed FROM (
    SELECT neighbourhood_cleansed, row_number() OVER (ORDER BY count(*) DESC, neighbourhood_cleansed ASC) AS r
    FROM f WHERE neighbourhood_cleansed IS NOT NULL GROUP BY neighbourhood_cleansed
  ) WHERE r <= 5
)
SELECT room_type,
       sign(median(price_clean)) * floor(abs(median(price_clean)) * 100 + 0.5) / 100 AS median_price,
       sign(avg(price_clean)) * floor(abs(avg(price_clean)) * 100 + 0.5) / 100 AS mean_price,
       count(price_clean) AS n_priced
FROM f WHERE NOT flagged AND room_type IS NOT NULL
  AND neighbourhood_cleansed IN (SELECT neighbourhood_cleansed FROM top)
GROUP BY room_type
"""

LISTINGS_PER_HOST_HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(count(*) AS DOUBLE) AS x FROM listings GROUP BY host_id),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 50.0 AS w FROM v),
c AS (
  SELECT CAST(CASE WHEN b.w > 0 THEN least(floor((v.x - b.lo) / b.w) + 1, 50) ELSE 1 END AS INTEGER) AS bin,
         count(*) AS n
  FROM v, b GROUP BY 1
)
SELECT CAST(g.bin AS INTEGER) AS bin, b.lo + (g.bin - 1) * b.w AS bin_lo,
       CASE WHEN g.bin = 50 THEN b.hi ELSE b.lo + g.bin * b.w END AS bin_hi,
       coalesce(c.n, 0) AS n
FROM range(1, 51) AS g(bin) CROSS JOIN b LEFT JOIN c ON c.bin = g.bin
"""

SELECTED_PRICES_SQL = PRICED_LISTINGS_SQL + """
, s AS (
  SELECT neighbourhood_cleansed AS neighbourhood, room_type, price_clean AS x FROM f
  WHERE NOT flagged AND room_type IS NOT NULL AND price_clean IS NOT NULL AND neighbourhood_cleansed IN (
    SELECT neighbourhood_cleansed FROM f WHERE neighbourhood_cleansed IS NOT NULL
    GROUP BY neighbourhood_cleansed ORDER BY count(*) DESC, neighbourhood_cleansed LIMIT 5)
)
"""

SELECTION_PRICE_HISTOGRAM_SQL = SELECTED_PRICES_SQL + """
, b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 40.0 AS w FROM s)
, c AS (
  SELECT room_type, CASE WHEN w > 0 THEN least(floor((x - lo) / w) + 1, 40) ELSE 1 END AS bin, count(*) AS n
  FROM s, b GROUP BY ALL
)
SELECT t.room_type, CAST(g.bin AS INTEGER) AS bin, b.lo + (g.bin - 1) * b.w AS bin_lo,
       CASE WHEN g.bin = 40 THEN b.hi ELSE b.lo + g.bin * b.w END AS bin_hi, coalesce(c.n, 0) AS n
FROM (SELECT DISTINCT room_type FROM s) t CROSS JOIN range(1, 41) AS g(bin) CROSS JOIN b
LEFT JOIN c ON c.bin = g.bin AND c.room_type = t.room_type
"""

SELECTION_PRICE_BOXES_SQL = SELECTED_PRICES_SQL + """
, q AS (
  SELECT neighbourhood, room_type, count(*) AS n, quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3
  FROM s GROUP BY ALL
)
SELECT neighbourhood, room_type, n, q1, median, q3,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker, max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM s JOIN q USING (neighbourhood, room_type) GROUP BY neighbourhood, room_type, n, q1, median, q3
"""

ROOM_TYPE_CHOICES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY room_type) AS INTEGER) AS position, room_type FROM (SELECT DISTINCT room_type FROM listings)
"""

HIGHEST_VALID_PRICES_SQL = PRICED_LISTINGS_SQL + """
, beds AS (SELECT room_type, median(bedrooms) AS typical FROM listings GROUP BY room_type)
SELECT CAST(row_number() OVER (ORDER BY price_clean DESC, id) AS INTEGER) AS rank, id AS listing_id, price_clean AS price, accommodates,
       coalesce(f.bedrooms, typical) AS bedrooms, f.room_type = 'Hotel room' AS is_hotel_room
FROM f LEFT JOIN beds ON f.room_type IS NOT DISTINCT FROM beds.room_type
WHERE price_clean IS NOT NULL AND NOT flagged ORDER BY 1 LIMIT 5
"""

HOST_PORTFOLIO_SEGMENTS_SQL = PRICED_LISTINGS_SQL + """
, o AS (SELECT listing_id, round(100.0 * count(*) FILTER (WHERE available = 'f') / count(*), 2) AS pct FROM calendar GROUP BY listing_id)
, h AS (SELECT *, count(*) OVER (PARTITION BY host_id) AS size FROM f LEFT JOIN o ON f.id = o.listing_id)
SELECT b.segment, count(DISTINCT host_id) AS n_hosts, count(host_id) AS n_listings,
       avg(price_clean) FILTER (WHERE NOT flagged) AS mean_price, avg(pct) AS mean_occupancy_pct
FROM (VALUES ('single', 1, 1), ('2-5', 2, 5), ('6-20', 6, 20), ('more', 21, 1000000000)) AS b(segment, low, high)
LEFT JOIN h ON size BETWEEN low AND high GROUP BY b.segment
"""

CALENDAR_PRICE_FREE_AVAILABILITY_SQL = """
SELECT neighbourhood_cleansed AS neighbourhood, strftime(date, '%Y-%m') AS year_month,
       count(*) FILTER (WHERE available = 't') AS open_days, count(*) FILTER (WHERE available = 'f') AS blocked_days
FROM calendar LEFT JOIN listings ON listing_id = listings.id GROUP BY ALL
"""
