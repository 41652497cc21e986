"""Price guidance from comparable listings nearby."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.plans.base import Snapshot, valid
from staylens.plans.explore import PRICED_LISTINGS_SQL
from staylens.session import ensure_checkpoint_dir
from staylens.sources.tables import stage_root

KM_PER_DEGREE = 111.0
# Cell widths in degrees, from about 30 metres up; the last cell holds everything.
# Powers of two, so that dividing by them is exact.
CELLS = [2.0 ** e for e in range(-12, 5, 2)] + [float("inf")]


def _cell(coordinate: str, width: float) -> Column:
    return F.floor(F.col(coordinate) / F.lit(width))


def nearest(rows: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The pairs (id, price, km) of each row with its ``k`` nearest candidates in its group.

    Both tables have id, group, latitude and longitude, candidates a price.
    The search goes from small to large cells. A row looks at the cells around
    its own and is done when its k-th neighbour is nearer than one cell width, as
    nothing closer can lie outside them. Rows go on only while they have few
    candidates that near, so the pairs looked at stay in proportion to the rows.
    """
    ensure_checkpoint_dir(rows.sparkSession, f"{stage_root(rows.sparkSession)}/checkpoints")
    # of candidates at one spot only the smallest ids can count, one more than k as a row may be its own
    spot = Window.partitionBy("group", "latitude", "longitude").orderBy("id")
    there = (candidates.withColumn("n", F.row_number().over(spot)).where(F.col("n") <= k + 1)
             .select(F.col("id").alias("other"), F.col("group").alias("g"), F.col("latitude").alias("lat"),
                     F.col("longitude").alias("lon"), "price").checkpoint())
    north, east = F.col("latitude") - F.col("lat"), F.col("longitude") - F.col("lon")
    km = F.lit(KM_PER_DEGREE) * F.sqrt(north * north + east * east)
    by_distance = Window.partitionBy("id").orderBy("km", "other")
    around = F.array(*[F.lit(i).cast("long") for i in (-1, 0, 1)])
    waiting, found = rows.select("id", "group", "latitude", "longitude").checkpoint(), []
    for width in CELLS:
        here = (waiting.withColumn("step", F.explode(around)).withColumn("y", _cell("latitude", width) + F.col("step"))
                .withColumn("step", F.explode(around)).withColumn("x", _cell("longitude", width) + F.col("step")))
        cells = there.select("*", _cell("lat", width).alias("cy"), _cell("lon", width).alias("cx"))
        pairs = (here.join(cells, (F.col("group") == F.col("g")) & (F.col("y") == F.col("cy")) & (F.col("x") == F.col("cx")))
                 .where("id != other").withColumn("km", km))
        if width != CELLS[-1]:
            # farther pairs settle nothing yet, and there are too many of them to sort
            pairs = pairs.where(F.col("km") < KM_PER_DEGREE * width)
        pairs = pairs.withColumn("rank", F.row_number().over(by_distance)).where(F.col("rank") <= k).select("id", "price", "km", "rank")
        if width == CELLS[-1]:
            found.append(pairs.drop("rank"))
            break
        pairs = pairs.checkpoint()
        done = pairs.where(F.col("rank") == k).select("id")
        found.append(pairs.join(done, "id", "left_semi").drop("rank"))
        waiting = waiting.join(done, "id", "left_anti").checkpoint()
        if waiting.isEmpty():
            break
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out


def comparable_listing_prices(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """What the nearest comparable listings charge, for every listing with coordinates, priced or not.

    Comparables have the same room type and capacity and a valid price; ties
    in distance go to the smaller id. ``price_ratio`` is the listing's own
    price over their median.
    """
    rows = (Snapshot(spark, base).clean.where("latitude IS NOT NULL AND longitude IS NOT NULL")
            .select("id", F.struct("room_type", "accommodates").alias("group"), "latitude", "longitude", "price_clean", "price_likely_artifact"))
    near = nearest(rows, valid(rows).withColumnRenamed("price_clean", "price"), k).groupBy("id").agg(
        F.count(F.lit(1)).alias("n"), F.median("price").alias("comparable_price"), F.max("km").alias("farthest_km"))
    return rows.join(near, "id", "left").select(
        "id", "price_clean", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_comparables"), "comparable_price", "farthest_km",
        F.try_divide("price_clean", "comparable_price").alias("price_ratio"))


# --- reference SQL (DuckDB) -------------------------------------------------------

COMPARABLE_LISTING_PRICES_SQL = PRICED_LISTINGS_SQL + """
, v AS (SELECT * FROM f WHERE latitude IS NOT NULL AND longitude IS NOT NULL), d AS (
  SELECT a.id, b.id AS other, b.price_clean AS price,
         111 * sqrt((a.latitude - b.latitude) * (a.latitude - b.latitude)
                    + (a.longitude - b.longitude) * (a.longitude - b.longitude)) AS km
  FROM v a JOIN v b ON a.room_type = b.room_type AND a.accommodates = b.accommodates AND a.id <> b.id
  WHERE b.price_clean IS NOT NULL AND NOT b.flagged
), r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY km, other) AS place FROM d)
SELECT v.id, v.price_clean, count(r.id) AS n_comparables, median(r.price) AS comparable_price, max(r.km) AS farthest_km,
       v.price_clean / nullif(median(r.price), 0) AS price_ratio
FROM v LEFT JOIN r ON v.id = r.id AND r.place <= 20 GROUP BY v.id, v.price_clean
"""
