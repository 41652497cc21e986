"""Calendar and review time series, and map geometry on latitude/longitude pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.columns import pct, round_half_away

# Kilometres per degree used by the flat distance, with no cosine term.
KM_PER_DEGREE = 111.0


def monthly_calendar(calendar: DataFrame) -> DataFrame:
    """Per month: rows, booked rows and booked %, and mean minimum stay (one pass)."""
    return (
        calendar.groupBy(F.date_format("date", "yyyy-MM").alias("year_month"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("total_days"),
            F.count_if(F.col("available") == F.lit("f")).cast("bigint").alias("booked_days"),
            F.sum(F.col("minimum_nights").cast("decimal(38,0)")).alias("__nights"),
        )
        .withColumn("mean_min_nights", F.col("__nights").cast("double") / F.col("total_days").cast("double"))
        .withColumn("booked_pct", round_half_away(pct("booked_days", "total_days"), 2))
        .withColumn("avg_min_nights", round_half_away("mean_min_nights", 2))
    )


def yearly_counts(df: DataFrame, date_col: str = "date") -> DataFrame:
    return (
        df.filter(F.col(date_col).isNotNull())
        .groupBy(F.date_format(date_col, "yyyy").alias("year"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_reviews"))
    )


def geo_points(df: DataFrame) -> DataFrame:
    """Rows with both coordinates; coordinates are kept as given."""
    return df.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def distance_from_centroid(points: DataFrame) -> DataFrame:
    """Flat distance in km from the mean coordinate of all points."""
    centre = points.select(F.struct(F.avg("latitude").alias("lat"), F.avg("longitude").alias("lon"))).scalar()
    d_lat = F.col("latitude") - centre.getField("lat")
    d_lon = F.col("longitude") - centre.getField("lon")
    return points.withColumn("distance_km", F.lit(KM_PER_DEGREE) * F.sqrt(d_lat * d_lat + d_lon * d_lon))


def guarded_corr(x: str, y: str):
    """Pearson r that is null (not an error) for a constant column or n < 2."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def density_grid(points: DataFrame, cell_deg: float = 0.01) -> DataFrame:
    """Point counts per square cell of ``cell_deg`` degrees."""
    cell = F.lit(float(cell_deg))
    return (
        points.groupBy(
            F.floor(F.col("latitude") / cell).cast("bigint").alias("cell_lat"),
            F.floor(F.col("longitude") / cell).cast("bigint").alias("cell_lon"),
        )
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
        .select("cell_lat", "cell_lon",
                (F.col("cell_lat") * cell).alias("lat_lo"),
                (F.col("cell_lon") * cell).alias("lon_lo"), "n")
    )
