"""Per-listing calendar occupancy kept current while calendar rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.warehouse import finish_occupancy
from staylens.sources.schemas import CALENDAR_COLUMNS, ddl
from staylens.streaming.incremental import file_source, latest_totals, run_update_stream, stream_dir

TOTALS_SCHEMA = ("listing_id bigint, total_days bigint, booked_days bigint, min_nights_sum decimal(38,0), "
                 "calendar_start date, calendar_end date")


def occupancy_totals(calendar: DataFrame) -> DataFrame:
    """Running totals per listing; exact integer sums so the order of arrival never matters."""
    return calendar.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("total_days"),
        F.count_if(F.col("available") == F.lit("f")).alias("booked_days"),
        F.sum(F.col("minimum_nights").cast("decimal(38,0)")).alias("min_nights_sum"),
        F.min("date").alias("calendar_start"),
        F.max("date").alias("calendar_end"),
    )


def run_occupancy_stream(spark: SparkSession, source: str, out_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume all calendar files available under ``source`` and return the current summary."""
    stream = file_source(spark, source, ddl(CALENDAR_COLUMNS), max_files_per_trigger)
    run_update_stream(occupancy_totals(stream), out_dir, "calendar_occupancy_stream")
    return finish_occupancy(latest_totals(spark, out_dir, "listing_id", TOTALS_SCHEMA))


def calendar_occupancy_stream(spark: SparkSession, base: str) -> DataFrame:
    source = f"{base.rstrip('/')}/calendar.parque[t]"
    return run_occupancy_stream(spark, source, stream_dir(spark, "calendar_occupancy", source))
