"""Yearly review counts kept current while reviews stream in, late reviews included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.sources.schemas import REVIEWS_COLUMNS, ddl
from staylens.streaming.incremental import file_source, latest_totals, run_update_stream, stream_dir


def yearly_totals(reviews: DataFrame) -> DataFrame:
    return reviews.filter(F.col("date").isNotNull()).groupBy(
        F.date_format("date", "yyyy").alias("year")).agg(F.count(F.lit(1)).alias("n_reviews"))


def run_review_stream(spark: SparkSession, source: str, out_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    stream = file_source(spark, source, ddl(REVIEWS_COLUMNS), max_files_per_trigger)
    run_update_stream(yearly_totals(stream), out_dir, "review_volume_stream")
    return latest_totals(spark, out_dir, "year", "year string, n_reviews bigint").select(
        "year", F.col("n_reviews").cast("bigint"))


def review_volume_stream(spark: SparkSession, base: str) -> DataFrame:
    source = f"{base.rstrip('/')}/reviews.parque[t]"
    return run_review_stream(spark, source, stream_dir(spark, "review_volume", source))
