"""A history of row versions over successive snapshots of a table.

Each applied snapshot has a folder ``as_of=<date>`` of its own with the rows that
are current then and the versions that ended with it. Applying a snapshot
reads the current rows before it and replaces its folder, so a repeated or
restarted run leaves the same history, and versions that ended earlier are
never rewritten.
"""

from __future__ import annotations

import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.plans.base import observed, report

LISTING_COLUMNS = ["host_id", "host_is_superhost", "room_type", "property_type", "accommodates", "price"]


def _stored(spark: SparkSession, folder: str) -> DataFrame | None:
    """All stored versions and their as_of date, or None before the first snapshot."""
    try:
        return spark.read.parquet(folder).withColumn("as_of", F.col("as_of").cast("date"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _current(stored: DataFrame) -> DataFrame:
    last = stored.agg(F.max("as_of")).first()[0]
    return stored.where(F.col("valid_to").isNull() & (F.col("as_of") == F.lit(last).cast("date")))


def apply_snapshot(snapshot: DataFrame, as_of: datetime.date, folder: str, key: str = "id",
                   tracked: list[str] = LISTING_COLUMNS) -> dict[str, int]:
    """Bring the history in ``folder`` up to the snapshot and return its numbers of new, changed and gone rows.

    Snapshots are applied in date order; after applying an earlier one again,
    apply those after it again too. A row is a new version when any
    ``tracked`` column differs, also between null and a value. ``key`` is unique
    within a snapshot.
    """
    spark = snapshot.sparkSession
    now = snapshot.select(key, F.struct(*tracked).alias("now"))
    stored = _stored(spark, folder)
    if stored is None:
        was = now.where("false").select(key, F.col("now").alias("was"), F.lit(None).cast("date").alias("since"))
    else:
        was = _current(stored.where(F.col("as_of") < F.lit(as_of))).select(key, F.struct(*tracked).alias("was"), F.col("valid_from").alias("since"))
    here, before = F.col("now").isNotNull(), F.col("was").isNotNull()
    same = here & before & F.col("now").eqNullSafe(F.col("was"))
    both, counts = observed(now.join(was, key, "full"), f"snapshot {as_of}", new=F.count_if(~before),
                            changed=F.count_if(here & before & ~same), gone=F.count_if(~here))
    today, never = F.lit(as_of), F.lit(None).cast("date")
    current = F.when(here, F.struct(F.col("now").alias("row"), F.when(same, F.col("since")).otherwise(today).alias("valid_from"), never.alias("valid_to")))
    ended = F.when(before & ~same, F.struct(F.col("was").alias("row"), F.col("since").alias("valid_from"), today.alias("valid_to")))
    versions = both.select(key, F.explode(F.array_compact(F.array(current, ended))).alias("v"))
    versions.select(key, "v.valid_from", "v.valid_to", "v.row.*").write.mode("overwrite").parquet(f"{folder}/as_of={as_of}")
    report(f"history up to {as_of}", counts.get)
    return counts.get


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """One row per version: valid_from is the first snapshot that shows it, valid_to the first that no longer does."""
    stored = _stored(spark, folder)
    if stored is None:
        raise ValueError(f"no snapshot has been applied to {folder}")
    return stored.where("valid_to IS NOT NULL").unionByName(_current(stored)).drop("as_of")
