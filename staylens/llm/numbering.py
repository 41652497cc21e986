"""Gapless row numbers without sorting everything in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(rows: DataFrame, order: list[str], name: str, group: str | None = None,
                parts: int = 1024) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``group`` (over all rows when None).

    Rows are ordered by a hash of the ``order`` columns, then by the columns,
    so the numbers depend on the rows alone and not on how they are
    partitioned; rows equal in all of them are interchangeable. The hash also
    deals rows into ``parts`` per group: each part is numbered on its own and
    shifted by the rows in the parts before it. ``group`` must have a bounded
    number of values, as ``parts`` offsets per value are broadcast.
    """
    key = [F.lit(0).alias("_group") if group is None else F.col(group).alias("_group")]
    dealt = rows.select("*", *key, F.xxhash64(*order).alias("_hash")).withColumn("_part", F.pmod("_hash", F.lit(parts)))
    before = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy("_group", "_part").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .select(F.col("_group").alias("_g"), F.col("_part").alias("_p"), "_offset"))
    within = Window.partitionBy("_group", "_part").orderBy("_hash", *order)
    return (dealt.withColumn("_at", F.row_number().over(within))
            .join(F.broadcast(offsets), F.col("_group").eqNullSafe(F.col("_g")) & (F.col("_part") == F.col("_p")))
            .withColumn(name, F.col("_offset") + F.col("_at") - 1)
            .drop("_group", "_hash", "_part", "_g", "_p", "_offset", "_at"))
