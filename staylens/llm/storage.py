"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, or a folder in the warehouse where none is set."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (folder or f"{spark.conf.get('spark.sql.warehouse.dir')}/_work").rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{shared_folder(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back.

    Later steps then start from files: nothing upstream runs twice, and a lost
    executor costs only the tasks that read its part.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def name_rows(df: DataFrame, columns: list[str]) -> tuple[DataFrame, str]:
    """``df`` with a column that names each row by its ``columns``, and that column's name.

    The names are 128-bit hashes in hex. Unlike row numbers they stay the same
    when rows are computed again, so no copy of the texts needs to be stored.
    Only rows equal in all ``columns`` share a name.
    """
    name = "_row" + "_" * max(map(len, df.columns))  # longer than any other name
    values = [v for c in columns for v in (F.col(c), F.col(c).isNull())]
    return df.withColumn(name, F.concat(F.hex(F.xxhash64(*values)), F.lit("-"), F.hex(F.xxhash64(F.lit(1), *values)))), name
