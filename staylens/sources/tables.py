"""Reading raw snapshot tables and writing stage tables.

Raw tables are Parquet files named ``<table>.parquet`` under one snapshot
folder. Stage tables (cleaned listings, occupancy, master, features, ...) are
written as Parquet under a stage root and read back, which both hands them to
later jobs and cuts the lineage of long plans. Star-schema tables are
published to the session catalog with ``saveAsTable``.

The stage root is taken from the Spark setting ``spark.staylens.stageDir``; when
that is unset it is a folder under ``spark.checkpoint.dir`` or, failing that,
under ``spark.sql.warehouse.dir`` - all shared locations on a cluster.
"""

from __future__ import annotations

import hashlib
import logging
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.sources.schemas import RAW_TABLES

log = logging.getLogger("staylens")

STAGE_DIR_KEY = "spark.staylens.stageDir"
VERSIONS = "written long, path string"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Cast known columns by name to their types; unknown columns pass through."""
    known = dict(columns)
    current = dict(df.dtypes)
    casts = {
        name: F.col(f"`{name}`").cast(kind)
        for name, kind in known.items()
        if name in current and current[name] != kind
    }
    return df.withColumns(casts) if casts else df


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw table of a snapshot folder; a missing file is an error."""
    df = spark.read.parquet(table_path(base, name))
    if name in RAW_TABLES:
        df = conform(df, RAW_TABLES[name])
    return df


def stage_root(spark: SparkSession) -> str:
    root = spark.conf.get(STAGE_DIR_KEY, None)
    if not root:
        ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        base = ckpt or spark.conf.get("spark.sql.warehouse.dir")
        root = f"{base.rstrip('/')}/staylens"
    return root.rstrip("/")


def stage_path(spark: SparkSession, name: str, source: str) -> str:
    """The stage's folder; each ``source`` (a snapshot folder) has its own."""
    return f"{stage_root(spark)}/stages/{name}/{hashlib.sha1(source.rstrip('/').encode()).hexdigest()[:16]}"


def write_stage(df: DataFrame, spark: SparkSession, name: str, source: str, *folders_by: str) -> DataFrame:
    """Write a new version of the Parquet stage ``name`` of ``source`` and return it read back.

    ``folders_by`` names columns whose values get folders of their own.

    Reading back means later steps start from stored files rather than the
    whole upstream plan, so a lost executor recomputes from the stage. Every
    version has its own folder and is listed once it is complete: results
    based on an earlier one stay readable, and a stopped run leaves no trace.
    Old versions are kept until whoever runs the warehouse removes them.
    """
    folder = stage_path(spark, name, source)
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.partitionBy(*folders_by).parquet(path)
    spark.createDataFrame([(time.time_ns(), path)], VERSIONS).coalesce(1).write.mode("append").json(f"{folder}/versions")
    log.info("wrote stage %s at %s", name, path)
    return spark.read.schema(df.schema).parquet(path)


def report_path(spark: SparkSession, name: str, source: str) -> str:
    """A new folder for a report on ``source``, so that earlier reports stay as they are."""
    return f"{stage_path(spark, name, source)}/{uuid.uuid4().hex}"


def read_stage(spark: SparkSession, name: str, source: str) -> DataFrame:
    """The latest complete version of a stage."""
    versions = spark.read.schema(VERSIONS).json(f"{stage_path(spark, name, source)}/versions")
    return spark.read.parquet(versions.orderBy(F.desc("written"), "path").first()["path"])


def publish_table(df: DataFrame, name: str) -> DataFrame:
    """Create or replace the catalog table ``name`` and return it.

    The files lie at an explicit path under the stage root. A session whose
    catalog does not know the table yet, after a restart or a stop halfway,
    can therefore replace them.
    """
    spark = df.sparkSession
    path = f"{stage_root(spark)}/tables/{name}"
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
    return spark.table(name)


def publish_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: publish_table(df, name) for name, df in tables.items()}


def table_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per published table that exists: its name and row count."""
    present = {t.name for t in spark.catalog.listTables()}
    parts = [
        spark.table(n).agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(n).alias("table_name"), F.col("n_rows").cast("bigint"))
        for n in names if n in present
    ]
    if not parts:
        return spark.createDataFrame([], "table_name string, n_rows bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def local_path(path: str) -> str | None:
    """The local file-system path of ``path`` when it is one, else None."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)
