"""Incremental summaries on Structured Streaming.

A streaming aggregation keeps running totals per key in the state store. No
watermark is set, so a row that arrives late - with a date far older than
rows already seen - still counts. Each micro-batch's changed totals are
written under ``updates/batch_id=<n>``, replacing that folder when a batch is
replayed after a restart, and the checkpoint records which input files were
consumed; together a stop at any point neither loses nor double-counts rows.
The current table, the latest total per key, is written after each run: the
one before with the updates since merged in, so that a run reads no update twice.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.sources.tables import stage_root

log = logging.getLogger("staylens")

STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
MERGED = "upto int, path string"  # current tables and the last batch that each includes
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_dir(spark: SparkSession, name: str, source: str) -> str:
    digest = hashlib.sha1(source.encode()).hexdigest()[:16]
    return f"{stage_root(spark)}/streams/{name}/{digest}"


def file_source(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a folder or glob, read with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_update_stream(aggregated: DataFrame, out_dir: str, name: str, available_now: bool = True,
                      processing_time: str | None = None):
    """Run an update-mode aggregation, writing each batch's changed rows by batch id."""
    spark = aggregated.sparkSession
    if not spark.conf.get(STATE_STORE_KEY, None):
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_PROVIDER)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/updates/batch_id={batch_id}")

    writer = (aggregated.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", f"{out_dir}/checkpoint").queryName(name))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
        progress = query.recentProgress
        log.info("%s: %d micro-batches, %d input rows", name, len(progress),
                 sum(p.get("numInputRows", 0) for p in progress if isinstance(p, dict)))
    return query


def latest_totals(spark: SparkSession, out_dir: str, key: str, schema: str) -> DataFrame:
    """The latest total of every key, from the last current table and the updates after it.

    Each new table gets a folder of its own and is listed once it is complete,
    so results read earlier stay whole. Without new updates the last table is
    returned as it is. Before the first batch the table is empty; any other
    read error is raised.
    """
    updates = _read_if_there(lambda: spark.read.parquet(f"{out_dir}/updates"))
    if updates is None:
        return spark.createDataFrame([], schema)
    listed = _read_if_there(lambda: spark.read.schema(MERGED).json(f"{out_dir}/merged"))
    before = listed.orderBy(F.desc("upto"), "path").first() if listed is not None else None
    if before:
        updates = updates.where(F.col("batch_id") > before["upto"])
    last = updates.agg(F.max("batch_id")).first()[0]
    if last is None:
        return spark.read.parquet(before["path"]) if before else spark.createDataFrame([], schema)
    if before:
        updates = updates.unionByName(spark.read.parquet(before["path"]).withColumn("batch_id", F.lit(before["upto"])))
    current = (updates.groupBy(key).agg(F.max_by(F.struct(*[c for c in updates.columns if c not in (key, "batch_id")]), "batch_id").alias("latest"))
               .select(key, "latest.*"))
    path = f"{out_dir}/current/batch-{last}-{uuid.uuid4().hex[:8]}"
    current.write.parquet(path)
    spark.createDataFrame([(last, path)], MERGED).coalesce(1).write.mode("append").json(f"{out_dir}/merged")
    return spark.read.parquet(path)


def _read_if_there(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None when its path does not exist."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
