"""From raw documents to training batches in four stages.

Each stage takes (spark, docs, snapshot_dir) and works on all documents that
the stage before it kept: low-quality documents go, then exact copies, then
near duplicates, and what is left is packed into padded batches. ``run``
applies them to the documents of a snapshot, writing each stage's result as
Parquet so that a failure costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.llm.byte_bpe import default_ranks
from staylens.llm.exact_dedup import drop_copies
from staylens.llm.packing import count_tokens, pack
from staylens.llm.simhash_dedup import drop_near_duplicates
from staylens.llm.site_quality import drop_low_quality
from staylens.llm.storage import store


def keep_good_documents(spark: SparkSession, docs: DataFrame, snapshot_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return drop_low_quality(docs, spark.read.parquet(f"{snapshot_dir.rstrip('/')}/labels.parquet"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, snapshot_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_copies(docs)


def drop_similar_documents(spark: SparkSession, docs: DataFrame, snapshot_dir: str) -> DataFrame:
    """Keep one document of each group with SimHash fingerprints (4 words) at most 4 bits apart."""
    return drop_near_duplicates(docs, words=4, most_bits=4)


def pack_batches(spark: SparkSession, docs: DataFrame, snapshot_dir: str) -> DataFrame:
    """Deal the documents into padded batches within a token budget."""
    return pack(count_tokens(docs, default_ranks()))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_similar_documents),
    ("packing", pack_batches),
]


def run(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``snapshot_dir``."""
    result = spark.read.parquet(f"{snapshot_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        result = store(stage(spark, result, snapshot_dir), name.replace(" ", "-"))
    return result
