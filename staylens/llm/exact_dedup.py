"""Exact deduplication of texts by progressive refinement.

Texts are equal when they are identical after A-Z are lower-cased. Most texts
differ in length or in their first characters, so those are compared first:

1. one scan groups rows by byte length and then by a hash of the first
   ``HEAD`` characters; groups of one row are done,
2. the surviving rows are hashed in full (SHA-256) and grouped by that hash.

Survivors are recognised during a scan through a filter of fixed size
(``membership``), so texts that have no copy are never shuffled. All work is
built-in Spark functions.

Null texts count as empty. Rows without an id rank below all others. Marks name
rows by id, so rows that share an id as well as a text are marked alike; when
copies are dropped, one row of each group stays, whatever its id.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.membership import flag_possible
from staylens.llm.storage import store

HEAD = 256


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII takes the faster built-in."""
    return (F.when(F.length(text) == F.octet_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def _text(text_col: str) -> Column:
    return F.coalesce(F.col(text_col), F.lit(""))


def _flag_survivors(docs: DataFrame, text: Column) -> DataFrame:
    """Add _maybe: another row may have the same length and first characters."""
    size, head = F.octet_length(text), F.xxhash64(ascii_lower(F.substring(text, 1, HEAD)))
    repeated = (docs.select(size.alias("size"), head.alias("head")).groupBy("size", "head").count()
                .where("count > 1").select("size", "head"))
    return flag_possible(docs, [size, head], repeated, "_maybe")


def _copies(hashed: DataFrame) -> DataFrame:
    """The groups of two rows or more of (_id, _hash): which id stays and how many rows there are."""
    return (hashed.groupBy("_hash").agg(F.max("_id").alias("_keep"), F.count(F.lit(1)).alias("_size"))
            .where("_size > 1").withColumnRenamed("_hash", "_same"))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                digest: str | None = None) -> DataFrame:
    """One row per document: its id, keep_id, group_size and kept.

    The row with the largest id of each group of equal texts stays. With
    ``digest``, a column of that name holds the SHA-256 of every normalised
    text in lower-case hex, also of texts that the refinement did not need to
    hash.
    """
    text = _text("_text")
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    full = F.sha2(ascii_lower(text), 256)
    marked = _flag_survivors(rows, text)
    hashed = store(marked.select("_id", "_maybe", (full if digest else F.when(F.col("_maybe"), full)).alias("_hash")),
                   "text-hashes")
    survivors = hashed.where("_maybe")
    copies = store(_copies(survivors), "copies")  # as files, so that the join can split a hot group
    grouped = (survivors.join(copies, F.col("_hash") == F.col("_same"), "left")
               .select("_id", "_hash", "_keep", "_size"))
    single = hashed.where("not _maybe").select("_id", "_hash", F.lit(None).cast(docs.schema[id_col].dataType).alias("_keep"),
                                               F.lit(None).cast("long").alias("_size"))
    extra = [F.col("_hash").alias(digest)] if digest else []
    keep = F.when(F.col("_size").isNull(), F.col("_id")).otherwise(F.col("_keep"))
    return grouped.unionByName(single).select(
        F.col("_id").alias(id_col), keep.alias("keep_id"), F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("_id")).alias("kept"), *extra)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were.

    The row with the largest id stays; rows that share it as well are told apart
    by their text before lower-casing, and of identical ones any stays. Only
    texts that may have a copy are shuffled.
    """
    text = _text("_text")
    rows = docs.select(F.struct("*").alias("_row"), F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    marked = _flag_survivors(rows, text)
    survivors = marked.where("_maybe").select("_row", F.struct("_id", F.xxhash64("_text")).alias("_rank"), F.sha2(ascii_lower(text), 256).alias("_hash"))
    left = survivors.groupBy("_hash").agg(F.max_by("_row", "_rank").alias("_row"))
    return marked.where(~F.col("_maybe")).select("_row.*").unionByName(left.select("_row.*"))
