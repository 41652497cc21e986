"""Packing tokenised documents into padded batches with little padding.

Documents are counted in tokens, one end-of-text token each included, and cut
at ``max_length``. Dynamic programming over the global histogram of lengths
then chooses the ``buckets`` padded lengths that waste the fewest tokens, and
within each bucket sequences are dealt into batches that hold at most
``budget`` tokens, padding included. Only the histogram, at most ``max_length``
numbers, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.byte_bpe import in_slices, load_encoding
from staylens.llm.numbering import number_rows
from staylens.llm.storage import store


def count_tokens(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and n_tokens of the whole text (null: 0)."""
    rows = docs.select(F.col(id_col), F.col(text_col).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoding(ranks_path).encode_ordinary
        for batch in in_slices(batches, "_text"):
            counts = pa.array([len(encode(t.as_py() or "")) for t in batch["_text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), counts], names=[id_col, "n_tokens"])

    return rows.mapInArrow(run, rows.select(id_col, F.lit(0).cast("long").alias("n_tokens")).schema)


def best_lengths(histogram: dict[int, int], buckets: int) -> list[int]:
    """At most ``buckets`` padded lengths, ascending, with the least padding over all sequences.

    ``histogram`` maps a length to its number of sequences. The last padded
    length is the greatest length; equal costs take the smaller boundary.
    """
    lengths = np.array(sorted(histogram), np.int64)
    if not len(lengths):
        return []
    counts = np.array([histogram[x] for x in lengths.tolist()], np.int64)
    rows = np.concatenate(([0], np.cumsum(counts)))
    tokens = np.concatenate(([0], np.cumsum(counts * lengths)))
    n, k = len(lengths), min(buckets, len(lengths))
    cost = np.full(n + 1, np.inf)
    cost[0] = 0
    cut = np.zeros((k, n + 1), np.int64)
    for b in range(k):
        new = np.full(n + 1, np.inf)
        for j in range(1, n + 1):
            total = cost[:j] + lengths[j - 1] * (rows[j] - rows[:j]) - (tokens[j] - tokens[:j])
            cut[b, j] = i = int(np.argmin(total))
            new[j] = total[i]
        cost = new
    chosen, j = [], n
    for b in range(k - 1, -1, -1):
        chosen.append(int(lengths[j - 1]))
        j = int(cut[b, j])
    return chosen[::-1]


def pack(counts: DataFrame, max_length: int = 2048, buckets: int = 8, budget: int = 65_536,
         id_col: str = "doc_id") -> DataFrame:
    """Deal documents, given as (``id_col``, n_tokens), into batches.

    Returns one row per sequence: the id, piece (0 for all but cut documents),
    first_token, n_tokens with the end-of-text token, padded_length, batch (0,
    1, ... within the padded length) and position in the batch. A null count
    is 0, so every document has at least its end-of-text token. Repeated ids
    are separate documents.
    """
    if budget < max_length:
        raise ValueError("budget must hold one sequence of max_length")
    total = F.coalesce("n_tokens", F.lit(0)) + 1
    pieces = store(counts.select(F.col(id_col).alias("_id"), total.cast("long").alias("_total"))
                   .select("_id", "_total", F.explode(F.sequence(F.lit(0), F.expr(f"(_total - 1) div {max_length}"))).alias("piece"))
                   .withColumn("first_token", F.col("piece") * max_length)
                   .withColumn("n_tokens", F.least(F.col("_total") - F.col("first_token"), F.lit(max_length)))
                   .drop("_total"), "pieces")
    histogram = {r[0]: r[1] for r in pieces.groupBy("n_tokens").count().collect()}
    padded = F.lit(max_length)
    for length in reversed(best_lengths(histogram, buckets)):
        padded = F.when(F.col("n_tokens") <= length, F.lit(length)).otherwise(padded)
    numbered = number_rows(pieces.withColumn("padded_length", padded.cast("int")),
                           ["_id", "piece", "n_tokens"], "_number", group="padded_length")
    per_batch = f"({budget} div padded_length)"
    return numbered.select(F.col("_id").alias(id_col), "piece", "first_token", "n_tokens", "padded_length",
                           F.expr(f"_number div {per_batch}").alias("batch"),
                           F.expr(f"cast(_number % {per_batch} as int)").alias("position"))
