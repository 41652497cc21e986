"""Byte-level BPE encoding and decoding of whole texts.

Token ids are kept as binary: unsigned 32-bit integers, low byte first, the
layout of packed token files.

Very long texts would keep one task busy while others wait, so they are cut:

1. overlapping chunks are pre-tokenised in parallel,
2. neighbouring chunks are stitched at the first pre-token boundary that both
   found in their overlap. Matching starts afresh at each boundary and looks
   only ahead, so from a shared boundary on both would go on alike. Boundaries
   after white space are passed over: how it is split depends on what follows,
   which a piece that ends there would not show,
3. the pieces between such cuts are encoded in parallel and their ids joined.

Where an overlap holds no such boundary (one word or run of white space longer
than the overlap), the rest of that text stays one piece. Decoding concatenates
the bytes of the tokens. Null texts count as empty; repeated rows give repeated
results.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE = regex.compile(r"\s")
CHUNK, OVERLAP = 32_768, 2_048


def default_ranks() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@lru_cache(maxsize=2)
def load_encoding(ranks_path: str) -> tiktoken.Encoding:
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=2)
def token_bytes(ranks_path: str) -> list[bytes]:
    """The bytes of each token id; ids that the file leaves out are empty."""
    encoding = load_encoding(ranks_path)
    table = [b""] * encoding.n_vocab
    for token in encoding.token_byte_values():
        table[encoding.encode_single_token(token)] = token
    return table


def in_slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds about ``most`` bytes of ``column``, or one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def _encode(rows: DataFrame, ranks_path: str) -> DataFrame:
    """Replace _text, the last column, by _ids."""
    kept = rows.columns[:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoding(ranks_path).encode_ordinary
        for batch in in_slices(batches, "_text"):
            ids = pa.array([np.array(encode(t.as_py() or ""), "<u4").tobytes() for t in batch["_text"]], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], ids], names=[*kept, "_ids"])

    schema = rows.select(*kept, F.lit(b"").cast("binary").alias("_ids")).schema
    return rows.mapInArrow(run, schema)


def pre_token_edges(text: str, last: bool) -> np.ndarray:
    """Where pre-tokens start in ``text``. Unless it is the last chunk, the final match may go on beyond it."""
    edges = np.fromiter((m.start() for m in regex.finditer(PATTERN, text)), np.int64)
    return np.append(edges, len(text)) if last else edges


def _pieces(long_rows: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Rows (_id, _tag, _copies, _at, _text) whose texts concatenate to each long text."""
    starts = F.sequence(F.lit(0), F.length("_text") - 1, F.lit(chunk))
    chunks = (long_rows.groupBy("_id", F.xxhash64("_text").alias("_tag"), "_text").agg(F.count(F.lit(1)).alias("_copies"))
              .select("_id", "_tag", "_copies", F.length("_text").alias("_length"), "_text", F.explode(starts).alias("_at"))
              .withColumn("_text", F.col("_text").substr(F.col("_at") + 1, F.lit(chunk + overlap)))
              .withColumn("_last", F.col("_at") + chunk + overlap >= F.col("_length"))
              .repartition("_tag", "_at"))

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "_text"):
            heads, tails = [], []
            for text, last in zip(batch["_text"].to_pylist(), batch["_last"].to_pylist()):
                found = pre_token_edges(text, last)
                heads.append(found[found < overlap])
                tails.append(found[found >= chunk] - chunk)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(heads, pa.list_(pa.int64())), pa.array(tails, pa.list_(pa.int64()))],
                                             names=[*batch.schema.names, "_head", "_tail"])

    none = F.array().cast("array<bigint>")
    marked = chunks.mapInArrow(edges, chunks.select("*", none.alias("_head"), none.alias("_tail")).schema)

    def stitch(key, pdf):
        """One text's chunks, in order: cut where both neighbours have a boundary."""
        pdf = pdf.sort_values("_at")
        whole = "".join(t[:chunk] for t in pdf["_text"])
        cuts = [0]
        for at, tail, head in zip(pdf["_at"].iloc[1:], pdf["_tail"], pdf["_head"].iloc[1:]):
            cut = next((c for c in (at + np.intersect1d(tail, head)).tolist() if not SPACE.match(whole, c - 1)), None)
            if cut is None:
                break
            cuts.append(cut)
        cuts = sorted({*cuts, len(whole)})
        return pdf.iloc[[0] * (len(cuts) - 1)][["_id", "_tag", "_copies"]].assign(
            _at=cuts[:-1], _text=[whole[a:b] for a, b in zip(cuts, cuts[1:])])

    return (marked.groupBy("_id", "_tag").applyInPandas(stitch, marked.select("_id", "_tag", "_copies", F.col("_at").cast("long"), "_text").schema)
            .repartition("_tag", "_at"))


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
           chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """One row per document: its id and ids (binary), as encoding the whole text at once would give."""
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    is_long = F.octet_length("_text") > chunk
    short = _encode(rows.where(~is_long), ranks_path)
    parts = _encode(_pieces(rows.where(is_long), chunk, overlap), ranks_path)
    ordered = F.array_sort(F.collect_list(F.struct("_at", F.hex("_ids").alias("hex"))))
    joined = (parts.groupBy("_id", "_tag", "_copies").agg(ordered.alias("_parts"))
              .select("_id", F.unhex(F.array_join(F.transform("_parts", lambda p: p["hex"]), "")).alias("_ids"),
                      F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy")))
    return short.unionByName(joined.drop("_copy")).select(F.col("_id").alias(id_col), F.col("_ids").alias("ids"))


def decode(tokens: DataFrame, ranks_path: str, ids_col: str = "ids", name: str = "text_bytes") -> DataFrame:
    """Replace ``ids_col`` by the concatenated bytes of its tokens, as ``name`` (binary)."""
    kept = [c for c in tokens.columns if c not in (ids_col, name)]
    rows = tokens.select(*kept, ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = token_bytes(ranks_path).__getitem__
        for batch in in_slices(batches, ids_col):
            texts = [b"".join(map(get, np.frombuffer(x.as_py() or b"", "<u4").tolist())) for x in batch[ids_col]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.binary())], names=[*kept, name])

    return rows.mapInArrow(run, rows.select(*kept, F.col(ids_col).alias(name)).schema)


def n_tokens(ids: Column) -> Column:
    """The number of tokens in a binary id column."""
    return F.shiftright(F.octet_length(ids), 2).cast("long")
