"""The corpus jobs: each applies one operator to its whole table of a snapshot folder.

All take (spark, snapshot_dir). Tokenisers come from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.byte_bpe import decode, default_ranks, encode, n_tokens
from staylens.llm.collocations import collocations
from staylens.llm.decontamination import find_contamination
from staylens.llm.embedding_dedup import near_duplicate_vectors
from staylens.llm.exact_dedup import mark_copies
from staylens.llm.packing import count_tokens, pack
from staylens.llm.sharding import assign_shards
from staylens.llm.simhash_dedup import near_duplicates
from staylens.llm.site_quality import judge
from staylens.llm.storage import new_folder, store
from staylens.llm.token_attribution import section_tokens
from staylens.llm.url_trust import Rule, judge_pages
from staylens.llm.vector_codes import codebook_text, compress_vectors
from staylens.llm.warc_store import read_archive, write_archive

URL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def _table(spark: SparkSession, snapshot_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{snapshot_dir.rstrip('/')}/{name}.parquet")


def pack_documents(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Training batches of all documents: sequences of up to 2,048 tokens in eight padded lengths."""
    return pack(count_tokens(_table(spark, snapshot_dir, "documents"), default_ranks()))


def exact_copies(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Which documents are copies of which, with the digest of every normalised text."""
    return mark_copies(_table(spark, snapshot_dir, "documents"), digest="text_sha256")


def page_verdicts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Allow or block every page by URL rules and the trust of its host."""
    return judge_pages(_table(spark, snapshot_dir, "pages"), URL_RULES)


def token_round_trip(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to."""
    tokens = encode(_table(spark, snapshot_dir, "documents"), default_ranks())
    told = tokens.select("doc_id", n_tokens(F.col("ids")).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return decode(told, default_ranks()).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text_bytes", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """A quality score for every document from its text and its source and language."""
    return judge(_table(spark, snapshot_dir, "documents"), _table(spark, snapshot_dir, "labels"))


def shard_documents(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Shuffle all documents into 16 shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, snapshot_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(rows, ["doc_id", "size", "text_crc32"], 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def similar_vectors(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Groups of embeddings whose cosine is at least 0.9."""
    return near_duplicate_vectors(_table(spark, snapshot_dir, "embeddings"))


def archive_pages(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Write all pages to WARC files and list the records as read back from them."""
    folder = new_folder(spark, "warc")
    write_archive(_table(spark, snapshot_dir, "pages"), folder)
    return read_archive(spark, folder, payloads=False).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def line_tokens(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    return section_tokens(_table(spark, snapshot_dir, "documents"), default_ranks())


def similar_documents(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Groups of documents whose 4-word SimHash fingerprints differ in at most 4 bits."""
    return near_duplicates(_table(spark, snapshot_dir, "documents"), words=4, most_bits=4)


def frequent_phrases(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Each language's 2,000 strongest collocations of two to five words that occur 100 times or more."""
    return collocations(_table(spark, snapshot_dir, "documents"), longest=5, least=100, top=2_000)


def benchmark_passages(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """How many words of each document lie in 10-word passages of benchmark items, and the digest of those items' ids."""
    found = find_contamination(_table(spark, snapshot_dir, "documents"), _table(spark, snapshot_dir, "benchmark"), words=10)
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def vector_codes(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Eight-byte codes of all embeddings, and their error per vector and per label."""
    coded, books = compress_vectors(_table(spark, snapshot_dir, "embeddings"), parts=8, entries=16, rounds=6)
    coded = store(coded.select("vec_id", "label", "code", "error"), "vector-codes")
    labels = store(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(codebook_text(books).encode()).hexdigest()
    return coded.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
