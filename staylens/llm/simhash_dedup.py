"""Near-duplicate texts by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set when over half of the text's word
shingles have it set in their hash. Texts link when their fingerprints differ
in few bits. Candidates come from pigeonring filtering (Qin and Xiao,
"Pigeonring: A Principle for Faster Thresholded Similarity Search", 2018):

- The bits lie on a ring of m = 2t + 1 segments for a maximum distance t. If two
  fingerprints differ in at most t bits, some chain of neighbouring segments
  stays within its share all along: its first l segments differ in at most
  l * t / m bits, for every l.
- For that chain the first two segments are equal and the next two differ in
  one bit at most, so one of these is equal as well. Fingerprints that agree in
  such three segments meet under one key: 2m keys each.
- Where they meet, the chain is followed further and pairs that leave their
  budget are dropped before the full distance is taken.

Equal fingerprints are one node. Within a key, the search spreads from linked
to unvisited fingerprints and returns one link per node it reaches, never all
pairs; large keys are cut into blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.byte_bpe import in_slices
from staylens.llm.components import connected_components
from staylens.llm.groups import each_group, split_groups
from staylens.llm.membership import remove_ids
from staylens.llm.storage import name_rows, store

SEED = 42
BLOCK_ROWS = 50_000


def fingerprint(text: str, words: int) -> int:
    """The SimHash of ``text``: A-Z lower-cased, split at ASCII white space, shingles of ``words`` words.

    Repeated shingles count each time. A shorter text is one shingle; a text
    without words has fingerprint 0.
    """
    # bytes.lower and bytes.split know ASCII letters and white space only
    tokens = text.encode().lower().split()
    if not tokens:
        return 0
    size = min(words, len(tokens))
    digest, join = xxhash.xxh64_digest, b" ".join
    votes, total = np.zeros(64, np.int64), len(tokens) - size + 1
    for at in range(0, total, 65_536):
        part = tokens[at:at + 65_536 + size - 1]
        hashes = b"".join([digest(join(s), SEED) for s in zip(*(part[i:] for i in range(size)))])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        votes += np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(votes * 2 > total).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: _id and _print, the fingerprint as a signed long. Null counts as empty."""
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "_text"):
            prints = np.array([fingerprint(t.as_py() or "", words) for t in batch["_text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["_id", "_print"])

    return rows.mapInArrow(run, rows.select("_id", F.lit(0).cast("long").alias("_print")).schema)


def segments(most_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of the 2t + 1 segments of the ring."""
    edges = np.linspace(0, 64, 2 * most_bits + 2).round().astype(int).tolist()
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _mask(ring: list[tuple[int, int]], which: list[int]) -> int:
    return sum(((1 << width) - 1) << first for first, width in {ring[i % len(ring)] for i in which})


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _keys(print_: Column, ring: list[tuple[int, int]]) -> Column:
    """(chain start, key) for each way in which three segments of a chain can agree."""
    return F.array(*[
        F.struct(F.lit(i).alias("chain"), F.xxhash64(F.lit(2 * i + third), print_.bitwiseAND(F.lit(_signed(_mask(ring, [i, i + 1, i + 2 + third]))))).alias("key"))
        for i in range(len(ring)) for third in (0, 1)])


def reach(prints: np.ndarray, steps: list[tuple[int, int]], most_bits: int) -> np.ndarray:
    """For each fingerprint the position of its group's first member, linking those within ``most_bits``.

    ``steps`` holds (mask, budget) of the chain's growing prefixes.
    """
    root = np.arange(len(prints))
    waiting = np.arange(len(prints))
    masks = [(np.uint64(m), b) for m, b in steps]
    while len(waiting):
        first, waiting = waiting[0], waiting[1:]
        frontier = [first]
        while frontier and len(waiting):
            differ = prints[waiting] ^ prints[frontier.pop()]
            near = np.arange(len(waiting))
            for mask, budget in masks:
                near = near[np.bitwise_count(differ[near] & mask) <= budget]
            near = near[np.bitwise_count(differ[near]) <= most_bits]
            if len(near):
                found = waiting[near]
                root[found] = first
                frontier.extend(found.tolist())
                waiting = np.delete(waiting, near)
    return root


def _links(nodes: DataFrame, most_bits: int) -> DataFrame:
    """Links (a, b) between nodes (_node, _print) that connect all fingerprints within ``most_bits``."""
    ring = segments(most_bits)
    m = len(ring)
    steps = [[(_mask(ring, list(range(i, i + length))), length * most_bits // m) for length in range(4, m)] for i in range(m)]
    keyed = (nodes.select("_node", "_print", F.explode(_keys(F.col("_print"), ring)).alias("_k"))
             .select("_node", "_print", F.col("_k.chain").alias("chain"), F.col("_k.key").alias("key")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in each_group(batches, "key"):
            prints = unit["_print"].to_numpy().view(np.uint64)
            root = reach(prints, steps[unit["chain"][0].as_py()], most_bits)
            linked = np.flatnonzero(root != np.arange(len(root)))
            if len(linked):
                ids = unit["_node"].to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], names=["a", "b"])

    return split_groups(keyed, "key", "_node", BLOCK_ROWS).mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 4, most_bits: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: its id, fingerprint (16 hex digits) and component_id.

    Documents whose fingerprints differ in at most ``most_bits`` bits are
    linked; component_id is the smallest id reachable by links, the document's
    own included. Documents without an id link others like any document but
    never name a component; it is null where none has an id.
    """
    # joins are merged: tables of ids are small files, but sent to every executor they would fill the driver's memory
    prints = store(fingerprints(docs, words, id_col, text_col), "fingerprints")
    nodes = store(prints.groupBy("_print").agg(F.min("_id").alias("_least")), "fingerprint-nodes")
    found = connected_components(_links(nodes.select(F.col("_print").alias("_node"), "_print"), most_bits))
    grouped = store(nodes.join(found.hint("merge"), F.col("_print") == F.col("node"), "left")
                    .select(F.col("_print").alias("_same"), "_least", F.coalesce("component", "_print").alias("_group")), "fingerprint-groups")
    least = store(grouped.groupBy(F.col("_group").alias("_g")).agg(F.min("_least").alias("component_id")), "group-ids")
    named = store(grouped.join(least.hint("merge"), F.col("_group") == F.col("_g")).select("_same", "component_id"), "fingerprint-components")
    return (prints.join(named.hint("merge"), F.col("_print") == F.col("_same"))
            .select(F.col("_id").alias(id_col), F.lower(F.lpad(F.hex("_print"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = 4, most_bits: int = 4, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates: that with the smallest id.

    Documents without an id come last, and of several with the same id one stays.
    """
    rows, row = name_rows(docs, [id_col, text_col])
    ranked = rows.select(F.struct(F.col(id_col).isNull(), F.col(id_col), F.col(row).alias("row")).alias("_rank"), F.col(text_col).alias("_text"))
    marked = store(near_duplicates(ranked, words, most_bits, "_rank", "_text")
                   .select(F.col("_rank.row").alias("_row"), (F.col("_rank") == F.col("component_id")).alias("_first")), "near-duplicates")
    repeated = marked.where("_first").groupBy("_row").count().where("count > 1").select("_row")
    return remove_ids(rows, row, marked.where("not _first").select("_row"), store(repeated, "repeated-rows")).drop(row)
