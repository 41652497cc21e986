"""Finding passages of benchmark items in training documents.

Documents are split into words and indexed once, shard by shard (see
``fm_index``). The stored index answers which phrases occur where without
reading the texts again, so it serves any number of benchmarks. Each item is
searched for by all its windows of consecutive words, block by block, and
overlapping occurrences merge into the spans to remove.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staylens.llm.fm_index import BREAK, FIRST_WORD, FmIndex, overlapping_lines
from staylens.llm.storage import store
from staylens.llm.words import in_portions, split_words, word_table

# Words consist of ASCII letters and digits and all characters beyond ASCII.
TABLE = word_table(spaces=bytes(b for b in range(128) if not chr(b).isalnum()))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
STRIDE = 54  # words from line to line in the index
SHARD_WORDS = 54 * 20_000
BLOCK_PHRASES = 200_000

INDEX = ("size long, symbols long, levels binary, marked binary, positions binary, vocabulary binary, "
         "text_keys array<long>, text_starts array<long>, text_words array<long>, begins_here array<boolean>, longest long")


def index_documents(docs: DataFrame, longest: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The stored index of all documents: a row per shard of about a million words.

    It finds phrases of up to ``longest`` words. Null texts have no words. A text
    too long for one shard goes on in the next. text_ids holds the documents' ids.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    schema = StructType([*rows.select(F.array("_id").alias("text_ids")).schema, *StructType.fromDDL(INDEX)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = TaskContext.get().partitionId() << 40  # as stored rows are read back, keys never change
        for batch in in_portions(batches, "_text", 8 << 20):
            words = split_words(batch["_text"], TABLE)
            counts = np.bincount(words.text, minlength=batch.num_rows)
            # a BREAK after each text
            starts = np.concatenate([[0], np.cumsum(counts + 1)])
            symbols = np.full(starts[-1], BREAK)
            symbols[np.arange(len(words.codes)) + words.text] = words.codes + FIRST_WORD
            for at in range(0, len(symbols), SHARD_WORDS):
                part = symbols[at:at + SHARD_WORDS + longest - 1]
                used = np.unique(part[part >= FIRST_WORD])
                codes = np.where(part >= FIRST_WORD, np.searchsorted(used, part) + FIRST_WORD, BREAK)
                own = min(len(symbols) - at, SHARD_WORDS)
                index = FmIndex.build(overlapping_lines(codes[:own + longest - 1], STRIDE, longest), len(used) + FIRST_WORD)
                first, last = np.searchsorted(starts, at, "right") - 1, np.searchsorted(starts, at + own, "left")
                texts = np.arange(first, min(last, batch.num_rows))
                vocabulary = b" ".join(words.vocabulary.take(pa.array(used - FIRST_WORD)).to_pylist())
                here = starts[texts] >= at
                ids = pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), batch["_id"].take(pa.array(texts)))
                lists = [pa.array([x.tolist()]) for x in (key + texts, starts[texts] - at, counts[texts], here)]
                yield pa.RecordBatch.from_arrays([ids, *(pa.array([x]) for x in index.dump()), pa.array([vocabulary], pa.binary()), *lists, pa.array([longest])],
                                                 names=schema.names)
            key += batch.num_rows

    return store(rows.mapInArrow(run, schema), "phrase-index")


def item_windows(items: DataFrame, words: int, id_col: str, text_col: str) -> DataFrame:
    """(_item, phrase): all windows of ``words`` words, or the whole item where it is shorter but not empty."""
    rows = items.select(F.col(id_col).cast("string").alias("_item"), F.col(text_col).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, phrases = [], []
            for name, text in zip(batch["_item"].to_pylist(), batch["_text"].to_pylist()):
                found = (text or "").encode().translate(TABLE).decode().split(" ")
                found = [w for w in found if w]
                windows = {" ".join(found[i:i + words]) for i in range(max(len(found) - words + 1, 1))} - {""}
                phrases.extend(windows)
                names.extend([name] * len(windows))
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(phrases, pa.string())], names=["_item", "phrase"])

    return rows.mapInArrow(run, "_item string, phrase string")


def merge_spans(key: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join spans of the same key that overlap or touch."""
    order = np.lexsort((begin, key))
    key, begin, end = key[order], begin[order], end[order]
    group = np.cumsum(np.concatenate([[0], key[1:] != key[:-1]]))
    far = int(end.max()) + 1
    reach = np.maximum.accumulate(end + group * far) - group * far
    new = np.concatenate([[True], (key[1:] != key[:-1]) | (begin[1:] > reach[:-1])])
    starts = np.flatnonzero(new)
    return key[starts], begin[starts], reach[np.append(starts[1:], len(key)) - 1]


def find_phrases(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Where ``phrases`` (phrase, owner long) occur: (text_key, owner, begin, end), in words of the text.

    Spans of an owner's phrases that overlap are merged, but for those that meet where two shards
    do. Phrases are searched for in blocks of bounded size, so there may be any number of them.
    """
    blocks = -(-phrases.count() // BLOCK_PHRASES)
    block = F.pmod(F.xxhash64("phrase"), F.lit(max(blocks, 1)))
    found = None
    for b in range(max(blocks, 1)):
        part = phrases.where(block == b).select("phrase", "owner").toArrow()
        words = pc.split_pattern(part["phrase"].combine_chunks(), " ")
        coded = words.flatten().dictionary_encode()
        lengths, owners = pc.list_value_length(words).to_numpy(), part["owner"].to_numpy()
        codes, known = coded.indices.to_numpy().astype(np.int32), coded.dictionary
        spans = index.mapInArrow(_searcher(codes, lengths.astype(np.int32), owners, known), "text_key long, owner long, begin long, end long")
        found = spans if found is None else found.unionByName(spans)
    return found


def _searcher(codes: np.ndarray, lengths: np.ndarray, owners: np.ndarray, known: pa.Array):
    ends = np.cumsum(lengths)

    def search(shard: dict) -> list[np.ndarray] | None:
        longest = shard["longest"]
        vocabulary = pa.array(shard["vocabulary"].split(b" "), pa.binary())
        symbol = pc.index_in(known.cast(pa.binary()), vocabulary).fill_null(-1 - FIRST_WORD).to_numpy() + FIRST_WORD
        places = ends[:, None] - np.arange(longest, 0, -1)
        inside = np.arange(longest, 0, -1) <= lengths[:, None]
        table = np.where(inside, symbol[codes[np.maximum(places, 0)]], -1)
        possible = np.flatnonzero(((table >= 0) | ~inside).all(axis=1) & (lengths <= longest))
        if not len(possible):
            return None
        fm = FmIndex.load(*(shard[c] for c in ("size", "symbols", "levels", "marked", "positions")))
        low, high = fm.search(table[possible])
        times = np.maximum(high - low, 0)
        if not times.any():
            return None
        which = np.repeat(possible, times)
        rows = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        at = fm.locate(rows)
        width = STRIDE + longest
        place = at // width * STRIDE + at % width  # in the shard's text
        starts = np.array(shard["text_starts"])
        text = np.searchsorted(starts, place, "right") - 1
        begin = place - starts[text]
        owner, names = np.unique(owners[which], return_inverse=True)
        key, begin, end = merge_spans(text * len(owner) + names, begin, begin + lengths[which])
        return [np.array(shard["text_keys"])[key // len(owner)], owner[key % len(owner)], begin, end]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found = search(batch.slice(i, 1).to_pylist()[0]) if len(lengths) else None
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in found], names=["text_key", "owner", "begin", "end"])

    return run


def find_contamination(docs: DataFrame, items: DataFrame, words: int = 10, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document: its id, n_words, n_hit, n_items, items, spans and contaminated.

    A window is ``words`` consecutive words of an item, or all of them where it
    has fewer. Words of a document inside any occurrence of a window are hit:
    n_hit counts them and spans lists their stretches [begin, end), counted in
    words. items holds the ids of the items with such windows as sorted
    strings; items without an id count for hits only. Null texts have no words.
    """
    return report_contamination(index_documents(docs, words, id_col, text_col), items, words, id_col, item_id_col, item_text_col)


def report_contamination(index: DataFrame, items: DataFrame, words: int = 10, id_col: str = "doc_id", item_id_col: str = "item_id",
                         item_text_col: str = "text") -> DataFrame:
    """``find_contamination`` for documents that are indexed already."""
    # Windows with the same items share an owner: a copied item leaves a few owners, not one per window.
    phrases = item_windows(items, words, item_id_col, item_text_col).groupBy("phrase").agg(F.array_sort(F.collect_set("_item")).alias("items"))
    phrases = store(phrases, "item-phrases")
    owners = store(phrases.select("items").distinct().withColumn("owner", F.monotonically_increasing_id()), "phrase-owners")
    hits = store(find_phrases(index, phrases.join(owners, "items").select("phrase", "owner")), "phrase-hits")

    by_text = Window.partitionBy("text_key").orderBy("begin", "end")
    reach = F.max("end").over(by_text.rowsBetween(Window.unboundedPreceding, -1))
    merged = (hits.withColumn("_new", F.coalesce(F.col("begin") > reach, F.lit(True)).cast("int"))
              .withColumn("_island", F.sum("_new").over(by_text.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("text_key", "_island").agg(F.min("begin").alias("begin"), F.max("end").alias("end"), F.collect_set("owner").alias("_owners"))
              .groupBy("text_key").agg(F.sum(F.col("end") - F.col("begin")).alias("n_hit"), F.array_sort(F.collect_list(F.struct("begin", "end"))).alias("spans"),
                                       F.array_sort(F.array_distinct(F.flatten(F.collect_list("_owners")))).alias("_owners")))
    merged = store(merged, "contaminated-texts")
    # Documents with the same owners have the same items, so those are put together once for all of them.
    item_sets = (merged.select("_owners").distinct().withColumn("owner", F.explode("_owners")).join(owners, "owner")
                 .groupBy(F.col("_owners").alias("_same")).agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")))
    named = merged.join(store(item_sets, "item-sets"), F.col("_owners") == F.col("_same")).drop("_owners", "_same")

    texts = (index.select(F.explode(F.arrays_zip("text_keys", "text_ids", "text_words", "begins_here")).alias("t")).where("t.begins_here")
             .select(F.col("t.text_keys").alias("_key"), F.col("t.text_ids").alias(id_col), F.col("t.text_words").alias("n_words")))
    return texts.join(named, F.col("_key") == F.col("text_key"), "left").select(
        id_col, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("spans", F.array().cast("array<struct<begin:long,end:long>>")).alias("spans"), F.col("n_hit").isNotNull().alias("contaminated"))


def cut_spans(docs: DataFrame, text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """``docs`` without the words in ``spans_col`` and the characters between them; a null text or list leaves the text as it is."""
    rows = docs.select(*[c for c in docs.columns if c not in (text_col, spans_col)], F.col(text_col).alias("_text"), F.col(spans_col).alias("_spans"))

    def cut(text: str | None, spans: list[dict] | None) -> str | None:
        if not text or not spans:
            return text
        words = [m.span() for m in WORD.finditer(text)]
        edges = [0, *(e for s in spans for e in (words[s["begin"]][0], words[s["end"] - 1][1])), len(text)]
        return "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [cut(t, s) for t, s in zip(batch["_text"].to_pylist(), batch["_spans"].to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(texts, pa.string())], names=[*batch.schema.names[:-2], text_col])

    return rows.mapInArrow(run, rows.drop("_spans").withColumnRenamed("_text", text_col).schema).select(*[c for c in docs.columns if c != spans_col])
