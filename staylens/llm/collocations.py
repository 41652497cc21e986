"""Phrases whose words occur together more often than by chance.

Frequencies come from suffix trees built group by group, after Mansour et al.,
"ERA: Efficient Serial and Parallel Suffix Tree Construction for Very Long
Strings" (2011):

- Vertical partitioning starts from the frequent prefixes of one and two words.
  A phrase can only be frequent where all its neighbouring words form frequent
  pairs, so only suffixes that begin with such a pair go on, cut off at the
  longest phrase or at the first rare pair. Equal suffixes are one leaf.
- Most pairs are rare. To tell them apart, pairs are counted by a 32-bit hash
  alone, which takes far less room than their words; the tree then counts the
  remaining ones exactly.
- Leaves are grouped by prefix. A prefix with more leaves than the memory
  budget is extended by a word, again and again, so that no group outgrows it.
- Each group builds its part of the tree on its own from its sorted leaves; the
  frequency of a phrase is the total of the leaves below its node.

Words travel as 64-bit hashes. Their table is checked for words that share one,
and hashed anew with another seed in that case, so counts are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.storage import store
from staylens.llm.words import Words, in_portions, split_words, word_table

TABLE = word_table(spaces=b"\t", feeds=b".,;:!?\n\x0b\x0c\r")
GROUP_LEAVES = 1_000_000
SMALL_PREFIX = 1_000  # prefixes with no more leaves are never extended
FILTER_BITS = 24
LEAF_PORTION = 4 << 20  # bytes of text cut into suffixes at once, as each word becomes a row of ``depth`` hashes


def _hashes(values: pa.Array, seed: int) -> np.ndarray:
    """The hash of each value; 0 stands for no word."""
    values = [xxhash.xxh64_intdigest(v, seed) or 1 for v in values.to_pylist()]
    return np.array(values, np.uint64).view(np.int64)


def _per_text(docs: DataFrame, text_col: str, lang_col: str, seed: int, schema: str,
              work: Callable[[Words, np.ndarray, np.ndarray, np.ndarray], dict], portion: int = 16 << 20) -> DataFrame:
    """Apply ``work`` to the words, their languages' numbers, and the hashes of languages and vocabulary; it returns columns for ``schema``."""
    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_portions(batches, "_text", portion):
            langs = batch["lang"].dictionary_encode()
            words = split_words(batch["_text"], TABLE)
            if len(words.codes):
                found = work(words, langs.indices.to_numpy().astype(np.int64)[words.text], _hashes(langs.dictionary, seed), _hashes(words.vocabulary, seed))
                if "lang" in found:
                    found["lang"] = langs.dictionary.take(pa.array(found["lang"]))
                yield pa.RecordBatch.from_pydict(found)

    return rows.mapInArrow(run, schema)


def _frequent(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = hashes.view(np.uint64) & np.uint64((1 << FILTER_BITS) - 1)
    return (bits[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) == 1


def _pair_hashes(words: Words, lang: np.ndarray, langs: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """A hash of each word, the next one and their language; ``langs`` holds the languages' hashes."""
    chain = hashes[words.codes].view(np.uint64)
    return (chain[:-1] ^ (chain[1:] >> np.uint64(7)) ^ (langs[lang[:-1]].view(np.uint64) >> np.uint64(13))).view(np.int64)


def filter_bits(members: DataFrame, hashed: Column) -> np.ndarray:
    """A bit per hash slot, set where ``members`` has such a hash: 2 MB, whatever the number of members.

    A rare item may share a slot with a frequent one. That costs work later on, but no count depends on it.
    """
    slot = hashed.bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    words = (members.select(F.shiftright(slot, 6).cast("int").alias("at"), slot.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
             .groupBy("at").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toArrow())
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bits[words["at"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return bits


def count_words(docs: DataFrame, text_col: str, lang_col: str, least: int) -> tuple[DataFrame, int]:
    """Stored (lang, word, hash, n) for all words, and the seed of the hashes."""
    for seed in count():
        def work(words: Words, lang: np.ndarray, langs: np.ndarray, hashes: np.ndarray) -> dict:
            size = len(words.vocabulary)
            keys, n = np.unique(lang * size + words.codes, return_counts=True)
            at = keys % size
            return {"lang": keys // size, "word": words.vocabulary.take(pa.array(at)).cast(pa.large_string()).cast(pa.string()),
                    "hash": hashes[at], "n": n}

        counted = store(_per_text(docs, text_col, lang_col, seed, "lang string, word string, hash long, n long", work)
                        .groupBy("lang", "word", "hash").agg(F.sum("n").alias("n")), "word-counts")
        if not shared_hashes(counted, least).take(1):
            return counted, seed


def shared_hashes(counted: DataFrame, least: int) -> DataFrame:
    """Hashes that several words of a language share and that could pass for one frequent word."""
    return counted.groupBy("lang", "hash").agg(F.count(F.lit(1)).alias("words"), F.sum("n").alias("n")).where((F.col("words") > 1) & (F.col("n") >= least))


def frequent_pairs(docs: DataFrame, text_col: str, lang_col: str, seed: int, frequent: np.ndarray, least: int) -> DataFrame:
    """Stored 32-bit hashes of neighbouring words that occur together ``least`` times or more.

    Rare pairs that share a hash may be among them; none that is frequent is missing.
    """
    def work(words: Words, lang: np.ndarray, langs: np.ndarray, hashes: np.ndarray) -> dict:
        known = _frequent(frequent, hashes)[words.codes]
        inside = known[:-1] & known[1:] & (words.piece[:-1] == words.piece[1:])
        pairs, n = np.unique(_pair_hashes(words, lang, langs, hashes)[inside].astype(np.int32), return_counts=True)
        return {"pair": pairs, "n": n}

    pairs = _per_text(docs, text_col, lang_col, seed, "pair int, n long", work)
    return store(pairs.groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("pair"), "word-pairs")


def suffix_leaves(docs: DataFrame, text_col: str, lang_col: str, seed: int, frequent: np.ndarray, depth: int) -> DataFrame:
    """Stored (lang, w1 ... w``depth``, n): distinct suffixes of two words or more, cut off at ``depth`` or a rare pair."""
    columns = [f"w{i + 1}" for i in range(depth)]

    def work(words: Words, lang: np.ndarray, langs: np.ndarray, hashes: np.ndarray) -> dict:
        chain = hashes[words.codes]
        linked = np.zeros(len(chain) + depth, bool)
        linked[:len(chain) - 1] = (words.piece[:-1] == words.piece[1:]) & _frequent(frequent, _pair_hashes(words, lang, langs, hashes))
        at = np.flatnonzero(linked)
        found, inside = {"lang": lang[at]}, np.ones(len(at), bool)
        for i, name in enumerate(columns):
            found[name] = np.where(inside, chain[np.minimum(at + i, len(chain) - 1)], 0)
            inside &= linked[at + i]
        return {**found, "n": np.ones(len(at), np.int64)}

    schema = ", ".join(["lang string", *(f"{c} long" for c in columns), "n long"])
    leaves = _per_text(docs, text_col, lang_col, seed, schema, work, LEAF_PORTION)
    return store(leaves.groupBy("lang", *columns).agg(F.sum("n").alias("n")), "suffix-leaves")


def group_leaves(leaves: DataFrame, depth: int, budget: int) -> tuple[DataFrame, int]:
    """Add _prefix, the words that name a leaf's group, and return the number of groups.

    It starts as the first word and grows by a word wherever more than
    ``budget`` leaves share it. There are at most total / budget such prefixes.
    """
    spark, total = leaves.sparkSession, leaves.count()
    groups = max(-(-total // budget), int(spark.conf.get("spark.sql.shuffle.partitions")))
    most = max(total // groups // 2, SMALL_PREFIX)
    out = leaves.withColumn("_prefix", F.array("w1"))
    for i in range(1, depth):
        large = store(out.where(F.size("_prefix") == i).groupBy("lang", "_prefix").count().where(F.col("count") > most)
                      .select(F.col("lang").alias("_l"), F.col("_prefix").alias("_p")), "large-prefixes")
        if large.isEmpty():
            break
        out = (out.join(large, (F.col("lang") == F.col("_l")) & (F.col("_prefix") == F.col("_p")), "left")
               .withColumn("_prefix", F.when(F.col("_l").isNull(), F.col("_prefix")).otherwise(F.array(*[f"w{j + 1}" for j in range(i + 1)])))
               .drop("_l", "_p"))
    return out, groups


def subtree_counts(leaves: DataFrame, depth: int, least: int, budget: int = GROUP_LEAVES) -> DataFrame:
    """(lang, phrase, a) for the tree's nodes of two words or more with a total of ``least`` or more."""
    columns = [f"w{i + 1}" for i in range(depth)]
    grouped, groups = group_leaves(leaves, depth, budget)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        rows = pa.Table.from_batches(held)
        langs = rows["lang"].combine_chunks().dictionary_encode()
        words = np.stack([rows[c].to_numpy() for c in columns], axis=1)
        change = np.ones(len(words), bool)
        change[1:] = np.diff(langs.indices.to_numpy()) != 0
        for d in range(depth):
            change[1:] |= words[1:, d] != words[:-1, d]
            if d < 1:
                continue
            starts = np.flatnonzero(change)
            totals = np.add.reduceat(rows["n"].to_numpy(), starts)
            # a node above its group's prefix has leaves in other groups too
            shared = rows["_length"].to_numpy()[starts] > d + 1
            nodes = (words[starts, d] != 0) & (shared | (totals >= least))
            at = starts[nodes]
            phrases = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * (d + 1)), pa.array(words[at, :d + 1].ravel()))
            yield pa.RecordBatch.from_arrays([langs.take(pa.array(at)).cast(pa.string()), phrases, pa.array(totals[nodes])], names=["lang", "phrase", "a"])

    nodes = (grouped.withColumn("_length", F.size("_prefix")).repartition(groups, "lang", "_prefix").drop("_prefix")
             .sortWithinPartitions("lang", *columns).mapInArrow(run, "lang string, phrase array<long>, a long"))
    return nodes.groupBy("lang", "phrase").agg(F.sum("a").alias("a")).where(F.col("a") >= least)


def without_parts(phrases: DataFrame) -> DataFrame:
    """``phrases`` but those that a longer phrase contains wherever they occur.

    A phrase between the two is as frequent as both, so comparing with phrases one word longer is enough.
    """
    inner = F.explode(F.array(F.expr("slice(phrase, 1, size(phrase) - 1)"), F.expr("slice(phrase, 2, size(phrase) - 1)")))
    covered = (phrases.where(F.size("phrase") > 2).select(F.col("lang").alias("_l"), inner.alias("_p"), F.col("a").alias("_a"))
               .groupBy("_l", "_p").agg(F.max("_a").alias("_a")))
    return phrases.join(covered, (F.col("lang") == F.col("_l")) & (F.col("phrase") == F.col("_p")) & (F.col("_a") >= F.col("a")), "left_anti")


def score_cuts(phrases: DataFrame, frequencies: DataFrame, totals: DataFrame) -> DataFrame:
    """Add l, r, n and score: the lowest floor(1000 a n / (l r)) over all ways to cut a phrase in two; ties go to the first cut."""
    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)))
            .withColumn("_left", F.expr("slice(phrase, 1, k)")).withColumn("_right", F.expr("slice(phrase, k + 1, size(phrase) - k)")))
    for side, name in (("_left", "l"), ("_right", "r")):
        part = frequencies.select(F.col("lang").alias("_l"), F.col("phrase").alias("_p"), F.col("a").alias(name))
        cuts = cuts.join(part, (F.col("lang") == F.col("_l")) & (F.col(side) == F.col("_p"))).drop("_l", "_p", side)
    exact = {c: F.col(c).cast("decimal(16,0)") for c in ("a", "n", "l", "r")}
    cuts = (cuts.join(totals, "lang").withColumn("_over", F.lit(1000).cast("decimal(4,0)") * exact["a"] * exact["n"])
            .withColumn("_under", exact["l"] * exact["r"]).withColumn("score", F.expr("_over div _under")))
    best = F.min(F.struct("score", "k", "l", "r"))
    return (cuts.groupBy("lang", "phrase", "a", "n").agg(best.alias("_best"))
            .select("lang", "phrase", "a", F.col("_best.l").alias("l"), F.col("_best.r").alias("r"), "n", F.col("_best.score").alias("score")))


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2_000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words: lang, rank, phrase, a, l, r, n, score.

    a is the phrase's frequency, at least ``least``, and n the number of words
    in the language. Cut in two after some word, the phrase's parts occur l and
    r times; the score floor(1000 a n / (l r)) is that of the cut where it is
    lowest. Phrases that occur only inside a longer one are left out. Ties in
    score go to the more frequent phrase, then to the first in byte order.

    Null texts count as empty and a null language as ``und``. Texts are split
    into pieces at ``.,;:!?`` and line ends, into words at spaces and tabs, and
    A-Z are lower-cased; a phrase lies within a piece.
    """
    words, seed = count_words(docs, text_col, lang_col, least)
    frequent = words.where(F.col("n") >= least)
    pairs = frequent_pairs(docs, text_col, lang_col, seed, filter_bits(frequent, F.col("hash")), least)
    leaves = suffix_leaves(docs, text_col, lang_col, seed, filter_bits(pairs, F.col("pair").cast("long")), longest)
    phrases = store(subtree_counts(leaves, longest, least), "phrases")
    singles = frequent.select("lang", F.array("hash").alias("phrase"), F.col("n").alias("a"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    scored = score_cuts(without_parts(phrases), phrases.unionByName(singles), totals)
    first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    leading = store(scored.withColumn("_rank", F.rank().over(first)).where(F.col("_rank") <= top).drop("_rank"), "leading-phrases")
    spelled = (leading.select("lang", "phrase", F.posexplode("phrase").alias("_at", "hash")).join(frequent.select("lang", "hash", "word"), ["lang", "hash"])
               .groupBy("lang", "phrase").agg(F.array_join(F.array_sort(F.collect_list(F.struct("_at", "word")))["word"], " ").alias("_text")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "_text")
    return (leading.join(spelled, ["lang", "phrase"]).withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", F.col("_text").alias("phrase"), "a", "l", "r", "n", "score"))
