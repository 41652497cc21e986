from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.llm import decontamination as module
from staylens.llm.decontamination import cut_spans, find_contamination, item_windows
from staylens.llm.fm_index import BREAK, FIRST_WORD, FmIndex, overlapping_lines, sort_suffixes
from tests.llm.rows import documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words_of(text):
    return WORD.findall((text or "").translate(LOWER))


def brute_force(docs, items, words=10):
    """Look up each item's windows at every word of every document."""
    windows = {}
    for item, text in items:
        found = words_of(text)
        for i in range(max(len(found) - words + 1, 1) if found else 0):
            windows.setdefault(tuple(found[i:i + words]), set()).add(item)
    lengths = sorted({len(w) for w in windows})
    out = []
    for doc, text in docs:
        found = words_of(text)
        hit, names = set(), set()
        for i in range(len(found)):
            for n in lengths:
                owners = windows.get(tuple(found[i:i + n])) if i + n <= len(found) else None
                if owners is not None:
                    hit.update(range(i, i + n))
                    names |= owners
        names = sorted(str(n) for n in names if n is not None)
        out.append((doc, len(found), len(hit), len(names), names, bool(hit)))
    return sorted(out, key=str)


def test_index_finds_every_phrase():
    random = np.random.default_rng(5)
    symbols = random.integers(BREAK, 7, 3_000)
    symbols[500:900] = symbols[1_500:1_900] = symbols[100:500]
    lines = overlapping_lines(symbols, 37, 6)
    flat, width = lines.ravel().tolist(), lines.shape[1]
    assert sort_suffixes(lines).tolist() == sorted(range(len(flat)), key=lambda i: (flat[i:(i // width + 1) * width], i))
    built = FmIndex.build(lines, 9)
    index = FmIndex.load(*built.dump())
    phrases = [symbols[i:i + n].tolist() for i, n in zip(random.integers(0, 2_990, 200), random.integers(1, 7, 200))]
    phrases = [p for p in phrases if min(p) >= FIRST_WORD] + [[7, 7], [8], [2, 8, 2]]
    low, high = index.search(np.array([[-1] * (6 - len(p)) + p for p in phrases]))
    for phrase, a, b in zip(phrases, low, high):
        at = index.locate(np.arange(a, b))
        found = {int(i // width * 37 + i % width) for i in at}
        assert found == {i for i in range(len(symbols)) if symbols[i:i + len(phrase)].tolist() == phrase}


def corpus(seed=11):
    """Random prose over few words, items copied into some documents whole, in part and twice, and copies of items."""
    random = np.random.default_rng(seed)
    vocabulary = [f"w{i}" for i in range(12)] + ["Über", "naïve", "日本", "O"]
    text = lambda n: " ".join(random.choice(vocabulary, n)) + "."
    items = [(i, text(n)) for i, n in enumerate([30, 12, 10, 9, 3, 1, 40])]
    items += [(100, items[0][1]), (7, "  ,,"), (8, None), (None, text(11)), (9, items[0][1].upper() + " tail words here")]
    docs = [(i, text(int(random.integers(1, 80)))) for i in range(60)]
    for i, (_, passage) in enumerate(items):
        docs.append((1_000 + i, f"{text(20)} {passage or ''}-{passage or ''} {text(5)}"))
        docs.append((2_000 + i, (passage or "")[10:]))
    return docs + [(3_000, text(5_000) + items[6][1] + text(3_000)), (None, items[1][1]), (3, None), (5, "")], items


@pytest.mark.parametrize("shard_words, block", [(1_080_000, 200_000), (540, 7)])
def test_matches_brute_force(spark, monkeypatch, shard_words, block):
    """Also where texts span several shards and phrases come in many blocks."""
    monkeypatch.setattr(module, "BLOCK_PHRASES", block)
    monkeypatch.setattr(module, "SHARD_WORDS", shard_words)
    docs, items = corpus()
    indexed = module.index_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3))
    found = module.report_contamination(indexed, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((tuple(r) for r in found.drop("spans").collect()), key=str) == brute_force(docs, items)


def test_odd_documents(spark):
    docs = documents(spark)
    rows = [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]
    items = docs.where("doc_id > 3").select(F.col("doc_id").alias("item_id"), F.substring("text", 1, 500).alias("text"), "lang")
    known = brute_force(rows, [(r["item_id"], r["text"]) for r in items.collect()])
    assert sorted((tuple(r) for r in find_contamination(docs, items).drop("spans").collect()), key=str) == known
    assert not any(r["contaminated"] for r in find_contamination(docs, items.limit(0)).collect())
    assert find_contamination(docs.limit(0), items).count() == 0


def test_cuts_passages_out(spark):
    passage = "One two, three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, f"Before it. {passage}! And after; {passage}"), (2, "Nothing here"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    report = find_contamination(docs, items).select("doc_id", "spans")
    clean = {r["doc_id"]: r["text"] for r in cut_spans(docs.join(report, "doc_id")).collect()}
    assert clean == {1: "Before it. ! And after; ", 2: "Nothing here", 3: None}


def test_windows_of_short_and_empty_items(spark):
    items = spark.createDataFrame([(1, "a b C"), (2, "..."), (3, None), (4, "a b c d")], "item_id long, text string")
    assert {tuple(r) for r in item_windows(items, 3, "item_id", "text").collect()} == {("1", "a b c"), ("4", "a b c"), ("4", "b c d")}
