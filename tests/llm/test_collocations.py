from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.rows import documents
from staylens.llm import collocations as module
from staylens.llm.collocations import collocations, frequent_pairs, shared_hashes

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def brute_force(rows, longest=5, least=100, top=2_000):
    """Count every phrase of every piece in a dictionary."""
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        parts = {q[i:j] for q, a in found.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q) and a >= f[q[i:j]]}
        scored = []
        for p, a in found.items():
            if p not in parts:
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return out


def made_up_corpus(n=400, seed=3):
    """Random words, some of them much more frequent, with set phrases and a passage that many texts repeat."""
    random = np.random.default_rng(seed)
    vocabulary = [f"w{i}" for i in range(40)] + ["Über", "日本", "x\x00y", "\x1c"]
    rows = []
    for i in range(n):
        words = [vocabulary[int(j)] for j in np.minimum(random.zipf(1.5, 60), len(vocabulary)) - 1]
        words[10:10] = ["New", "york", "city", "hall"] if i % 3 else ["new", "York"]
        words[30:30] = "to be or not to be that is the question".split() if i % 2 else []
        text = "".join(w + random.choice([" ", "  ", "\t", ", ", ".\n", "\r"], p=[0.8, 0.05, 0.05, 0.04, 0.03, 0.03]) for w in words)
        rows.append((text, [None, "en", "en", "fr", ""][i % 5]))
    return rows + [("a " * 3_000, "en"), (None, "en"), ("", None), (" .,\n", "de")]


@pytest.mark.parametrize("small_prefix, budget", [(1_000, 1_000_000), (3, 50)])
def test_matches_brute_force(spark, monkeypatch, small_prefix, budget):
    """Also where prefixes must be extended to fit their group."""
    monkeypatch.setattr(module, "SMALL_PREFIX", small_prefix)
    monkeypatch.setattr(module.subtree_counts, "__defaults__", (budget,))
    rows = made_up_corpus()
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(5)
    for longest, least, top in [(5, 20, 2_000), (3, 5, 30), (2, 20, 7)]:
        found = [tuple(r) for r in collocations(docs, longest, least, top).collect()]
        assert len(found) == len(set(found)) and set(found) == brute_force(rows, longest, least, top)


def test_odd_documents(spark):
    docs = documents(spark)
    rows = [(r["text"], r["lang"]) for r in docs.select("text", "lang").collect()]
    assert {tuple(r) for r in collocations(docs, least=2).collect()} == brute_force(rows, least=2)
    assert collocations(docs.limit(0)).count() == 0


def test_finds_words_that_share_a_hash(spark):
    counted = spark.createDataFrame([("en", "a", 1, 3), ("en", "b", 1, 2), ("fr", "a", 1, 9), ("en", "c", 2, 9)], "lang string, word string, hash long, n long")
    assert [r["hash"] for r in shared_hashes(counted, 5).collect()] == [1]
    assert shared_hashes(counted, 6).count() == 0


def test_pairs_are_sifted_by_a_short_hash(spark):
    """Each language on its own, and without moving the words."""
    docs = spark.createDataFrame([("a b, c d", "en")] * 6 + [("a b", "fr")] * 4 + [("c d", "fr")] * 3, "text string, lang string")
    every = np.full(1 << (module.FILTER_BITS - 6), -1, np.int64).view(np.uint64)
    for least, expected in [(3, 4), (4, 3), (6, 2), (7, 0)]:
        pairs = frequent_pairs(docs, "text", "lang", 0, every, least)
        assert pairs.dtypes == [("pair", "int")] and pairs.count() == expected
