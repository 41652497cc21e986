from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from staylens.llm.simhash_dedup import drop_near_duplicates, fingerprint, near_duplicates, reach, segments
from tests.llm.rows import documents


def slow_fingerprint(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def slow_components(prints, most_bits):
    """The smallest id that each id reaches, by comparing all pairs."""
    ids = sorted(prints)
    label = {i: i for i in ids}
    values = np.array([prints[i] for i in ids], np.uint64)
    changed = True
    while changed:
        changed = False
        for i, value in zip(ids, values):
            near = [ids[j] for j in np.flatnonzero(np.bitwise_count(values ^ value) <= most_bits)]
            least = min(label[j] for j in near)
            for j in near:
                changed |= label[j] != least
                label[j] = least
    return label


def check(docs, most_bits=4):
    prints = {r["doc_id"]: slow_fingerprint(r["text"], 4) for r in docs.collect()}
    rows = near_duplicates(docs, 4, most_bits).collect()
    assert len(rows) == docs.count()
    assert all(r["fingerprint"] == f"{prints[r['doc_id']]:016x}" for r in rows)
    known = slow_components({i: p for i, p in prints.items() if i is not None}, most_bits)
    assert {r["doc_id"]: r["component_id"] for r in rows if r["doc_id"] is not None} == known
    left = drop_near_duplicates(docs, 4, most_bits)
    assert left.schema == docs.schema
    assert {r["doc_id"] for r in left.collect()} - {None} == set(known.values())


def test_odd_rows(spark):
    check(documents(spark))


def test_snapshot(spark, data_dir):
    check(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet"))


def test_empty_table(spark):
    assert near_duplicates(documents(spark, [])).count() == 0 and drop_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("most_bits", [1, 2, 4, 7])
def test_some_chain_keeps_its_budget(most_bits):
    rng = np.random.default_rng(most_bits)
    ring = segments(most_bits)
    m = len(ring)
    assert sum(w for _, w in ring) == 64
    for _ in range(2_000):
        bits = rng.choice(64, most_bits, replace=False)
        per = [sum(a <= b < a + w for b in bits) for a, w in ring]
        assert any(all(sum(per[(i + j) % m] for j in range(n)) <= n * most_bits // m for n in range(1, m + 1)) for i in range(m))


def test_reach_links_through_others():
    prints = np.array([0, 0b1111, 0b11111111, 1 << 40, 0xFFFF << 20], np.uint64)
    assert reach(prints, [], 4).tolist() == [0, 0, 0, 0, 4]


def test_long_texts_are_hashed_in_parts():
    text = " ".join(str(i % 997) for i in range(70_000))
    assert fingerprint(text, 4) == slow_fingerprint(text, 4)


def test_documents_without_an_id_link_others(spark):
    """A chain of texts, each near the next but the ends far apart, whose middle has no id."""
    words = [f"word{i}" for i in range(200)]
    chain = [" ".join(words)]
    far = lambda a, b: (slow_fingerprint(a, 4) ^ slow_fingerprint(b, 4)).bit_count()
    for i in range(0, 200, 2):
        words[i] = "other"
        if far(chain[-1], " ".join(words)) > 2:
            chain.append(" ".join(words))
        if len(chain) == 3:
            break
    most = max(far(chain[0], chain[1]), far(chain[1], chain[2]))
    assert far(chain[0], chain[2]) > most
    docs = spark.createDataFrame([(5, chain[0]), (None, chain[1]), (9, chain[2])], "doc_id long, text string")
    assert {r["component_id"] for r in near_duplicates(docs, 4, most).collect()} == {5}
    assert [r["doc_id"] for r in drop_near_duplicates(docs, 4, most).collect()] == [5]
