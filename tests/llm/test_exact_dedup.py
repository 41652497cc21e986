from __future__ import annotations

import hashlib
from collections import defaultdict

from staylens.llm.exact_dedup import drop_copies, mark_copies
from tests.llm.rows import documents


def normal(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def groups_of(docs):
    found = defaultdict(list)
    for r in docs.select("doc_id", "text").collect():
        found[normal(r["text"])].append(r["doc_id"])
    return found


def check(docs):
    groups = groups_of(docs)
    expected = sorted(((i, max((x for x in ids if x is not None), default=None), len(ids), hashlib.sha256(t.encode()).hexdigest())
                       for t, ids in groups.items() for i in ids), key=str)
    marked = mark_copies(docs, digest="text_sha256").collect()
    assert sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in marked), key=str) == expected
    assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in marked)
    assert {(r["doc_id"], r["kept"]) for r in mark_copies(docs).collect()} == {(r["doc_id"], r["kept"]) for r in marked}
    left = drop_copies(docs)
    assert left.schema == docs.schema
    assert {normal(r["text"]) for r in left.collect()} == set(groups)
    assert {r["doc_id"] for r in left.collect()} == {r["doc_id"] for r in marked if r["kept"]}


def test_odd_rows(spark):
    check(documents(spark))


def test_snapshot(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    check(docs)
    assert drop_copies(docs).count() == len(groups_of(docs))


def test_empty_table(spark):
    docs = documents(spark, [])
    assert mark_copies(docs).count() == 0 and drop_copies(docs).count() == 0
