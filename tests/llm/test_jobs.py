"""The jobs over whole tables of a snapshot, against brute force."""

from __future__ import annotations

import hashlib

from staylens.llm import jobs
from tests.llm import test_collocations, test_decontamination, test_vector_codes


def table(spark, data_dir, name, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet").select(*columns).collect()]


def test_frequent_phrases(spark, data_dir):
    found = {tuple(r) for r in jobs.frequent_phrases(spark, f"{data_dir}/sf0.01").collect()}
    assert found and found == test_collocations.brute_force(table(spark, data_dir, "documents", "text", "lang"))


def test_benchmark_passages(spark, data_dir):
    found = sorted((tuple(r) for r in jobs.benchmark_passages(spark, f"{data_dir}/sf0.01").collect()), key=str)
    known = test_decontamination.brute_force(table(spark, data_dir, "documents", "doc_id", "text"), table(spark, data_dir, "benchmark", "item_id", "text"))
    assert any(hit for *_, hit in known)
    assert found == sorted(((doc, words, hit, n, hashlib.sha256(",".join(items).encode()).hexdigest(), bad) for doc, words, hit, n, items, bad in known), key=str)


def test_codes_of_all_vectors(spark, data_dir):
    rows = table(spark, data_dir, "embeddings", "vec_id", "embedding", "label")
    coded, books = test_vector_codes.brute_force([r[:2] for r in rows])
    label, sums = {i: l for i, _, l in rows}, {}
    for i, _, error in coded:
        sums[label[i]] = sums.get(label[i], 0) + error
    digest = hashlib.sha256(",".join(str(x) for part in books for entry in part for x in entry).encode()).hexdigest()
    found = sorted((tuple(r) for r in jobs.vector_codes(spark, f"{data_dir}/sf0.01").collect()), key=str)
    assert found == sorted(((i, code, error, sums[label[i]], digest) for i, code, error in coded), key=str)
