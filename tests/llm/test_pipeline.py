from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import documents


def test_stages_only_remove_documents(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    before = {r["doc_id"]: r for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base)
        after = {r["doc_id"]: r for r in docs.collect()}
        assert len(after) < len(before) and after.items() <= before.items()
        before = after
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, base)
    assert {r["doc_id"] for r in packed.collect()} == set(before)
    assert corpus_pipeline.run(spark, base).count() == packed.count()


def test_repeated_rows_and_missing_ids(spark, data_dir):
    """Rows are judged one by one: neither a shared id nor a missing one saves or condemns another row."""
    base = f"{data_dir}/sf0.01"
    quality, exact, similar, _ = [stage for _, stage in corpus_pipeline.STAGES]
    schema = "doc_id long, text string, source string, lang string"
    words = [f"word{i}" for i in range(300)]
    one, near, other = " ".join(words), " ".join([*words[:-1], "end"]), " ".join(f"other{i}" for i in range(300))
    left = lambda stage, rows: sorted(((r["doc_id"], r["text"]) for r in stage(spark, spark.createDataFrame([(*r, "s", "en") for r in rows], schema), base).collect()), key=str)
    assert left(exact, [(1, one), (1, one), (None, other), (None, other), (1, near)]) == sorted([(1, one), (None, other), (1, near)], key=str)
    assert left(similar, [(1, one), (2, near), (2, other), (None, near)]) == sorted([(1, one), (2, other)], key=str)
    assert len(left(similar, [(None, one), (None, near), (None, one)])) == 1

    docs = spark.read.parquet(f"{base}/documents.parquet")
    known = quality(spark, docs, base).count()
    # the labels are found by id, so the documents are there twice: with and without one
    assert quality(spark, docs.unionByName(docs.withColumn("doc_id", F.lit(None).cast("long"))), base).where("doc_id is null").count() == known < docs.count()


def test_odd_and_empty_documents(spark, data_dir):
    for docs in (documents(spark), documents(spark, [])):
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, f"{data_dir}/sf0.01")
        docs.count()
