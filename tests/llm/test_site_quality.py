from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from staylens.llm.site_quality import drop_low_quality, judge, posteriors
from tests.llm.rows import documents


def test_held_out_accuracy(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held = F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(4)) == 0
    rows = judge(docs, labels.where(~held)).select("doc_id", "kept").join(labels.where(held), "doc_id").collect()
    assert len(rows) > 300
    good = np.array([r["quality"] == 1 for r in rows])
    kept = np.array([r["kept"] for r in rows])
    assert kept[good].mean() >= 0.99 and (~kept)[~good].mean() >= 0.9


def test_small_sites_lean_on_the_corpus(spark):
    # made-up evidence: a large site of mostly bad documents, a large good one and two tiny ones
    rows = [("bad", "a", 0.1 + 0.1 * (i % 3)) for i in range(300)] + [("good", "a", 0.7 + 0.1 * (i % 3)) for i in range(300)] + [("tiny", "a", 0.2), (None, None, 0.9)]
    shift = {r["_site"]: r["_shift"] for r in posteriors(spark.createDataFrame(rows, "_site string, _section string, _good double")).collect()}
    assert shift["bad"] < shift["tiny"] < shift["good"] and shift["bad"] < -1 and shift["good"] > 1
    assert len(shift) == 4


def test_odd_rows(spark):
    docs = documents(spark)
    labels = spark.createDataFrame([(4, 1, "x"), (5, 1, "x"), (10, 0, None), (13, 0, "x"), (None, 1, "x"), (7, None, "x"), (999, 1, "x")], "doc_id long, quality int, text string")
    rows = judge(docs, labels).collect()
    assert len(rows) == docs.count() and all(0 <= r["quality"] <= 1 for r in rows)
    left = drop_low_quality(docs, labels)
    assert left.schema == docs.schema
    assert {r["doc_id"] for r in left.collect()} - {None} == {r["doc_id"] for r in rows if r["kept"]} - {None}
    assert judge(docs, labels.limit(0)).count() == docs.count()
    assert judge(documents(spark, []), labels).count() == 0 and drop_low_quality(documents(spark, []), labels).count() == 0
