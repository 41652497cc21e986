from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from staylens.llm.sharding import assign_shards, permute
from tests.llm.rows import documents


@pytest.mark.parametrize("n", [1, 2, 3, 5, 64, 65, 1000])
def test_permutation_and_its_inverse(spark, n):
    rows = (spark.range(n).withColumn("place", permute(F.col("id"), n, 3))
            .withColumn("back", permute(F.col("place"), n, 3, inverse=True)).collect())
    assert sorted(r["place"] for r in rows) == list(range(n))
    assert all(r["back"] == r["id"] for r in rows)
    if n == 1000:
        assert sum(abs(r["place"] - r["id"]) < 10 for r in rows) < 60


def test_shards_are_even_and_gapless_whatever_the_partitioning(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id")
    results = [{(r["doc_id"]): (r["shard"], r["slot"]) for r in assign_shards(d, ["doc_id"], 16).collect()}
               for d in (docs, docs.repartition(7), docs.orderBy(F.desc("doc_id")))]
    assert results[0] == results[1] == results[2]
    sizes = Counter(s for s, _ in results[0].values())
    assert set(sizes) == set(range(16)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(slot for s, slot in results[0].values() if s == shard) == list(range(size))


def test_odd_rows(spark):
    docs = documents(spark)
    rows = assign_shards(docs, ["doc_id", "text"], 4).collect()
    assert sorted((r["shard"], r["slot"]) for r in rows) == sorted((i % 4, i // 4) for i in range(docs.count()))
    assert assign_shards(documents(spark, []), ["doc_id"], 4).count() == 0


def test_columns_with_any_name_are_kept(spark):
    names = ["_hash", "_part", "_number", "_place", "_group", "row", "number", "place", "key_0", "a.b", "slot"]
    rows = spark.range(50).select("id", *[(F.col("id") * i).alias(name) for i, name in enumerate(names)])
    found = assign_shards(rows, ["id", "a.b"], 4)
    assert found.columns == ["id", *names[:-1], "shard", "slot"]
    assert sorted(tuple(r)[:-2] for r in found.collect()) == [(k, *[k * i for i in range(len(names) - 1)]) for k in range(50)]


def test_places_follow_from_numbers(spark):
    """Shard and slot of every row against a plain restatement: number by hash, permute, deal in turn."""
    rows = spark.range(203).select("id", F.xxhash64("id").alias("hash")).collect()
    place = {r["id"]: r["place"] for r in spark.range(203).withColumn("place", permute(F.col("id"), 203, 9)).collect()}
    order = sorted(rows, key=lambda r: (r["hash"] % 1024, r["hash"]))
    expected = {r["id"]: (place[i] % 7, place[i] // 7) for i, r in enumerate(order)}
    assert {r["id"]: (r["shard"], r["slot"]) for r in assign_shards(spark.range(203), ["id"], 7, seed=9).collect()} == expected
