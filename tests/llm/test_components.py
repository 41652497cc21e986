from __future__ import annotations

import random

from staylens.llm.components import connected_components
from staylens.llm.groups import split_groups


def test_against_union_find(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(60)] + [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(200)] + [(7, 7), (500, 500)]
    parent = {}
    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for a, b in edges:
        if a != b:
            a, b = sorted((find(a), find(b)))
            parent[b] = a
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {x: find(x) for x in parent}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_sizes_of_groups_are_not_sent_to_every_executor(spark, capsys):
    rows = spark.range(100).selectExpr("id", "id % 40 AS key")
    units = split_groups(rows, "key", "id", block_rows=2)
    units.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert {r["id"] for r in units.collect()} == set(range(100))
