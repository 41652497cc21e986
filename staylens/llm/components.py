"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.storage import store


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of ``edges`` (long columns a, b) to the smallest node of its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014): every node passes its smallest
    neighbour on to its other neighbours until each component is one star.
    Neighbours are reduced to their minimum by grouped aggregation, so no
    node's neighbour list is ever gathered. Rounds grow with the logarithm of
    the longest path. Returns node, component; nodes without edges are absent.
    """
    links = store(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                  .where("u != v").distinct(), "links")
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # Stored first, so that the join can split a large group; merged, as small files of minima can hold more rows than the driver's memory
        least = store(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "least-neighbours")
        large = store(both.where("v > u").join(least.hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(),
                      "large-star")
        least = store(large.groupBy("u").agg(F.min("v").alias("m")), "least-neighbours")
        small = large.join(least.hint("merge"), "u")
        links = store(small.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                      .unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "small-star")
        before, state = state, _state(links)
        if state == before:
            break
    return (links.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))


def _state(links: DataFrame) -> tuple:
    """Number and combined hash of the edges, to tell whether a round changed them."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
