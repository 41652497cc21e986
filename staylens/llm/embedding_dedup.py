"""Near-duplicate vectors by a pivot-permutation index.

Reference vectors (pivots) are drawn from the table, and every vector is
described by the pivots nearest to it, most similar first. Vectors that point
the same way name mostly the same pivots, as long as these are far apart: of
many pivots inside one group of near copies, each member would name others.
What all vectors have in common is subtracted first, as it says nothing about
which of them are alike. The index is a list of vectors per pivot; two vectors
are compared when they share enough pivots, and the cosine, in double
precision, has the last word.

The number of pivots grows with the root of the number of vectors, so that the
share of vectors compared with each other falls as the table grows. How many
pivots a vector names, and how many two must share, is measured: the cheapest
setting is taken that finds nearly all of a sample of planted pairs whose cosine
is just high enough.

A pair that shares ``shared`` pivots meets already in the lists of each one's
``nearest - shared + 1`` least common pivots, so only those lists are kept.
A pair is counted once, in the list of its least common shared pivot. Lists
longer than a block are cut, so no task holds a whole hot list, and a task
returns counts and a spanning link per vector, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.components import connected_components
from staylens.llm.groups import each_group, split_groups
from staylens.llm.storage import name_rows, store

BLOCK_ROWS = 2_000
LEAST_PIVOTS = 256
# Pivots named by a vector and shared by a pair, the fewest comparisons first
SETTINGS = [(8, 3), (12, 4), (12, 3), (16, 4), (16, 3), (24, 4), (24, 3), (32, 3), (32, 2)]


def _usable(vector: Column, element: str) -> Column:
    """The vector as an array of ``element``, or null when it can't have a cosine."""
    values = vector.cast(f"array<{element}>")
    fine = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    return F.when(fine, values)


def _unit(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of length one."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = values.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares of tiny or huge components stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def far_apart(vectors: np.ndarray, most: int, least: float) -> np.ndarray:
    """Positions of up to ``most`` of the unit ``vectors``, passing over any too similar to one already chosen.

    Two thirds of ``least`` is too similar at first. Where all vectors are
    alike to some degree, that leaves few; then higher cosines are tried.
    """
    for limit in (least * 6 / 9, least * 7 / 9, least * 8 / 9):
        chosen = np.zeros(0, np.int64)
        for start in range(0, len(vectors), 1_000):
            block = vectors[start:start + 1_000]
            free = (block @ vectors[chosen].T <= limit).all(axis=1)
            found = []
            while len(chosen) + len(found) < most and free.any():
                found.append(int(free.argmax()))
                free &= block @ block[found[-1]] <= limit
                free[found[-1]] = False
            chosen = np.concatenate([chosen, start + np.array(found, np.int64)])
        if len(chosen) >= most / 4:
            break
    return chosen


class Pivots:
    """The reference vectors, and what is subtracted from every vector before they are compared."""

    def __init__(self, sample: np.ndarray, most: int, least: float):
        # The mean of vectors far apart; that of all would lean towards a large group of near copies
        self.centre = sample[far_apart(sample, most, least)].mean(axis=0) if len(sample) > LEAST_PIVOTS else np.zeros(sample.shape[1])
        centred = self._centred(sample)
        self.vectors = centred[far_apart(centred, most, least)]

    def _centred(self, vectors: np.ndarray) -> np.ndarray:
        rest = vectors - self.centre
        return rest / np.maximum(np.linalg.norm(rest, axis=1, keepdims=True), 1e-12)

    def nearest(self, vectors: np.ndarray, n: int) -> np.ndarray:
        """The positions of the ``n`` pivots nearest to each vector, most similar first."""
        n, step = min(n, len(self.vectors)), max(1, (1 << 23) // len(self.vectors))
        found = [np.zeros((0, n), np.int64)]
        for start in range(0, len(vectors), step):
            far = -(self._centred(vectors[start:start + step]) @ self.vectors.T)
            some = np.sort(np.argpartition(far, n - 1, axis=1)[:, :n], axis=1)
            order = np.argsort(np.take_along_axis(far, some, axis=1), axis=1, kind="stable")
            found.append(np.take_along_axis(some, order, axis=1))
        return np.concatenate(found)


def choose_setting(pivots: Pivots, sample: np.ndarray, least: float, recall: float) -> tuple[int, int]:
    """The first of ``SETTINGS`` that finds a share of ``recall`` of planted pairs with a cosine of exactly ``least``."""
    turn = np.random.default_rng(0).normal(size=sample.shape)
    turn -= (turn * sample).sum(axis=1, keepdims=True) * sample
    turn /= np.maximum(np.linalg.norm(turn, axis=1, keepdims=True), 1e-12)
    most = max(n for n, _ in SETTINGS)
    one, other = pivots.nearest(sample, most), pivots.nearest(least * sample + math.sqrt(max(1 - least ** 2, 0)) * turn, most)
    for nearest, shared in SETTINGS:
        both = (one[:, :nearest, None] == other[:, None, :nearest]).sum(axis=(1, 2))
        if (both >= min(shared, one.shape[1])).mean() >= recall:
            break
    return nearest, shared


def describe(vectors: DataFrame, pivots: Pivots, nearest: int) -> DataFrame:
    """Add _near: the positions of the ``nearest`` pivots, most similar first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _with_lists(batch, "_near", pivots.nearest(_unit(batch["_vector"]), nearest))

    return vectors.mapInArrow(run, vectors.select("*", F.array().cast("array<int>").alias("_near")).schema)


def _with_lists(batch: pa.RecordBatch, name: str, values: np.ndarray) -> pa.RecordBatch:
    offsets = pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1])
    lists = pa.ListArray.from_arrays(offsets, pa.array(values.astype(np.int32).ravel()))
    return pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, name])


def link_block(vectors: np.ndarray, near: np.ndarray, place: int, low: np.ndarray | None, shared: int,
               least: float) -> tuple[np.ndarray, np.ndarray]:
    """The linked pairs (positions) of one unit.

    ``near`` holds each vector's pivots as places in the order from least to
    most common; ``place`` is this list's own. With ``low``, a pair must have
    one member for which it is true and one for which it is false.
    """
    common, column = np.unique(near, return_inverse=True)
    column, earlier = column.reshape(near.shape), np.searchsorted(common, place)
    both = np.zeros((len(near), len(near)), np.float32)
    candidate = np.ones(both.shape, bool)
    edges = sorted({0, earlier, *range(0, len(common), 4_096), len(common)})
    for start, end in zip(edges, edges[1:]):
        names = np.zeros((len(near), end - start), np.float32)
        row, at = np.nonzero((column >= start) & (column < end))
        names[row, column[row, at] - start] = 1
        part = names @ names.T
        both += part
        if end <= earlier:
            candidate &= part == 0
    candidate &= both >= shared
    candidate &= np.triu(np.ones_like(candidate), 1) if low is None else low[:, None] & ~low[None, :]
    a, b = np.nonzero(candidate)
    linked = np.concatenate([np.einsum("ij,ij->i", vectors[a[i:i + 65_536]], vectors[b[i:i + 65_536]]) >= least
                             for i in range(0, len(a), 65_536)] or [np.zeros(0, bool)])
    return a[linked], b[linked]


def spread_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position that each of ``n`` positions reaches by the pairs (a, b)."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def near_duplicate_vectors(rows: DataFrame, least: float = 0.9, recall: float = 0.97,
                           id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector: its id, n_links, component_id and kept.

    Vectors link when their cosine is at least ``least``: n_links counts the
    other vectors linked directly, component_id is the smallest id reachable by
    links, and kept is true for that one. The index finds pairs with high
    probability, not certainty: ``recall`` is the share of pairs just similar
    enough that it must find in a trial on sampled vectors (4,096 and four per
    pivot). More similar pairs are found more surely.

    Vectors that are null, empty or zero or hold null or non-finite components
    link with nothing. Shorter vectors count as filled up with zeros. Exact
    copies are compared once. Ids are longs. Vectors without one link others
    like any vector but name no component: component_id is null where no
    reachable vector has an id.
    """
    element = "float" if dict(rows.dtypes)[vector_col] == "array<float>" else "double"
    given = rows.select(F.col(id_col).alias("_id"), _usable(F.col(vector_col), element).alias("_vector"))
    size = given.agg(F.max(F.size("_vector"))).first()[0] or 0
    filled = F.concat("_vector", F.array_repeat(F.lit(0.0).cast(element), F.lit(size) - F.size("_vector")))
    usable, key = name_rows(given.where("_vector is not null").withColumn("_vector", filled), ["_vector"])
    distinct = usable.groupBy(F.col(key).alias("_key")).agg(F.first("_vector").alias("_vector"), F.min("_id").alias("_least"), F.count(F.lit(1)).alias("_copies"))
    distinct = store(distinct.withColumn("_node", F.monotonically_increasing_id()), "distinct-vectors")
    n = distinct.count()
    most = max(LEAST_PIVOTS, 2 * math.isqrt(n))
    every = max(n // (4_096 + 4 * most), 1)
    drawn = distinct.select("_vector", F.xxhash64("_key").alias("_hash")).where(F.pmod("_hash", F.lit(every)) == 0)
    sample = drawn.orderBy("_hash", "_vector").select("_vector").toArrow()["_vector"].combine_chunks()
    alone = given.where("_vector is null").select("_id", F.lit(0).cast("long").alias("n_links"), F.col("_id").alias("component_id"))
    if len(sample):
        units = _unit(sample)
        pivots = Pivots(units, most, least)
        named = _linked(distinct, pivots, least, *choose_setting(pivots, units[:2_000], least, recall))
        alone = alone.unionByName(usable.join(named, F.col(key) == F.col("_key")).select("_id", "n_links", "component_id"))
    return alone.select(F.col("_id").alias(id_col), "n_links", "component_id", F.col("component_id").eqNullSafe(F.col("_id")).alias("kept"))


def _linked(distinct: DataFrame, pivots: Pivots, least: float, nearest: int, shared: int) -> DataFrame:
    """_key, n_links and component_id of each distinct vector."""
    nearest = min(nearest, len(pivots.vectors))
    shared = min(shared, nearest)
    described = store(describe(distinct.select("_node", "_copies", "_vector"), pivots, nearest), "pivot-permutations")
    used = np.zeros(len(pivots.vectors), np.int64)
    for pivot, n in described.select(F.explode("_near").alias("p")).groupBy("p").count().collect():
        used[pivot] = n
    places = np.argsort(np.argsort(used, kind="stable"))  # pivot -> place, the least common first

    def ordered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _with_lists(batch.drop_columns(["_near"]), "_places", np.sort(places[batch["_near"].flatten().to_numpy().reshape(batch.num_rows, -1)], axis=1))

    listed = (described.mapInArrow(ordered, described.withColumnRenamed("_near", "_places").schema)
              .withColumn("pivot", F.explode(F.slice("_places", 1, nearest - shared + 1))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in each_group(batches, "pivot"):
            unit = unit.combine_chunks()
            vectors = _unit(unit["_vector"].chunk(0))
            near = unit["_places"].chunk(0).flatten().to_numpy().reshape(len(vectors), -1)
            low = None if unit["low"][0] == unit["high"][0] else unit["in_low"].to_numpy()
            a, b = link_block(vectors, near, unit["pivot"][0].as_py(), low, shared, least)
            if len(a):
                copies, ids, n = unit["_copies"].to_numpy(), unit["_node"].to_numpy(), len(vectors)
                links = np.bincount(a, copies[b], n) + np.bincount(b, copies[a], n)
                some = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(ids[spread_labels(n, a, b)[some]]), pa.array(links[some].astype(np.int64))],
                                                 names=["a", "b", "links"])

    found = store(split_groups(listed, "pivot", "_node", BLOCK_ROWS).mapInArrow(run, "a long, b long, links long"), "vector-links")
    components = connected_components(found.select("a", "b"))
    counts = found.groupBy("a").agg(F.sum("links").alias("_links"))
    linked = store(distinct.drop("_vector").join(counts, F.col("_node") == F.col("a"), "left").join(components, F.col("_node") == F.col("node"), "left")
                   .select("_key", "_least", (F.coalesce("_links", F.lit(0)) + F.col("_copies") - 1).alias("n_links"),
                           F.coalesce("component", "_node").alias("_component")), "linked-vectors")
    least_ids = linked.groupBy("_component").agg(F.min("_least").alias("component_id"))
    return linked.join(least_ids, "_component").select("_key", "n_links", "component_id")
