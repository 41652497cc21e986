"""Comparing rows within groups of any size.

``split_groups`` keeps groups of two rows or more and cuts large ones into
blocks, so that each pair of blocks is a unit of work of bounded size.
``each_group`` then walks through such units inside a task as arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_groups(rows: DataFrame, key: str, item: str, block_rows: int) -> DataFrame:
    """Deal ``rows`` into units named by (``key``, low, high), sorted by them within partitions.

    A group of n rows is cut into g = ceil(n / block_rows) blocks by a hash of
    ``item``. Unit (i, i) holds block i and unit (i, j) blocks i and j, so any
    two rows of the group meet. ``in_low`` tells which block a row is from.
    Rows alone in their group are left out.
    """
    sizes = rows.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / block_rows).cast("int")
    # merged, as the sizes of many small groups would fill the driver's memory when sent to every executor
    return (rows.join(sizes.hint("merge"), F.col(key) == F.col("_key"))
            .withColumn("_blocks", blocks)
            .withColumn("_own", F.pmod(F.xxhash64(item), F.col("_blocks")).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumn("low", F.least("_own", "_other")).withColumn("high", F.greatest("_own", "_other"))
            .withColumn("in_low", F.col("_own") == F.col("low"))
            .drop("_key", "_n", "_blocks", "_own", "_other")
            .repartition(key, "low", "high").sortWithinPartitions(key, "low", "high"))


def each_group(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The units of ``split_groups`` as tables, joined where they span batches."""
    held: list[pa.Table] = []
    last: tuple | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        names = [table[c].to_numpy() for c in (key, "low", "high")]
        change = np.flatnonzero(np.logical_or.reduce([x[1:] != x[:-1] for x in names])) + 1
        starts, ends = [0, *change.tolist()], [*change.tolist(), batch.num_rows]
        for a, b in zip(starts, ends):
            unit = tuple(x[a] for x in names)
            if held and unit != last:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(a, b - a))
            last = unit
    if held:
        yield pa.concat_tables(held)
