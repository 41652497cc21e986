"""Reproducible shuffling of a table into shards.

Every row gets a global row number, and a Feistel network permutes the numbers
0 to n - 1: the position after the permutation gives shard and slot. Shard
sizes differ by one row at most, the order looks random, and both directions
can be computed from (number, n, seed) without any table, so a reader can find
the place of a row or the row at a place. All work is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.numbering import number_rows

ROUNDS = 4
# The network permutes the next power of two, under 2n. A number that lands at n or beyond is put
# through again; each try fails with probability under 1/2, so 160 tries end for any table.
TRIES = 160


def permute(number: Column, n: int, seed: int, inverse: bool = False) -> Column:
    """The place of ``number`` in a seeded permutation of 0 to n - 1, or with ``inverse`` the number at a place."""
    bits = max(2, (max(n, 1) - 1).bit_length())
    right = bits // 2
    left = bits - right
    low, high = (1 << right) - 1, (1 << left) - 1

    def half(value: Column, step: Column, to_left: bool) -> Column:
        lower, upper = value.bitwiseAND(F.lit(low)), F.shiftright(value, right)
        if to_left:
            mixed = F.xxhash64(lower, step, F.lit(seed), F.lit("l")).bitwiseAND(F.lit(high))
            return F.shiftleft(upper.bitwiseXOR(mixed), right).bitwiseOR(lower)
        return value.bitwiseXOR(F.xxhash64(upper, step, F.lit(seed), F.lit("r")).bitwiseAND(F.lit(low)))

    steps = F.array(*[F.struct(F.lit(r).alias("round"), F.lit(side).alias("left"))
                      for r in range(ROUNDS) for side in (True, False)])
    if inverse:
        steps = F.reverse(steps)

    def network(value: Column) -> Column:
        return F.aggregate(steps, value, lambda v, s: F.when(s["left"], half(v, s["round"], True))
                           .otherwise(half(v, s["round"], False)))

    walked = F.aggregate(F.sequence(F.lit(2), F.lit(TRIES)), network(number.cast("long")),
                         lambda v, _: F.when(v < F.lit(n), v).otherwise(network(v)))
    return walked


def assign_shards(rows: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add shard (0 to ``shards`` - 1) and slot (0, 1, 2, ... within the shard) to every row.

    ``order`` names columns that tell rows apart; their values, not the
    partitioning, decide the result. Null values are ordinary values here, and
    rows equal in all of them take neighbouring numbers in either order.
    Columns named shard or slot are replaced; all others are kept, whatever
    their names. An empty table stays empty.
    """
    rows = rows.drop("shard", "slot")
    n = rows.count()
    keys = [F.col(f"`{c}`").alias(f"key_{i}") for i, c in enumerate(order)]
    # The caller's columns travel as one, so that none can clash with those used here
    numbered = number_rows(rows.select(F.struct("*").alias("row"), *keys), [f"key_{i}" for i in range(len(order))], "number")
    place = permute(F.col("number"), n, seed)
    return numbered.withColumn("place", place).select(
        "row.*", (F.col("place") % shards).cast("int").alias("shard"), F.expr(f"place div {shards}").alias("slot"))
