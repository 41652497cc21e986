"""A set-membership filter of fixed size.

Removing or inspecting a few rows of a text corpus by key needs a join, and a
plain join shuffles every text. The filter is a table of bits, one per hash
slot, so its size depends on ``SLOTS`` alone and it can always be broadcast.
Rows whose slot is empty surely are not in the set and stay where they are;
only the others go through an exact join. False positives cost time, never
correctness.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 16.8 million slots: at most 262,144 rows of two longs, about 4 MB.
SLOTS = 1 << 24


def _slot(key: list[Column]) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(SLOTS))


def flag_possible(df: DataFrame, key: list[Column], members: DataFrame, name: str) -> DataFrame:
    """Add the boolean ``name``: false only where no row of ``members`` has this key.

    ``members`` holds the key columns in the same order and of the same types.
    """
    slot = _slot([members[c] for c in members.columns])
    bits = (members.select(slot.alias("_slot"))
            .groupBy(F.shiftright("_slot", 6).alias("_word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(_slot & 63 as int)))").alias("_bits")))
    mine = _slot(key)
    return (df.join(F.broadcast(bits), F.shiftright(mine, 6) == F.col("_word"), "left")
            .withColumn(name, F.coalesce(F.getbit("_bits", mine.bitwiseAND(F.lit(63)).cast("int")) == 1, F.lit(False)))
            .drop("_word", "_bits"))


def remove_ids(docs: DataFrame, id_col: str, ids: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """``docs`` without the rows whose id is in the one-column table ``ids``.

    Of the rows that share an id listed in ``repeated``, one stays. Only rows
    that may be listed are shuffled. Rows without an id stay.
    """
    ids = ids.select(F.col(ids.columns[0]).alias("_gone"))
    rows = docs.select(F.struct("*").alias("_row"), F.col(id_col).alias("_id"))
    listed = ids if repeated is None else ids.union(repeated)
    flagged = flag_possible(rows, [F.col("_id")], listed, "_maybe")
    sure = flagged.where(~F.col("_maybe")).select("_row.*")
    checked = flagged.where("_maybe").join(ids, F.col("_id") == F.col("_gone"), "left_anti")
    if repeated is not None:
        checked = checked.dropDuplicates(["_id"])
    return sure.unionByName(checked.select("_row.*"))
