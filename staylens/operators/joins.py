"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_small(big: DataFrame, small: DataFrame, on, how: str = "left") -> DataFrame:
    """Attach a table of group statistics to every row.

    Nothing is cached or forced: adaptive execution broadcasts the statistics
    when their measured size allows it and otherwise splits hot groups.
    """
    return big.join(small, on, how)


def semi_join_small(big: DataFrame, keys: DataFrame, on) -> DataFrame:
    """Keep rows of ``big`` whose key occurs in ``keys`` (an uncorrelated IN)."""
    return join_small(big, keys.select(on if isinstance(on, list) else [on]).distinct(), on, "left_semi")
