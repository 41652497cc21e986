"""Descriptive aggregations: summaries, box plots, histograms, rankings, shares.

All of them are grouped or global aggregations with partial (map-side)
aggregation. Where a per-row value must meet a per-group statistic the
statistic table is joined to it.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.columns import round_half_away


def ranked(df: DataFrame, *order: Column, k: int | None = None, name: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... by ``order`` (which must be a total order) and keep the first k.

    With a k the filter becomes a per-partition group limit ahead of the
    single-partition exchange, so each task forwards at most k rows.
    """
    out = df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return out.filter(F.col(name) <= k) if k is not None else out


def describe(df: DataFrame, col: str) -> DataFrame:
    """n, mean, sample deviation, min, exact quartiles and median, max; unrounded."""
    c = F.col(col)
    return df.filter(c.isNotNull()).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("std"),
        F.min(c).cast("double").alias("min"),
        F.percentile(c, F.lit(0.25)).alias("p25"),
        F.percentile(c, F.lit(0.5)).alias("median"),
        F.percentile(c, F.lit(0.75)).alias("p75"),
        F.max(c).cast("double").alias("max"),
    )


def price_summary(df: DataFrame, col: str = "price_clean", digits: int = 2) -> DataFrame:
    """Summary of a price column rounded half away from zero; no rows gives n 0 and nulls."""
    d = describe(df, col)

    def r(name: str) -> Column:
        return round_half_away(F.col(name), digits)

    return d.select(
        "n", r("mean").alias("mean_price"), r("median").alias("median_price"),
        r("std").alias("std_price"), r("min").alias("min_price"), r("max").alias("max_price"),
        r("p25").alias("q1"), r("p75").alias("q3"),
    )


def box_stats(df: DataFrame, value: str, *by: str, whisker: float = 1.5) -> DataFrame:
    """Per group: n, quartiles, whiskers at the last values inside the fences, outliers.

    Groups are keyed by one or more columns; a null key is a group of its own.
    """
    v = F.col(value)
    rows = df.filter(v.isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("times"))
    quart = rows.groupBy(*by).agg(
        F.sum("times").cast("bigint").alias("n"),
        F.percentile(v, F.lit(0.25), F.col("times")).alias("q1"),
        F.percentile(v, F.lit(0.5), F.col("times")).alias("median"),
        F.percentile(v, F.lit(0.75), F.col("times")).alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    keys = [F.col(k).alias(f"key_{i}") for i, k in enumerate(by)]
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"key_{i}")) for i, k in enumerate(by)])
    fences = quart.select(*keys, (F.col("q1") - whisker * F.col("iqr")).alias("lo"), (F.col("q3") + whisker * F.col("iqr")).alias("hi"),
                          "n", "q1", "median", "q3")
    return rows.join(fences, same).groupBy(*by, "n", "q1", "median", "q3").agg(
        F.min(F.when(v >= F.col("lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("hi"), v)).alias("upper_whisker"),
        F.coalesce(F.sum(F.when((v < F.col("lo")) | (v > F.col("hi")), F.col("times"))), F.lit(0)).cast("bigint").alias("n_outliers"),
    ).select(*by, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers")


def histogram(df: DataFrame, col: str, bins: int, by: str | None = None) -> DataFrame:
    """Equal-width bins from min to max; the maximum falls in the last bin.

    Every bin 1..bins appears, empty ones with n = 0. When min = max all
    values are in bin 1. With ``by``, each of its values has all bins, with the
    edges of the whole column.
    """
    groups = [by] if by else []
    values = df.select(*groups, F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    bounds = values.select(F.struct(F.min("v").alias("lo"), F.max("v").alias("hi"))).scalar()
    lo, hi = bounds.getField("lo"), bounds.getField("hi")
    width = (hi - lo) / F.lit(float(bins))
    idx = F.when(width > 0, F.least(F.floor((F.col("v") - lo) / width) + 1, F.lit(bins))).otherwise(1)
    counts = values.groupBy(*groups, idx.cast("int").alias("bin")).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    each = values.select(by).distinct() if by else df.sparkSession.range(1)
    frame = each.select(*groups, F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (
        frame.join(counts, [*groups, "bin"], "left")
        .select(
            *groups, "bin",
            (lo + (F.col("bin") - 1) * width).alias("bin_lo"),
            F.when(F.col("bin") == bins, hi).otherwise(lo + F.col("bin") * width).alias("bin_hi"),
            F.coalesce(F.col("n"), F.lit(0).cast("bigint")).alias("n"),
        )
    )


def threshold_share(df: DataFrame, col: str, cut: float) -> DataFrame:
    """Among non-null values: how many, how many at or above ``cut``, and the share in %."""
    c = F.col(col)
    return df.filter(c.isNotNull()).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rated"),
        F.count_if(c >= F.lit(cut)).cast("bigint").alias("n_at_or_above"),
    ).withColumn("pct_at_or_above",
                 F.try_divide(F.col("n_at_or_above") * F.lit(100.0), F.col("n_rated").cast("double")))


def counts_by(df: DataFrame, *keys: str, name: str = "n") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias(name))


def top_share(per_key_counts: DataFrame, count_col: str = "n_listings", fraction: float = 0.01) -> DataFrame:
    """Share of all rows held by the top ``floor(keys * fraction)`` keys by count.

    Keys are first counted per portfolio size, a table no larger than the
    number of distinct sizes (at most about sqrt(2 * rows)); the running sum
    and the partial take at the boundary size are done on that small table.
    """
    sizes = per_key_counts.groupBy(F.col(count_col).alias("size")).agg(
        F.count(F.lit(1)).cast("bigint").alias("keys"))
    totals = per_key_counts.select(F.struct(
        F.count(F.lit(1)).cast("bigint").alias("n_keys"),
        F.sum(count_col).cast("bigint").alias("total"),
    )).scalar()
    n_keys = totals.getField("n_keys")
    top_keys = F.floor(n_keys.cast("double") * F.lit(fraction)).cast("bigint")
    w = Window.orderBy(F.col("size").desc()).rowsBetween(Window.unboundedPreceding, -1)
    taken = sizes.withColumn("before", F.coalesce(F.sum("keys").over(w), F.lit(0))).withColumn(
        "take", F.greatest(F.lit(0), F.least(F.col("keys"), top_keys - F.col("before"))))
    return taken.agg(F.sum(F.col("take") * F.col("size")).cast("bigint").alias("top_listings")).select(
        n_keys.alias("n_hosts"),
        top_keys.alias("top_hosts"),
        F.coalesce(F.col("top_listings"), F.lit(0).cast("bigint")).alias("top_listings"),
        totals.getField("total").alias("total_listings"),
        F.try_divide(F.coalesce(F.col("top_listings"), F.lit(0)) * F.lit(100.0),
                     totals.getField("total").cast("double")).alias("top_share_pct"),
    )


def percentile_ladder(df: DataFrame, col: str, percents: list[float]) -> DataFrame:
    """Exact quantiles (linear interpolation) at each percent, one row per percent."""
    qs = [p / 100.0 for p in percents]
    arr = df.filter(F.col(col).isNotNull()).select(
        F.percentile(F.col(col), F.array(*[F.lit(q) for q in qs])).alias("vals"))
    return arr.select(F.posexplode("vals").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in percents]), F.col("i") + 1).alias("percentile"),
        F.col("value").cast("double"),
    )


def tail_repeats(df: DataFrame, col: str, q: float) -> DataFrame:
    """Rows at or above the exact ``q`` quantile and how many repeat an earlier value."""
    c = F.col(col)
    vals = df.filter(c.isNotNull()).select(c.alias("v"))
    cut = vals.select(F.percentile("v", F.lit(q))).scalar()
    tail = vals.filter(F.col("v") >= cut)
    return tail.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_tail"),
        F.count_distinct("v").cast("bigint").alias("n_distinct"),
    ).select(cut.alias("price_cut"), "n_tail", (F.col("n_tail") - F.col("n_distinct")).alias("n_repeats"))


def sample_n(df: DataFrame, n: int, key: str, seed: int = 42, top_k_limit: int = 100_000,
             accuracy: int = 1_000_000) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, the same for any partitioning.

    Rows are ordered by a seeded hash of the key (ties by the key) and the
    first n are kept. Up to ``top_k_limit`` rows this is a top-k in which each
    task forwards only its own first n rows. For larger n the n-th hash is
    bracketed with approximate quantiles (rank error at most rows/accuracy):
    every row below the bracket is taken and only the narrow band inside it
    is ordered, so no task ever holds n rows.
    """
    keyed = df.withColumn("__h", F.xxhash64(F.lit(seed), F.col(key)))
    if n <= top_k_limit:
        return keyed.orderBy("__h", key).limit(n).drop("__h")
    total = keyed.count()
    if n >= total:
        return df
    margin = 2.0 / accuracy
    q = n / total
    lo, hi = keyed.select(F.percentile_approx(
        "__h", [max(q - margin, 0.0), min(q + margin, 1.0)], accuracy)).first()[0]
    below = keyed.filter(F.col("__h") < lo)
    taken = below.count()
    band = keyed.filter((F.col("__h") >= lo) & (F.col("__h") <= hi))
    rest = band.orderBy("__h", key).limit(n - taken)
    return below.unionByName(rest).drop("__h")


def group_medians(df: DataFrame, by: str, col: str, name: str) -> DataFrame:
    """The exact median of ``col`` per value of ``by`` (null is a value), as ``name``; null without values.

    An approximate median, whose error is bounded, tells where the middle ranks
    lie. Only the values near them are put in order, so that no task holds a
    whole group even where nearly every value is distinct.
    """
    rows = df.select(F.col(by).alias("_by"), F.col(col).alias("_v")).where("_v is not null")
    near = rows.groupBy(F.col("_by").alias("_group")).agg(
        F.count(F.lit(1)).alias("_size"), F.percentile_approx("_v", [0.499, 0.501], 10_000).alias("_range"))
    # Smaller values are counted under null, which comes first
    value = F.when(F.col("_v") >= F.col("_range")[0], F.col("_v"))
    counts = (rows.join(near, F.col("_by").eqNullSafe(F.col("_group"))).where(F.col("_v") <= F.col("_range")[1])
              .groupBy("_group", "_size", value.alias("_value")).agg(F.count(F.lit(1)).alias("_n")))
    upto = F.sum("_n").over(Window.partitionBy("_group").orderBy(F.asc_nulls_first("_value")))
    middle = (counts.withColumn("_upto", upto)
              .where((F.col("_upto") >= F.floor((F.col("_size") + 1) / 2)) & (F.col("_upto") - F.col("_n") < F.floor(F.col("_size") / 2) + 1)))
    return middle.groupBy(F.col("_group").alias(by)).agg(((F.min("_value") + F.max("_value")) / 2).alias(name))
