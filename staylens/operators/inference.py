"""Statistical inference on DataFrames.

Row-level work (ranks, moments, residuals) runs in Spark; only aggregated
numbers - counts, sums, a covariance matrix of a few columns - reach the
driver, where the closed-form statistics and tail probabilities are taken.

Global order without a single task: ranks and lagged differences need an
ordering over all rows. Instead of one unpartitioned window, the ordering key
is cut into ranges at approximate quantiles, each range is handled by a
windowed pass partitioned by range, and the small per-range totals are
combined afterwards.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions import distributions as D

RANGE_BUCKETS = 64


def _range_bucket(df: DataFrame, col: str, buckets: int) -> Column:
    """Range number of ``col`` (0 .. buckets - 1) from approximate quantile cut points."""
    probs = [i / buckets for i in range(1, buckets)]
    found = df.select(F.percentile_approx(F.col(col).cast("double"), probs, 10000)).first()[0] or []
    cuts = F.array(*[F.lit(float(c)) for c in sorted(set(found))]) if found else F.array().cast("array<double>")
    return F.size(F.filter(cuts, lambda c: c <= F.col(col).cast("double")))


def values_below(counts: DataFrame, value: str, weight: str, buckets: int = RANGE_BUCKETS) -> DataFrame:
    """Add ``below``: the total weight of strictly smaller values.

    ``counts`` holds each distinct value once with its weight.
    """
    b = counts.withColumn("__b", _range_bucket(counts, value, buckets))
    within = F.sum(weight).over(Window.partitionBy("__b").orderBy(value)
                                .rowsBetween(Window.unboundedPreceding, -1))
    b = b.withColumn("__within", F.coalesce(within, F.lit(0)))
    totals = b.groupBy("__b").agg(F.sum(weight).alias("__tot"))
    offsets = totals.withColumn(
        "__off", F.coalesce(F.sum("__tot").over(Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)),
                            F.lit(0))).select("__b", "__off")
    return (b.join(F.broadcast(offsets), "__b")
            .withColumn("below", (F.col("__off") + F.col("__within")).cast("double"))
            .drop("__b", "__within", "__off"))


def ordered_square_diff_sum(df: DataFrame, order: str, value: str, buckets: int = RANGE_BUCKETS) -> Column:
    """Sum over consecutive rows (ordered by ``order``) of (value_i - value_(i-1))^2, as a scalar."""
    b = df.select(order, value).withColumn("__b", _range_bucket(df, order, buckets))
    prev = F.lag(value).over(Window.partitionBy("__b").orderBy(order))
    b = b.withColumn("__prev", prev)
    inner = b.agg(F.sum(F.pow(F.col(value) - F.col("__prev"), 2)).alias("s"))
    edges = b.groupBy("__b").agg(F.min_by(value, order).alias("first"), F.max_by(value, order).alias("last"))
    edges = edges.withColumn("__prev_last", F.lag("last").over(Window.orderBy("__b")))
    boundary = edges.agg(F.sum(F.pow(F.col("first") - F.col("__prev_last"), 2)).alias("s"))
    return F.coalesce(inner.scalar(), F.lit(0.0)) + F.coalesce(boundary.scalar(), F.lit(0.0))


@dataclass
class TestResult:
    statistic: float | None
    p_value: float | None
    effect_size: float | None


def _none_if_nan(x):
    return None if x is None or (isinstance(x, float) and (math.isnan(x) or math.isinf(x))) else float(x)


def mann_whitney_cohens_d(df: DataFrame, value: str, first: Column, alternative: str = "two-sided",
                          weight: str | None = None) -> TestResult:
    """Mann-Whitney U of the first group (normal approximation with tie and
    continuity correction) and Cohen's d of first against second.

    ``first`` is true for group 1, false for group 2 and null to leave a row
    out. ``weight`` optionally says how many times a row counts, so callers
    can pre-aggregate repeated values before a join. The rows are read once;
    ranks, means and deviations come from the counts per distinct value.
    """
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    rows = df.select(F.col(value).cast("double").alias("v"), first.alias("g"), w.alias("w")).filter(
        F.col("g").isNotNull() & F.col("v").isNotNull())
    counts = rows.groupBy("v").agg(
        F.coalesce(F.sum(F.when(F.col("g"), F.col("w"))), F.lit(0.0)).alias("c1"),
        F.coalesce(F.sum(F.when(~F.col("g"), F.col("w"))), F.lit(0.0)).alias("c2"),
    ).withColumn("t", F.col("c1") + F.col("c2")).cache()
    v = F.col("v")
    try:
        r = values_below(counts, "v", "t").agg(
            F.sum("c1").alias("n1"), F.sum("c2").alias("n2"),
            F.sum(F.col("c1") * (F.col("below") + (F.col("t") + 1.0) / 2.0)).alias("r1"),
            F.sum(F.pow(F.col("t"), 3) - F.col("t")).alias("ties"),
            F.sum(F.col("c1") * v).alias("v1"), F.sum(F.col("c2") * v).alias("v2"),
        ).first()
        n1, n2 = (r["n1"] or 0.0), (r["n2"] or 0.0)
        if n1 == 0 or n2 == 0:
            return TestResult(None, None, None)
        m1, m2 = r["v1"] / n1, r["v2"] / n2
        squares = counts.agg(F.sum(F.col("c1") * F.pow(v - m1, 2)) + F.sum(F.col("c2") * F.pow(v - m2, 2))).first()[0]
    finally:
        counts.unpersist()
    n = n1 + n2
    u1 = r["r1"] - n1 * (n1 + 1.0) / 2.0
    mu = n1 * n2 / 2.0
    var = n1 * n2 / 12.0 * ((n + 1.0) - (r["ties"] / (n * (n - 1.0)) if n > 1 else 0.0))
    sigma = math.sqrt(var) if var > 0 else float("nan")
    if alternative == "greater":
        p = D.norm_sf((u1 - mu - 0.5) / sigma) if sigma == sigma else None
    elif alternative == "less":
        p = D.norm_sf((n1 * n2 - u1 - mu - 0.5) / sigma) if sigma == sigma else None
    else:
        big = max(u1, n1 * n2 - u1)
        p = min(1.0, 2.0 * D.norm_sf((big - mu - 0.5) / sigma)) if sigma == sigma else None
    d = None
    if n1 > 1 and n2 > 1 and squares > 0:
        d = (m1 - m2) / math.sqrt(squares / (n - 2))
    return TestResult(float(u1), _none_if_nan(p), _none_if_nan(d))


def one_way_anova(df: DataFrame, value: str, group: str) -> TestResult:
    """F test across groups with eta-squared as the effect size."""
    v = F.col(value).cast("double")
    per = df.filter(v.isNotNull()).groupBy(group).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.avg(v).alias("m"), F.var_pop(v).alias("vp"))
    r = per.agg(
        F.count(F.lit(1)).alias("k"), F.sum("n").alias("n"),
        F.sum(F.col("n") * F.col("m")).alias("sm"),
        F.sum(F.col("n") * F.col("m") * F.col("m")).alias("smm"),
        F.sum(F.col("n") * F.col("vp")).alias("ssw"),
    ).first()
    k, n = int(r["k"] or 0), float(r["n"] or 0.0)
    if k < 2 or n <= k:
        return TestResult(None, None, None)
    grand = r["sm"] / n
    # between-group sum of squares from per-group moments, recentred on the grand mean
    ssb = float(per.agg(F.sum(F.col("n") * F.pow(F.col("m") - F.lit(grand), 2))).first()[0])
    ssw = float(r["ssw"])
    f = (ssb / (k - 1)) / (ssw / (n - k)) if ssw > 0 else float("inf")
    p = D.f_sf(f, k - 1, n - k)
    eta = ssb / (ssb + ssw) if ssb + ssw > 0 else None
    return TestResult(_none_if_nan(f), _none_if_nan(p), _none_if_nan(eta))


@dataclass
class Moments:
    names: list[str]
    n: int
    mean: np.ndarray
    cov: np.ndarray


def moments(df: DataFrame, cols: list[str]) -> Moments:
    """Count, means and sample covariance matrix of ``cols`` over rows with no null (listwise)."""
    rows = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).na.drop(subset=cols)
    aggs = [F.count(F.lit(1)).alias("__n")] + [F.avg(c).alias(f"__m{i}") for i, c in enumerate(cols)]
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    aggs += [F.covar_samp(cols[i], cols[j]).alias(f"__c{i}_{j}") for i, j in pairs]
    r = rows.agg(*aggs).first()
    k = len(cols)
    cov = np.full((k, k), np.nan)
    for i, j in pairs:
        val = r[f"__c{i}_{j}"]
        cov[i, j] = cov[j, i] = np.nan if val is None else val
    mean = np.array([np.nan if r[f"__m{i}"] is None else r[f"__m{i}"] for i in range(k)], dtype=float)
    return Moments(list(cols), int(r["__n"]), mean, cov)


def correlation(m: Moments) -> np.ndarray:
    sd = np.sqrt(np.diag(m.cov))
    with np.errstate(divide="ignore", invalid="ignore"):
        r = m.cov / np.outer(sd, sd)
    r[~np.isfinite(r)] = np.nan
    return r


@dataclass
class OlsFit:
    terms: list[str]
    n: int
    coef: np.ndarray
    xtx_inv: np.ndarray
    xtx: np.ndarray
    sse: float
    sst: float

    @property
    def p(self) -> int:
        return len(self.terms)

    @property
    def df_resid(self) -> int:
        return self.n - self.p

    @property
    def sigma2(self) -> float:
        return self.sse / self.df_resid

    @property
    def std_err(self) -> np.ndarray:
        return np.sqrt(np.diag(self.xtx_inv) * self.sigma2)

    @property
    def r_squared(self) -> float:
        return 1.0 - self.sse / self.sst

    def log_likelihood(self) -> float:
        n = self.n
        return -(n / 2.0) * (math.log(2 * math.pi) + math.log(self.sse / n) + 1.0)


def ols_from_moments(m: Moments, y: str, xs: list[str], const: str = "const") -> OlsFit:
    """Least squares of y on an intercept and xs from centred moments."""
    idx = {c: i for i, c in enumerate(m.names)}
    xi = [idx[c] for c in xs]
    yi = idx[y]
    cxx = m.cov[np.ix_(xi, xi)]
    cxy = m.cov[xi, yi]
    n = m.n
    s = (n - 1) * cxx
    s_inv = np.linalg.pinv(s)
    slopes = s_inv @ ((n - 1) * cxy)
    xbar = m.mean[xi]
    intercept = m.mean[yi] - slopes @ xbar
    sst = (n - 1) * m.cov[yi, yi]
    sse = max(sst - slopes @ ((n - 1) * cxy), 0.0)
    k = len(xs) + 1
    inv = np.empty((k, k))
    inv[0, 0] = 1.0 / n + xbar @ s_inv @ xbar
    inv[0, 1:] = inv[1:, 0] = -(s_inv @ xbar)
    inv[1:, 1:] = s_inv
    xtx = np.empty((k, k))
    xtx[0, 0] = n
    xtx[0, 1:] = xtx[1:, 0] = n * xbar
    xtx[1:, 1:] = s + n * np.outer(xbar, xbar)
    return OlsFit([const] + list(xs), n, np.concatenate([[intercept], slopes]), inv, xtx, float(sse), float(sst))


def refine_sse(df: DataFrame, fit: OlsFit, y: str, xs: list[str]) -> float:
    """The residual sum of squares recomputed from the rows (exact, one pass)."""
    return float(df.select(F.sum(F.pow(residual(fit, y, xs), 2))).first()[0])


def residual(fit: OlsFit, y: str, xs: list[str]) -> Column:
    pred = F.lit(float(fit.coef[0]))
    for c, b in zip(xs, fit.coef[1:]):
        pred = pred + F.lit(float(b)) * F.col(c).cast("double")
    return F.col(y).cast("double") - pred


def coefficient_table(fit: OlsFit) -> list[tuple]:
    q = D.t_ppf(0.975, fit.df_resid)
    out = []
    for term, b, se in zip(fit.terms, fit.coef, fit.std_err):
        t = b / se if se > 0 else float("nan")
        p = D.t_sf_two_sided(t, fit.df_resid)
        out.append((term, float(b), float(se), _none_if_nan(t), _none_if_nan(p),
                    float(b - q * se), float(b + q * se)))
    return out


def skew_z(skew: float, n: float) -> float:
    """The sample skewness as a standard normal score (D'Agostino, Biometrika 57, 1970).

    Under normality the skewness follows a Johnson S_U curve, fitted by its
    variance and kurtosis.
    """
    variance = 6 * (n - 2) / ((n + 1) * (n + 3))
    kurtosis = 3 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w_squared = math.sqrt(2 * kurtosis - 2) - 1
    return math.asinh(skew * math.sqrt((w_squared - 1) / (2 * variance))) / math.sqrt(math.log(w_squared) / 2)


def kurtosis_z(kurt: float, n: float) -> float:
    """The sample kurtosis (3 for a normal) as a standard normal score (Anscombe and Glynn, Biometrika 70, 1983).

    Its distribution is matched in three moments by a shifted inverse
    chi-squared one, whose cube root is close to normal.
    """
    mean = 3 * (n - 1) / (n + 1)
    deviation = math.sqrt(24 * n * (n - 2) * (n - 3) / ((n + 3) * (n + 5))) / (n + 1)
    lean = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    freedom = 6 + 8 / lean * (2 / lean + math.hypot(1, 2 / lean))
    stretch = 1 + (kurt - mean) / deviation * math.sqrt(2 / (freedom - 4))
    if stretch == 0:
        return float("nan")
    spread = 2 / (9 * freedom)
    return (1 - spread - math.cbrt((1 - 2 / freedom) / stretch)) / math.sqrt(spread)
