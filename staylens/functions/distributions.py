"""Tail probabilities and quantiles of the normal, Student t, F and chi-squared
distributions.

They are applied to aggregated statistics (a handful of numbers per test or
per group), never to data rows, so plain Python floats are enough. The
incomplete beta function uses its continued fraction.
"""

from __future__ import annotations

import math


def norm_sf(z: float) -> float:
    """Upper tail P(Z > z) of the standard normal."""
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def _beta_fraction(a: float, b: float, x: float) -> float:
    """The continued fraction 1 + d1/(1 + d2/(1 + ...)) of DLMF 8.17.22.

    It is evaluated from its tail, at twice the depth each time, until the
    value no longer changes.
    """
    def term(k: int) -> float:
        m = k // 2
        if k % 2:
            return -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        return m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))

    depth, before = 16, math.inf
    while True:
        value = 1.0
        for k in range(depth, 0, -1):
            value = 1.0 + term(k) / value
        if abs(value - before) <= 1e-15 * abs(value) or depth > 1_000_000:
            return value
        depth, before = 2 * depth, value


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) / (a * _beta_fraction(a, b, x))
    return 1.0 - math.exp(log_front) / (b * _beta_fraction(b, a, 1.0 - x))


def t_sf_two_sided(t: float, df: float) -> float:
    """P(|T| > |t|) for Student's t with df degrees of freedom."""
    if t is None or df is None or df <= 0 or math.isnan(t):
        return float("nan")
    if math.isinf(t):
        return 0.0
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def t_ppf(p: float, df: float) -> float:
    """Quantile of Student's t, found by bisection on the two-sided tail."""
    if df <= 0 or not 0.0 < p < 1.0:
        return float("nan")
    if p == 0.5:
        return 0.0
    upper = p > 0.5
    tail = 2.0 * (1.0 - p if upper else p)
    lo, hi = 0.0, 1.0
    while t_sf_two_sided(hi, df) > tail:
        hi *= 2.0
        if hi > 1e12:
            break
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_sf_two_sided(mid, df) > tail:
            lo = mid
        else:
            hi = mid
        if hi - lo <= 1e-15 * max(1.0, hi):
            break
    q = 0.5 * (lo + hi)
    return q if upper else -q


def f_sf(f: float, d1: float, d2: float) -> float:
    """Upper tail of the F distribution with (d1, d2) degrees of freedom."""
    if f is None or math.isnan(f) or d1 <= 0 or d2 <= 0:
        return float("nan")
    if f <= 0:
        return 1.0
    if math.isinf(f):
        return 0.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def chi2_sf_2df(x: float) -> float:
    """Upper tail of chi-squared with two degrees of freedom."""
    return math.exp(-x / 2.0)
