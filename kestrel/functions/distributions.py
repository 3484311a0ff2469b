"""Distribution functions for test statistics.

Spark computes the sufficient statistics of every test; these functions turn
the (few) aggregated rows into tail probabilities and quantiles.  They are
plain Python scalars wrapped as Arrow-batched pandas UDFs so results stay in
the DataFrame.  Only the standard library is used: the normal distribution
comes from ``statistics.NormalDist``; Student t and chi-square tails come
from the regularised incomplete beta and gamma functions, by the continued
fractions and series of the NIST Digital Library of Mathematical Functions
(8.17.22, 8.9.2 and 8.11.4).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from statistics import NormalDist

import pandas as pd
from pyspark.sql.functions import pandas_udf

_N = NormalDist()
DEEPEST = 1 << 22


def continued_fraction(coefficient: Callable[[int], float]) -> float:
    """``1 / (1 + c(1) / (1 + c(2) / (1 + ...)))``, worked out from the inside.

    The depth doubles until the value stands still; a fraction that never does
    raises an error instead of giving a wrong tail."""
    before, depth = math.inf, 32
    while depth <= DEEPEST:
        value = 1.0
        for k in range(depth, 0, -1):
            value = 1.0 + coefficient(k) / value
        if math.isclose(value, before, rel_tol=1e-15):
            return 1.0 / value
        before, depth = value, 2 * depth
    raise ArithmeticError("the continued fraction does not converge")


def betainc_regularized(a: float, b: float, x: float) -> float:
    """I_x(a, b)."""
    if not 0.0 < x < 1.0:
        return float(x >= 1.0)
    upper = x * (a + b + 2.0) > a + 1.0
    if upper:  # the fraction converges fast only below the mean
        a, b, x = b, a, 1.0 - x

    def coefficient(k: int) -> float:
        m = k // 2
        top = -(a + m) * (a + b + m) if k % 2 else m * (b - m)
        return top * x / ((a + k - 1) * (a + k))

    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    lower = math.exp(a * math.log(x) + b * math.log1p(-x) - log_beta) / a * continued_fraction(coefficient)
    return 1.0 - lower if upper else lower


def gammainc_upper_regularized(a: float, x: float) -> float:
    """Q(a, x) = 1 - P(a, x)."""
    if x <= 0.0:
        return 1.0
    scale = math.exp(a * math.log(x) - x - math.lgamma(a))
    if x > a + 1.0:
        return scale / x * continued_fraction(lambda k: ((k + 1) // 2 - a if k % 2 else k // 2) / x)
    total = term = 1.0 / a
    n = 0
    while term > 1e-17 * total:
        n += 1
        term *= x / (a + n)
        total += term
    return 1.0 - scale * total


def t_sf_two_sided(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student t with ``df`` degrees of freedom."""
    if t is None or df is None or math.isnan(t) or math.isnan(df) or df <= 0:
        return float("nan")
    x = df / (df + t * t)
    return betainc_regularized(df / 2.0, 0.5, x)


def t_quantile(p: float, df: float) -> float:
    """Inverse CDF of Student t by bisection on the two-sided tail."""
    if p == 0.5:
        return 0.0
    target = 2.0 * min(p, 1.0 - p)
    lo, hi = 0.0, 1.0
    while t_sf_two_sided(hi, df) > target:
        hi *= 2.0
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if t_sf_two_sided(mid, df) > target:
            lo = mid
        else:
            hi = mid
    q = (lo + hi) / 2.0
    return q if p > 0.5 else -q


def chi2_sf(x: float, df: float) -> float:
    if x is None or df is None or math.isnan(x) or df <= 0:
        return float("nan")
    return gammainc_upper_regularized(df / 2.0, x / 2.0)


def normal_cdf(z: float) -> float:
    return _N.cdf(z)


def normal_quantile(p: float) -> float:
    return _N.inv_cdf(p)


def _nullable(fn, *xs):
    if any(x is None or (isinstance(x, float) and math.isnan(x)) for x in xs):
        return None
    return fn(*xs)


def _series_map(fn):
    def run(*cols: pd.Series) -> pd.Series:
        return pd.Series([_nullable(fn, *xs) for xs in zip(*cols)], dtype="float64")

    return run


_UDFS: dict = {}


def _udf(name: str, fn):
    """Arrow-batched UDF over ``fn``, created on first use so that importing
    this module needs no running Spark session."""
    if name not in _UDFS:
        _UDFS[name] = pandas_udf(_series_map(fn), "double")
    return _UDFS[name]


def normal_cdf_udf(z):
    return _udf("normal_cdf", normal_cdf)(z)


def normal_quantile_udf(p):
    return _udf("normal_quantile", normal_quantile)(p)


def t_two_sided_p_udf(t, df):
    return _udf("t_two_sided_p", t_sf_two_sided)(t, df)


def t_quantile_udf(p, df):
    return _udf("t_quantile", t_quantile)(p, df)


def chi2_sf_udf(x, df):
    return _udf("chi2_sf", chi2_sf)(x, df)
