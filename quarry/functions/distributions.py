"""Student t probabilities and quantiles as Spark column functions.

Spark SQL has no t distribution, so these run as Arrow-batched pandas UDFs. They are
applied to aggregated rows (one per test or fitted term), never to raw data.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

try:
    from pyspark import cloudpickle

    # Ship these helpers with the UDFs by value, so Python workers need not import
    # this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz method)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 400):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def incomplete_beta(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _betacf(a, b, x) / a
    return 1.0 - math.exp(log_front) * _betacf(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or not math.isfinite(df) or df <= 0 or math.isnan(t):
        return float("nan")
    if math.isinf(t):
        return 0.0
    return incomplete_beta(df / 2.0, 0.5, df / (df + t * t))


def t_cdf(t: float, df: float) -> float:
    p = 0.5 * t_two_sided_p(t, df)
    return 1.0 - p if t >= 0 else p


def t_quantile(q: float, df: float) -> float:
    """Inverse CDF of Student's t by bisection on the CDF (q in (0, 1))."""
    if df is None or df <= 0 or not (0.0 < q < 1.0):
        return float("nan")
    if q == 0.5:
        return 0.0
    lo, hi = -1.0, 1.0
    while t_cdf(lo, df) > q:
        lo *= 2.0
    while t_cdf(hi, df) < q:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_cdf(mid, df) < q:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-13 * max(1.0, abs(mid)):
            break
    return 0.5 * (lo + hi)


def _vectorise(fn, *series: pd.Series) -> pd.Series:
    out = [fn(*vals) if not any(v is None or (isinstance(v, float) and math.isnan(v)) for v in vals)
           else np.nan for vals in zip(*series)]
    return pd.Series(out, dtype="float64")


@F.pandas_udf(DoubleType())
def _t_p_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return _vectorise(t_two_sided_p, t, df)


@F.pandas_udf(DoubleType())
def _t_q_udf(q: pd.Series, df: pd.Series) -> pd.Series:
    return _vectorise(t_quantile, q, df)


def t_p_value(t: Column, df: Column) -> Column:
    """Two-sided Student t p-value column; null when t or df is null."""
    p = _t_p_udf(t.cast("double"), df.cast("double"))
    return F.when(t.isNotNull() & df.isNotNull() & (df > 0), F.nanvl(p, F.lit(None)))


def t_critical(q: float, df: Column) -> Column:
    """Student t quantile column for probability ``q``."""
    v = _t_q_udf(F.lit(float(q)), df.cast("double"))
    return F.when(df.isNotNull() & (df > 0), F.nanvl(v, F.lit(None)))
