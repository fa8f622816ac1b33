"""Least squares on several predictors from one small matrix of cross-products.

Spark sums the products of every two columns; these sums merge across partitions and
their number depends on the columns only. Their factorisation is a few numbers' work.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.distributions import t_two_sided_p

#: Share of a predictor's variation that must be left after the terms before it.
NEW_VARIATION = 1e-10
COEFFICIENTS = "term string, estimate double, std_error double, t_stat double, p_value double, n bigint, r_squared double"


def centred_products(df: DataFrame, columns: Sequence[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """Rows without a null, the columns' means, and the sums of products of their deviations from them.

    Deviations are taken from means found first, so large values with little spread lose no digits.
    """
    complete = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).dropna()
    first = complete.agg(F.count(F.lit(1)), *[F.avg(c) for c in columns], *[F.min(c) == F.max(c) for c in columns]).first()
    n, k = first[0], len(columns)
    if n == 0:
        return 0, np.zeros(k), np.zeros((k, k))
    means, constant = np.array(first[1:k + 1], dtype=float), np.array(first[k + 1:], dtype=bool)
    away = [F.lit(0.0) if constant[i] else F.col(c) - F.lit(float(means[i])) for i, c in enumerate(columns)]
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    sums = complete.agg(*[F.sum(away[i] * away[j]) for i, j in pairs]).first()
    products = np.zeros((k, k))
    for (i, j), value in zip(pairs, sums):
        products[i, j] = products[j, i] = value
    return n, means, products


def independent_terms(products: np.ndarray) -> list[int]:
    """Columns that no linear combination of earlier ones gives, in order (constant columns are left out)."""
    scale = np.sqrt(np.diag(products))
    kept: list[int] = []
    for j in np.flatnonzero(scale > 0):
        alike = products[np.ix_(kept, [j])][:, 0] / (scale[kept] * scale[j])
        among = products[np.ix_(kept, kept)] / np.outer(scale[kept], scale[kept])
        if 1 - alike @ np.linalg.solve(among, alike) > NEW_VARIATION:
            kept.append(int(j))
    return kept


def ols_several(df: DataFrame, y: str, predictors: Sequence[str]) -> DataFrame:
    """Coefficients of ``y`` on an intercept and the predictors, one row a term ('const' first).

    Rows with a null in any column are left out. A constant predictor, or one that earlier
    terms give exactly, isn't fitted: its values are null, as is everything undefined
    (errors without spare rows, t values without error, r_squared of a constant ``y``).
    """
    n, means, products = centred_products(df, [*predictors, y])
    inner, with_y, total = products[:-1, :-1], products[:-1, -1], products[-1, -1]
    kept = independent_terms(inner)
    scale = np.sqrt(np.diag(inner))[kept]
    inverse = np.linalg.inv(inner[np.ix_(kept, kept)] / np.outer(scale, scale)) / np.outer(scale, scale)
    slopes = inverse @ with_y[kept]
    left = total - slopes @ with_y[kept]
    left = left if left > 1e-14 * total else 0.0  # rounding only
    spare = n - len(kept) - 1
    variance = left / spare if spare > 0 else None
    centre = means[:-1][kept]
    r_squared = float(1 - left / total) if total > 0 else None

    def row(term: str, estimate: float, spread: float) -> tuple:
        error = float(np.sqrt(variance * spread)) if variance is not None else None
        t = float(estimate / error) if error else None
        return term, float(estimate), error, t, t_two_sided_p(t, spare) if t is not None else None, n, r_squared

    unfitted = lambda term: (term, None, None, None, None, n, r_squared)
    rows = [row("const", means[-1] - slopes @ centre, 1 / n + centre @ inverse @ centre) if n else unfitted("const")]
    for i, term in enumerate(predictors):
        at = kept.index(i) if i in kept else None
        rows.append(unfitted(term) if at is None else row(term, slopes[at], inverse[at, at]))
    return df.sparkSession.createDataFrame(rows, COEFFICIENTS)
