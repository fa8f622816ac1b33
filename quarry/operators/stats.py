"""Correlation tests and simple linear regression from sufficient statistics.

Spark reduces the data to a few sums in one pass; coefficients, test statistics and
intervals are column expressions over that one row. p-values and t quantiles come from
``quarry.functions.distributions``.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.distributions import t_critical, t_p_value
from quarry.operators.keys import assign_sequence, value_positions


def _pair_r(a: str, b: str) -> tuple[Column, Column]:
    sxx, syy, sxy = F.regr_sxx(b, a), F.regr_syy(b, a), F.regr_sxy(b, a)
    n = F.regr_count(b, a)
    r = F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
    return r, n


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pairwise-complete Pearson r for every ordered pair, in one aggregate (long form)."""
    aggs, names = [], []
    for i, (a, b) in enumerate(itertools.product(cols, cols)):
        r, n = _pair_r(a, b)
        if a == b:
            r = F.when(r.isNotNull(), F.lit(1.0))
        aggs += [r.alias(f"r{i}"), n.alias(f"n{i}")]
        names.append((a, b))
    row = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).agg(*aggs)
    stack = ", ".join(f"'{a}', '{b}', r{i}, n{i}" for i, (a, b) in enumerate(names))
    out = row.selectExpr(f"stack({len(names)}, {stack}) as (col_a, col_b, r, n_pairs)")
    return out.select("col_a", "col_b", F.col("r").cast("double"), F.col("n_pairs").cast("long"))


def _t_from_r(r: Column, n: Column) -> Column:
    return F.when(F.abs(r) >= 1, F.lit(None)).otherwise(r * F.sqrt((n - 2) / (1 - r * r)))


def pearson_test(df: DataFrame, target: str, cols: Sequence[str], alpha: float = 0.05) -> DataFrame:
    """r, t and two-sided p of each column against the target (pairwise complete)."""
    aggs = []
    for i, c in enumerate(cols):
        r, n = _pair_r(c, target)
        aggs += [r.alias(f"r{i}"), n.alias(f"n{i}")]
    row = df.agg(*aggs)
    stack = ", ".join(f"'{c}', n{i}, r{i}" for i, c in enumerate(cols))
    out = row.selectExpr(f"stack({len(cols)}, {stack}) as (variable, n, r)")
    out = out.withColumn("r", F.when(F.col("n") >= 3, F.col("r")))
    t = _t_from_r(F.col("r"), F.col("n"))
    p = F.when(F.col("r").isNull(), F.lit(None)).when(F.abs(F.col("r")) >= 1, F.lit(0.0)).otherwise(
        t_p_value(t, F.col("n") - 2))
    out = out.select("variable", F.col("n").cast("long"), "r", t.alias("t"), p.alias("p_value"))
    return out.withColumn("significant", F.when(F.col("p_value").isNotNull(), F.col("p_value") < alpha))


def correlation_test(df: DataFrame, x: str, y: str, method: str) -> DataFrame:
    """One row (method, n, coefficient, p_value); null coefficient if n < 3 or constant."""
    r, n = _pair_r(x, y)
    row = df.agg(n.alias("n"), r.alias("coefficient")).select(
        F.lit(method).alias("method"), F.col("n").cast("long"),
        F.when(F.col("n") >= 3, F.col("coefficient")).alias("coefficient"))
    t = _t_from_r(F.col("coefficient"), F.col("n"))
    p = F.when(F.col("coefficient").isNull(), F.lit(None)).when(
        F.abs(F.col("coefficient")) >= 1, F.lit(0.0)).otherwise(t_p_value(t, F.col("n") - 2))
    return row.withColumn("p_value", p)


def mid_ranks(df: DataFrame, col: str, out: str) -> DataFrame:
    """Rank of each value (1-based) with ties sharing the mean of their positions.

    Distinct values are counted and placed by cumulative counts, so a heavily tied value
    is one row, never one task's worth of rows; the mid rank joins back on the value.
    """
    placed = value_positions(df.select(col).where(F.col(col).isNotNull()), [], col)
    per_value = placed.select(col, ((F.col("first_pos") + F.col("last_pos")) / 2.0).alias(out))
    return df.join(per_value, col, "left")


def spearman_test(pairs: DataFrame, x: str, y: str) -> DataFrame:
    """Spearman rank correlation (average ranks for ties) with a t-based p-value."""
    complete = pairs.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    ranked = mid_ranks(mid_ranks(complete, x, "_rx"), y, "_ry")
    return correlation_test(ranked, "_rx", "_ry", "spearman")


# ---------------------------------------------------------------- OLS, one predictor

def ols_sufficient(df: DataFrame, y: str, x: str) -> DataFrame:
    """One row of sums over rows where x and y are both non-null."""
    return df.agg(F.regr_count(y, x).alias("n"), F.regr_avgx(y, x).alias("xbar"),
                  F.regr_avgy(y, x).alias("ybar"), F.regr_sxx(y, x).alias("sxx"),
                  F.regr_syy(y, x).alias("syy"), F.regr_sxy(y, x).alias("sxy"),
                  F.min(F.when(F.col(y).isNotNull(), F.col(x))).alias("xmin"),
                  F.max(F.when(F.col(y).isNotNull(), F.col(x))).alias("xmax"))


def ols_from_sums(sums: DataFrame, x_name: str, level: float = 0.95) -> DataFrame:
    """Coefficient table ('const' and ``x_name``) with inference statistics."""
    n, xbar, ybar = F.col("n"), F.col("xbar"), F.col("ybar")
    sxx, syy, sxy = F.col("sxx"), F.col("syy"), F.col("sxy")
    slope = sxy / sxx
    base = sums.select(
        "*", slope.alias("slope"), (ybar - slope * xbar).alias("intercept"),
        F.greatest(syy - slope * sxy, F.lit(0.0)).alias("sse"))
    s2 = F.col("sse") / (n - 2)
    se_slope = F.sqrt(s2 / sxx)
    se_int = F.sqrt(s2 * (1.0 / n + xbar * xbar / sxx))
    r2 = F.when(syy > 0, 1 - F.col("sse") / syy)
    stats = base.select(
        "*", s2.alias("s2"), se_slope.alias("se_slope"), se_int.alias("se_int"), r2.alias("r_squared"),
        (1 - (1 - r2) * (n - 1) / (n - 2)).alias("adj_r_squared"),
        (r2 / (1 - r2) * (n - 2)).alias("f_statistic"),
        t_critical(0.5 + level / 2, n - 2).alias("tq"))
    rows = stats.selectExpr(
        "stack(2, 'const', intercept, se_int, "
        f"'{x_name}', slope, se_slope) as (term, estimate, std_error)",
        "n", "r_squared", "adj_r_squared", "f_statistic", "tq")
    t = F.col("estimate") / F.col("std_error")
    out = rows.select(
        "term", "estimate", "std_error", t.alias("t_stat"),
        t_p_value(t, F.col("n") - 2).alias("p_value"),
        (F.col("estimate") - F.col("tq") * F.col("std_error")).alias("ci_lower"),
        (F.col("estimate") + F.col("tq") * F.col("std_error")).alias("ci_upper"),
        F.col("n").cast("long"), "r_squared", "adj_r_squared", "f_statistic")
    return out


def ols_predict(df: DataFrame, intercept: Column, slope: Column, x: str, out: str = "predicted") -> DataFrame:
    return df.withColumn(out, intercept + slope * F.col(x))


def rmse_by_split(scored: DataFrame, actual: str, predicted: str, split: str,
                  train: str = "train", test: str = "test") -> DataFrame:
    """Train and test RMSE, their gap and the gap as a rounded percentage of test RMSE."""
    err = F.pow(F.col(actual) - F.col(predicted), 2)
    row = scored.where(F.col(predicted).isNotNull()).agg(
        F.sqrt(F.avg(F.when(F.col(split) == train, err))).alias("train_rmse"),
        F.sqrt(F.avg(F.when(F.col(split) == test, err))).alias("test_rmse"))
    gap = F.col("test_rmse") - F.col("train_rmse")
    return row.select("train_rmse", "test_rmse", gap.alias("gap"),
                      F.round(F.abs(gap / F.col("test_rmse") * 100), 1).alias("gap_pct"))


def regression_band(sums: DataFrame, points: int = 50, level: float = 0.95) -> DataFrame:
    """Fitted line and confidence band for the mean over an even grid of x."""
    n, xbar, sxx = F.col("n"), F.col("xbar"), F.col("sxx")
    slope = F.col("sxy") / sxx
    fitted = sums.select("*", slope.alias("slope"), (F.col("ybar") - slope * xbar).alias("intercept"))
    fitted = fitted.withColumn("s", F.sqrt(F.greatest(F.col("syy") - F.col("slope") * F.col("sxy"),
                                                      F.lit(0.0)) / (n - 2)))
    fitted = fitted.withColumn("tq", t_critical(0.5 + level / 2, n - 2))
    grid = fitted.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("grid_index"))
    x = F.col("xmin") + F.col("grid_index") * (F.col("xmax") - F.col("xmin")) / (points - 1)
    grid = grid.withColumn("x", x).withColumn("fitted", F.col("intercept") + F.col("slope") * F.col("x"))
    half = F.col("tq") * F.col("s") * F.sqrt(1.0 / n + F.pow(F.col("x") - xbar, 2) / sxx)
    return grid.select(F.col("grid_index").cast("int"), "x", "fitted",
                       (F.col("fitted") - half).alias("lower"), (F.col("fitted") + half).alias("upper"))


def ols_diagnostics(residuals: DataFrame, resid: str, order_col: str, sums: DataFrame) -> DataFrame:
    """Log-likelihood, AIC, BIC, residual skew and kurtosis, Jarque-Bera, omnibus,
    Durbin-Watson (residuals in ``order_col`` order) and the design's condition number."""
    seq = assign_sequence(residuals.select(order_col, resid), [order_col], 0, "_t")
    prev = seq.select((F.col("_t") + 1).alias("_t"), F.col(resid).alias("_prev"))
    dw_num = seq.join(prev, "_t", "inner").agg(F.sum(F.pow(F.col(resid) - F.col("_prev"), 2)).alias("dw_num"))
    mom = residuals.agg(F.count(resid).alias("n_res"), F.sum(F.pow(F.col(resid), 2)).alias("ssr"),
                        F.skewness(resid).alias("skew"), (F.kurtosis(resid) + 3).alias("kurt"))
    row = mom.crossJoin(dw_num).crossJoin(sums.select("n", "xbar", "sxx"))
    n = F.col("n_res").cast("double")
    llf = -n / 2 * (F.log(F.lit(2 * 3.141592653589793)) + F.log(F.col("ssr") / n) + 1)
    jb = n / 6 * (F.pow(F.col("skew"), 2) + F.pow(F.col("kurt") - 3, 2) / 4)
    # D'Agostino skewness test and Anscombe-Glynn kurtosis test, combined as K².
    b = F.col("skew")
    yv = b * F.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    beta2 = 3 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = -1 + F.sqrt(2 * (beta2 - 1))
    delta = 1 / F.sqrt(0.5 * F.log(w2))
    alpha = F.sqrt(2 / (w2 - 1))
    z_skew = delta * F.asinh(yv / alpha)
    e = 3 * (n - 1) / (n + 1)
    varb2 = 24 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
    xk = (F.col("kurt") - e) / F.sqrt(varb2)
    sb1 = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * F.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6 + 8 / sb1 * (2 / sb1 + F.sqrt(1 + 4 / (sb1 * sb1)))
    denom = 1 + xk * F.sqrt(2 / (a - 4))
    term2 = F.signum(denom) * F.pow((1 - 2 / a) / F.abs(denom), 1.0 / 3)
    z_kurt = (1 - 2 / (9 * a) - term2) / F.sqrt(2 / (9 * a))
    k2 = z_skew * z_skew + z_kurt * z_kurt
    # Condition number of [1, x]: square root of the eigenvalue ratio of X'X.
    sum_x = F.col("n") * F.col("xbar")
    sum_x2 = F.col("sxx") + F.col("n") * F.col("xbar") * F.col("xbar")
    tr, det = F.col("n") + sum_x2, F.col("n") * sum_x2 - sum_x * sum_x
    disc = F.sqrt(F.greatest(tr * tr / 4 - det, F.lit(0.0)))
    cond = F.sqrt((tr / 2 + disc) / (tr / 2 - disc))
    return row.select(
        llf.alias("log_likelihood"), (-2 * llf + 4).alias("aic"), (-2 * llf + 2 * F.log(n)).alias("bic"),
        F.col("skew").alias("residual_skew"), F.col("kurt").alias("residual_kurtosis"),
        jb.alias("jarque_bera"), F.exp(-jb / 2).alias("jarque_bera_p"),
        k2.alias("omnibus"), F.exp(-k2 / 2).alias("omnibus_p"),
        (F.col("dw_num") / F.col("ssr")).alias("durbin_watson"), cond.alias("condition_number"))
