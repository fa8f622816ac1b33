import math

import numpy as np

from quarry.functions.distributions import t_quantile, t_two_sided_p
from quarry.operators import clean, stats


def test_t_distribution_against_published_table_values():
    assert math.isclose(t_quantile(0.975, 10), 2.228138852, rel_tol=1e-8)
    assert math.isclose(t_quantile(0.975, 1), 12.70620474, rel_tol=1e-8)
    assert math.isclose(t_two_sided_p(2.228138852, 10), 0.05, rel_tol=1e-7)
    assert math.isclose(t_two_sided_p(0.0, 5), 1.0)


def test_ols_matches_numpy_least_squares(spark):
    rng = np.random.default_rng(1)
    x = rng.uniform(0, 50, 200)
    y = 3.0 + 2.5 * x + rng.normal(0, 4, 200)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)] + [(None, 1.0)], "x double, y double")
    fit = {r["term"]: r for r in stats.ols_from_sums(stats.ols_sufficient(df, "y", "x"), "x").collect()}
    X = np.column_stack([np.ones_like(x), x])
    beta, res, *_ = np.linalg.lstsq(X, y, rcond=None)
    assert np.allclose([fit["const"]["estimate"], fit["x"]["estimate"]], beta)
    s2 = res[0] / (len(x) - 2)
    se = np.sqrt(np.diag(s2 * np.linalg.inv(X.T @ X)))
    assert np.allclose([fit["const"]["std_error"], fit["x"]["std_error"]], se)
    assert fit["x"]["n"] == 200
    r2 = 1 - res[0] / ((y - y.mean()) ** 2).sum()
    assert math.isclose(fit["x"]["r_squared"], r2, rel_tol=1e-9)
    t = fit["x"]["t_stat"]
    assert math.isclose(fit["x"]["ci_upper"] - fit["x"]["estimate"], t_quantile(0.975, 198) * se[1], rel_tol=1e-7)
    assert t > 0


def test_pearson_screen_nulls_constant_and_significance(spark):
    rows = [(float(i), float(2 * i + (i % 3)), 1.0, None if i == 0 else float(i % 2)) for i in range(30)]
    df = spark.createDataFrame(rows, "y double, a double, const double, b double")
    out = {r["variable"]: r for r in stats.pearson_test(df, "y", ["a", "const", "b"]).collect()}
    assert out["const"]["r"] is None and out["const"]["p_value"] is None
    assert out["b"]["n"] == 29
    assert out["a"]["significant"] is True
    ys = np.array([r[0] for r in rows]); a = np.array([r[1] for r in rows])
    assert math.isclose(out["a"]["r"], np.corrcoef(ys, a)[0, 1], rel_tol=1e-12)


def test_spearman_uses_average_ranks_for_ties(spark):
    x = [1.0, 2.0, 2.0, 3.0, 4.0, 4.0, 4.0, 8.0]
    y = [2.0, 1.0, 3.0, 3.0, 5.0, 4.0, 9.0, 7.0]
    df = spark.createDataFrame(list(zip(x, y)), "x double, y double")
    got = stats.spearman_test(df, "x", "y").first()

    def ranks(v):
        v = np.array(v)
        return np.array([np.mean(np.where(np.sort(v) == e)[0] + 1) for e in v])

    expect = np.corrcoef(ranks(x), ranks(y))[0, 1]
    assert math.isclose(got["coefficient"], expect, rel_tol=1e-12)
    assert got["n"] == 8


def test_iqr_flags_keep_values_on_the_fence(spark):
    # Sorted values 1..9, 16, 20: q1 = 3.5 and q3 = 8.5, so the fences are -4 and 16.
    vals = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0, 16.0, 20.0]
    df = spark.createDataFrame([(v,) for v in vals + [None]], "v double")
    fences = clean.iqr_fences(df, ["v"]).first()
    assert (fences["v_lo"], fences["v_hi"]) == (-4.0, 16.0)
    flagged = {r["v"]: r["out"] for r in clean.flag_iqr_outliers(df, ["v"], ["out"]).collect()}
    assert flagged[16.0] is False and flagged[20.0] is True and flagged[None] is False


def test_rmse_gap_rounds_half_away_from_zero(spark):
    rows = [("train", 1.0, 0.0), ("train", -1.0, 0.0), ("test", 2.0, 0.0), ("test", -2.0, 0.0)]
    df = spark.createDataFrame(rows, "split string, actual double, predicted double")
    r = stats.rmse_by_split(df, "actual", "predicted", "split").first()
    assert (r["train_rmse"], r["test_rmse"], r["gap"], r["gap_pct"]) == (1.0, 2.0, 1.0, 50.0)
