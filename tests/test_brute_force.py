"""Queries without a SQL statement of their result, checked against brute-force versions."""

import math
import os

import duckdb
import glob
import numpy as np
import pytest

from quarry.functions.distributions import t_quantile, t_two_sided_p
from quarry.operators import ml
from quarry.plans import credit, indicators, order_totals
from quarry.plans import star_queries as q
from quarry.plans import warehouse_jobs as wj


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_confusion_matrix_matches_numpy_scoring(spark, sf):
    raw = spark.read.parquet(f"{sf}/credit_applications.parquet")
    encoded, _, _ = credit.prepared(raw)
    scaled = credit.scaled_rows(encoded).checkpoint(eager=True)
    b, w = credit.fit(scaled)
    got = {(r["actual"], r["predicted"]): (r["n"], r["accuracy"])
           for r in ml.confusion_matrix(credit.score_test(scaled, b, w), "actual", "predicted", ["+", "-"]).collect()}
    test = scaled.where("split = 'test'").select(*credit.FEATURES, credit.LABEL).toPandas()
    score = b + test[credit.FEATURES].to_numpy(float) @ np.array(w)
    pred = np.where(score > 0, "+", "-")
    actual = test[credit.LABEL].to_numpy()
    for a in "+-":
        for p in "+-":
            assert got[(a, p)][0] == int(((actual == a) & (pred == p)).sum())
    assert math.isclose(got[("+", "+")][1], float((actual == pred).mean()))


def test_approval_model_beats_the_majority_baseline_on_held_out_rows(spark, sf):
    raw = spark.read.parquet(f"{sf}/credit_applications.parquet")
    row = credit.approval_model(spark, raw).first()
    assert row["n_train"] + row["n_test"] == raw.count()
    assert row["test_accuracy"] >= row["baseline_accuracy"] + 0.05


def test_stratified_folds_balance_each_class(spark):
    df = spark.createDataFrame([(i, "+" if i % 3 else "-") for i in range(203)], "id long, y string")
    folds = ml.stratified_folds(df, "y", "id", 5, 42).groupBy("y", "fold").count().collect()
    for label in "+-":
        sizes = [r["count"] for r in folds if r["y"] == label]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def _ranks(v):
    order = np.argsort(v, kind="mergesort")
    ranks = np.empty(len(v))
    sv = v[order]
    i = 0
    while i < len(v):
        j = i
        while j + 1 < len(v) and sv[j + 1] == sv[i]:
            j += 1
        ranks[order[i:j + 1]] = (i + j) / 2 + 1
        i = j + 1
    return ranks


def test_forest_protected_correlation_matches_numpy(spark, sf):
    imputed = indicators.median_imputed(indicators.long_clean(spark.read.parquet(f"{sf}/indicators.parquet")))
    got = {r["method"]: r for r in indicators.forest_protected_correlation(imputed).collect()}
    base = imputed.where("year = 1990").toPandas()
    f = base[base.seriescode == indicators.FOREST][["countrycode", "value"]]
    p = base[base.seriescode == indicators.PROTECTED][["countrycode", "value"]]
    pairs = f.merge(p, on="countrycode").dropna()
    pairs = pairs[(pairs.value_x > 0) & (pairs.value_y > 0)]
    x, y = np.log(pairs.value_x.to_numpy()), np.log(pairs.value_y.to_numpy())
    n = len(x)
    for method, (a, b) in {"pearson": (x, y), "spearman": (_ranks(x), _ranks(y))}.items():
        r = np.corrcoef(a, b)[0, 1]
        t = r * math.sqrt((n - 2) / (1 - r * r))
        assert got[method]["n"] == n
        assert math.isclose(got[method]["coefficient"], r, rel_tol=1e-9)
        assert math.isclose(got[method]["p_value"], t_two_sided_p(t, n - 2), rel_tol=1e-9)


def test_regression_band_and_diagnostics_match_numpy(spark, sf):
    split = order_totals._split(spark, sf)
    train = split.where("split = 'train' AND total_freight IS NOT NULL").toPandas().sort_values("order_id")
    x, y = train.total_freight.to_numpy(), train.total_price.to_numpy()
    n = len(x)
    X = np.column_stack([np.ones(n), x])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    s = math.sqrt((resid ** 2).sum() / (n - 2))
    sxx = ((x - x.mean()) ** 2).sum()
    band = {r["grid_index"]: r for r in order_totals.regression_band_job(spark, sf).collect()}
    tq = t_quantile(0.975, n - 2)
    for i in (0, 17, 49):
        xi = x.min() + i * (x.max() - x.min()) / 49
        fit = beta[0] + beta[1] * xi
        half = tq * s * math.sqrt(1 / n + (xi - x.mean()) ** 2 / sxx)
        assert math.isclose(band[i]["fitted"], fit, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(band[i]["upper"] - band[i]["fitted"], half, rel_tol=1e-7)
    d = order_totals.ols_diagnostics_job(spark, sf).first()
    dw = (np.diff(resid) ** 2).sum() / (resid ** 2).sum()
    m2, m3, m4 = [((resid - resid.mean()) ** k).mean() for k in (2, 3, 4)]
    skew, kurt = m3 / m2 ** 1.5, m4 / m2 ** 2
    jb = n / 6 * (skew ** 2 + (kurt - 3) ** 2 / 4)
    llf = -n / 2 * (math.log(2 * math.pi) + math.log((resid ** 2).sum() / n) + 1)
    assert math.isclose(d["durbin_watson"], dw, rel_tol=1e-9)
    assert math.isclose(d["jarque_bera"], jb, rel_tol=1e-6)
    assert math.isclose(d["log_likelihood"], llf, rel_tol=1e-9)
    assert math.isclose(d["condition_number"], np.linalg.cond(X), rel_tol=1e-6)


def test_price_quartiles_stay_within_the_rank_error_bound(spark, sf):
    got = {r["product_category_name"]: r for r in wj.price_quartiles_approx_job(spark, sf).collect()}
    con = duckdb.connect()
    for name in ("order_lines", "products"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf}/{name}.parquet')")
    rows = con.execute("""
        WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY
              product_id NULLS LAST, seller_id NULLS LAST, shipping_limit_date NULLS LAST, price NULLS LAST,
              freight_value NULLS LAST) AS rn FROM order_lines) WHERE rn = 1 AND price IS NOT NULL),
        p AS (SELECT DISTINCT product_id, product_category_name FROM products)
        SELECT p.product_category_name, l.price FROM l JOIN p USING (product_id)""").fetchall()
    prices = {}
    for cat, price in rows:
        prices.setdefault(cat, []).append(float(price))
    assert set(prices) == set(got)
    for cat, values in prices.items():
        values = np.array(values)
        n = len(values)
        assert got[cat]["n"] == n
        for col, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            v = float(got[cat][col])
            assert v in set(values)
            assert abs((values <= v).sum() - p * n) <= 0.01 * n + 1


def _duck(sf):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(sf, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


def test_fact_loads_match_sql_apart_from_key_values(spark, sf):
    con = _duck(sf)
    facts = wj.load_fact_order_items_job(spark, sf)
    expect = con.execute(q.STAR_SQL + """
        SELECT f.order_id, f.order_item_id, f.price, f.freight_value, f.date_key FROM fact f""").fetchall()
    got = facts.select("order_id", "order_item_id", "price", "freight_value", "date_key").collect()
    assert sorted(map(tuple, got)) == sorted(expect)
    assert facts.select("order_item_key").distinct().count() == len(got)
    reviews = wj.load_fact_reviews_job(spark, sf)
    expect_r = con.execute(q.STAR_SQL + """
        SELECT review_id, order_id, review_score, review_comment_message, review_creation_date FROM fact_reviews
    """).fetchall()
    got_r = reviews.select("review_id", "order_id", "review_score", "review_comment_message",
                           "review_creation_date").collect()
    assert sorted(map(tuple, got_r), key=repr) == sorted(expect_r, key=repr)
