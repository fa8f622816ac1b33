"""Customer activity, baskets, rating drivers and the coverage map on small rows with worked-out answers."""

import datetime as dt
import math
import os

import numpy as np
import pytest

from quarry.functions.distributions import t_two_sided_p
from quarry.operators.regression import ols_several
from quarry.plans import buying_patterns, survey
from quarry.plans.warehouse_jobs import loaded_star


def test_activity_lasts_for_the_window_and_counts_a_person_once(spark):
    customers = spark.createDataFrame(
        [("c1", "ann", dt.date(2018, 1, 1)), ("c2", "ann", dt.date(2018, 1, 1)), ("c3", "bob", dt.date(2018, 1, 1)), ("c3", "cy", dt.date(2018, 2, 1))],
        "customer_id string, customer_unique_id string, extract_date date")
    at = lambda *day: dt.datetime(*day, 23, 59)
    orders = spark.createDataFrame(
        [("o1", "sent", at(2018, 3, 1), "c1"), ("o2", "sent", at(2018, 3, 1), "c2"), ("o3", "sent", at(2018, 3, 5), "c2"), ("o4", "sent", at(2018, 3, 5), "c3"),
         ("o5", "sent", None, "c3"), ("o6", "sent", at(2018, 3, 2), "unknown"), ("o7", "sent", at(2015, 12, 30), "c3"), ("o8", "sent", at(2019, 12, 31), "c1")],
        "order_id string, order_status string, order_purchase_timestamp timestamp_ntz, customer_id string")
    got = {str(r.full_date): tuple(r)[1:] for r in buying_patterns.active_customers_by_day(orders, customers).collect()}
    assert len(got) == 1461
    assert [got[d] for d in ("2016-01-01", "2016-01-05", "2016-01-06", "2016-01-28", "2016-01-29")] == [(0, 1, 1), (0, 1, 1), (0, 0, 1), (0, 0, 1), (0, 0, 0)]
    assert [got[d] for d in ("2018-03-01", "2018-03-05", "2018-03-11", "2018-03-12", "2018-04-03", "2018-04-04")] == [
        (1, 1, 1), (2, 2, 2), (0, 2, 2), (0, 0, 2), (0, 0, 2), (0, 0, 0)]
    assert got["2019-12-31"] == (1, 1, 1)
    assert buying_patterns.active_customers_by_day(orders.limit(0), customers).where("active_30 <> 0").count() == 0


def by_numpy(rows, y, columns):
    X = np.column_stack([np.ones(len(rows))] + [rows[c] for c in columns])
    beta = np.linalg.lstsq(X, rows[y], rcond=None)[0]
    left = rows[y] - X @ beta
    spare = len(rows) - X.shape[1]
    inverse = np.linalg.pinv(X)  # X'X itself would lose half the digits of large columns
    errors = np.sqrt((inverse ** 2).sum(axis=1) * (left @ left) / spare)
    return beta, errors, spare, 1 - left @ left / ((rows[y] - rows[y].mean()) ** 2).sum()


def test_regression_equals_numpy_and_leaves_out_what_earlier_terms_give(spark):
    rng = np.random.default_rng(5)
    a, b = rng.normal(1e6, 1, 200), rng.exponential(3, 200)
    rows = [(float(x), float(z), 7.1, float(2 * x - z), float(w), float(x / 2 + 3 * z + w + rng.normal())) for x, z, w in zip(a, b, rng.normal(0, 2, 200))]
    frame = spark.createDataFrame([*rows, (None, 1.0, 7.1, 1.0, 1.0, 1.0)], "a double, b double, same double, given double, c double, y double")
    got = {r.term: r for r in ols_several(frame.repartition(7), "y", ["a", "b", "same", "given", "c"]).collect()}
    beta, errors, spare, r2 = by_numpy(frame.dropna().toPandas(), "y", ["a", "b", "c"])
    assert [got[t].estimate for t in ("same", "given")] == [None, None]
    for term, estimate, error in zip(("a", "b", "c"), beta[1:], errors[1:]):
        assert math.isclose(got[term].estimate, estimate, rel_tol=1e-5)
        assert math.isclose(got[term].std_error, error, rel_tol=1e-5)
        assert math.isclose(got[term].p_value, t_two_sided_p(estimate / error, spare), rel_tol=1e-3, abs_tol=1e-12)
    assert got["const"].n == 200 and math.isclose(got["a"].r_squared, r2, rel_tol=1e-9)


@pytest.mark.parametrize("rows, estimates", [([], (None, None, None)), ([(1.0, 2.0, 5.0)], (5.0, None, None)), ([(1.0, 2.0, 5.0), (2.0, 4.0, 7.0)], (3.0, 2.0, None))])
def test_regression_on_too_few_rows(spark, rows, estimates):
    got = ols_several(spark.createDataFrame(rows, "a double, b double, y double"), "y", ["a", "b"]).collect()
    assert tuple(r.estimate if r.estimate is None else round(r.estimate, 9) for r in got) == estimates
    assert {(r.std_error, r.t_stat, r.p_value) for r in got} == {(None, None, None)}


def test_rating_drivers_equal_numpy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = buying_patterns.review_score_drivers_job(spark, folder).collect()
    rows = buying_patterns.rated_deliveries(loaded_star(spark, folder), spark.read.parquet(f"{folder}/shop_orders.parquet")).toPandas()
    rows = rows.drop(columns="order_id").astype(float)
    beta, errors, _, r2 = by_numpy(rows, "avg_rating", buying_patterns.RATING_DRIVERS)
    assert [r.term for r in got] == ["const", *buying_patterns.RATING_DRIVERS]
    assert np.allclose([r.estimate for r in got], beta, rtol=1e-7) and np.allclose([r.std_error for r in got], errors, rtol=1e-7)
    assert got[0].n == len(rows) and math.isclose(got[0].r_squared, r2, rel_tol=1e-7)


def test_overfull_cells_are_split_until_they_hold_few(spark):
    person = lambda i, x, y, money, *flags: (i, x, y, money, *[int(f in flags) for f in survey.INCOME_FLAGS])
    one, two = survey.INCOME_FLAGS[:2]
    rows = [person(i, 1.0, 1.0, 1, one) for i in range(3)] + [person(3, 5.0, 1.0, None, one, two), person(4, -0.5, -9.0, 0, two), person(5, None, 1.0, 1, one)]
    frame = spark.createDataFrame(rows, "respondent_id long, longitude double, latitude double, mobile_money int, " + ", ".join(f"{f} int" for f in survey.INCOME_FLAGS))
    got = {tuple(r) for r in survey.coverage_map(frame, most=2, deepest=2).collect()}
    assert got == {(2, 0, 0, one, 3, 3, 1.0), (1, 1, 0, one, 1, 0, None), (1, 1, 0, two, 1, 0, None), (0, -1, -2, two, 1, 0, 0.0)}
