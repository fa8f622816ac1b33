import math
import random

import numpy as np

from quarry.operators.keys import assign_sequence, rank_within_groups, smallest_per_key
from quarry.operators.profile import exact_quantiles, histogram


def test_smallest_per_key_puts_nulls_last_and_is_deterministic(spark):
    rows = [("a", None, "x"), ("a", "b", "z"), ("a", "b", "y"), ("b", None, "q"), ("b", None, "p")]
    df = spark.createDataFrame(rows, "k string, o string, rest string")
    out = {r["k"]: (r["o"], r["rest"]) for r in smallest_per_key(df, ["k"], ["o"]).collect()}
    assert out == {"a": ("b", "y"), "b": (None, "p")}


def test_assign_sequence_is_contiguous_and_ordered(spark):
    values = list(range(1000))
    random.Random(3).shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "v int").repartition(7)
    out = assign_sequence(df, ["v"], 100, "key").orderBy("v").collect()
    assert [r["key"] for r in out] == list(range(101, 1101))


def test_rank_within_groups_handles_a_hot_group(spark):
    # One group holds most rows, as a skewed key would.
    rows = [("hot", i) for i in range(500)] + [("cold", i) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, v int")
    out = rank_within_groups(df, ["g"], ["v"], "r").collect()
    for r in out:
        assert r["r"] == r["v"] + 1


def test_exact_quantiles_match_numpy_linear_interpolation(spark):
    rng = np.random.default_rng(5)
    data = {"a": rng.normal(size=101).round(3), "b": rng.integers(0, 5, size=40).astype(float),
            "c": np.array([7.0])}
    rows = [(g, float(v)) for g, vals in data.items() for v in vals] + [("a", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    out = {r["g"]: r for r in exact_quantiles(df, "v", [0.25, 0.5, 0.75], ["g"], ["q1", "q2", "q3"]).collect()}
    for g, vals in data.items():
        expect = np.quantile(vals, [0.25, 0.5, 0.75])
        got = [out[g]["q1"], out[g]["q2"], out[g]["q3"]]
        assert np.allclose(got, expect), (g, got, expect)


def test_histogram_keeps_empty_bins_and_closes_the_last(spark):
    df = spark.createDataFrame([(0.0,), (0.5,), (10.0,), (10.0,), (None,)], "v double")
    out = sorted(histogram(df, "v", 10).collect(), key=lambda r: r["bin"])
    assert [r["n"] for r in out] == [2, 0, 0, 0, 0, 0, 0, 0, 0, 2]
    assert math.isclose(out[0]["lower"], 0.0) and math.isclose(out[9]["upper"], 10.0)
    const = histogram(spark.createDataFrame([(3.0,), (3.0,)], "v double"), "v", 10).collect()
    assert sum(r["n"] for r in const if r["bin"] == 0) == 2
    assert all(r["lower"] == 3.0 and r["upper"] == 3.0 for r in const)


def test_value_positions_collapse_a_hot_value(spark):
    from quarry.operators.keys import value_positions
    # One value holds most rows, as a hot key would.
    rows = [(5.0,)] * 1000 + [(1.0,), (9.0,), (9.0,)]
    df = spark.createDataFrame(rows, "v double").repartition(6)
    got = {r["v"]: (r["n"], r["first_pos"], r["last_pos"], r["group_size"])
           for r in value_positions(df, [], "v").collect()}
    assert got == {1.0: (1, 1, 1, 1003), 5.0: (1000, 2, 1001, 1003), 9.0: (2, 1002, 1003, 1003)}
    q = exact_quantiles(df, "v", [0.0, 0.5, 1.0], names=["a", "b", "c"]).first()
    assert (q["a"], q["b"], q["c"]) == (1.0, 5.0, 9.0)
