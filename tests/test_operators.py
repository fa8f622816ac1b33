import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, StructField, DoubleType, LongType, StringType

from quarry.operators import clean, joins, profile, reshape
from quarry.sources import tables

D = dt.date


def test_delimited_files_round_trip(spark, scratch):
    df = spark.createDataFrame([(1, "a;b", 2.5), (2, None, -1.0)], "id int, name string, v double")
    df.write.option("header", True).csv(f"{scratch}/comma")
    df.write.option("header", True).option("sep", ";").csv(f"{scratch}/semi")
    df.write.option("header", False).csv(f"{scratch}/bare")
    schema = StructType([StructField("id", LongType()), StructField("name", StringType()),
                         StructField("v", DoubleType())])
    expect = sorted(map(tuple, df.collect()))
    assert sorted(map(tuple, tables.read_csv(spark, f"{scratch}/comma", schema).collect())) == expect
    assert sorted(map(tuple, tables.read_delimited(spark, f"{scratch}/semi", ";", schema=schema).collect())) == expect
    assert sorted(map(tuple, tables.read_headerless(spark, f"{scratch}/bare", ["id", "name", "v"],
                                                    schema=schema).collect())) == expect


def test_pivot_values_refuses_duplicate_cells_and_pivot_counts_fill_zero(spark):
    df = spark.createDataFrame([("a", 1, 1.0), ("a", 2, 2.0), ("b", 1, 3.0)], "k string, y int, v double")
    wide = {r["k"]: r for r in reshape.pivot_values(df, ["k"], "y", "v", [1, 2]).collect()}
    assert wide["b"]["2"] is None and wide["a"]["2"] == 2.0
    with pytest.raises(reshape.DuplicateCells):
        reshape.pivot_values(df.unionByName(df.limit(1)), ["k"], "y", "v", [1, 2])
    counts = {r["k"]: (r["1"], r["2"]) for r in reshape.pivot_counts(df, "k", "y", [1, 2]).collect()}
    assert counts == {"a": (1, 1), "b": (1, 0)}


def test_top_and_bottom_k_put_nulls_last(spark):
    df = spark.createDataFrame([("x", None), ("b", 2.0), ("a", 2.0), ("c", 1.0)], "n string, v double")
    assert [r["n"] for r in reshape.top_k(df, "v", 3, ["n"]).collect()] == ["a", "b", "c"]
    assert [r["n"] for r in reshape.bottom_k(df, "v", 4, ["n"]).collect()] == ["c", "a", "b", "x"]


def test_as_of_join_uses_half_open_intervals(spark):
    dim = spark.createDataFrame([("c", D(2017, 1, 2), D(2018, 1, 2), "old"), ("c", D(2018, 1, 2), None, "new")],
                                "id string, start_date date, end_date date, city string")
    facts = spark.createDataFrame([("c", D(2018, 1, 2)), ("c", D(2018, 1, 1)), ("c", D(2016, 5, 5))],
                                  "id string, d date")
    got = {r["d"]: r["v_city"] for r in joins.as_of_join(facts, dim, "id", "d").collect()}
    assert got == {D(2018, 1, 2): "new", D(2018, 1, 1): "old", D(2016, 5, 5): None}
    assert joins.as_of(dim, "2018-01-02").first()["city"] == "new"


def test_enrich_never_multiplies_rows(spark):
    df = spark.createDataFrame([("z1",), ("z2",), ("z9",)], "zip string")
    geo = spark.createDataFrame([("z1", 2.0), ("z1", 1.0), ("z2", 5.0)], "zip string, lat double")
    got = {r["zip"]: r["lat"] for r in joins.enrich(df, geo, "zip", "zip", ["lat"]).collect()}
    assert got == {"z1": 1.0, "z2": 5.0, "z9": None}


def test_center_dispersion_and_multi_response(spark):
    df = spark.createDataFrame([("a", 1.0, 1, 0), ("a", 3.0, 1, 1), ("b", 5.0, 0, 0)], "g string, v double, f1 int, f2 int")
    c = {r["g"]: r for r in profile.center_and_range(df, "v", ["g"]).collect()}
    assert (c["a"]["mean"], c["a"]["median"], c["a"]["min"], c["a"]["max"]) == (2.0, 2.0, 1.0, 3.0)
    d = {r["g"]: r for r in profile.dispersion(df, "v", ["g"]).collect()}
    assert d["a"]["std_pop"] == 1.0 and math.isclose(d["a"]["sem"], math.sqrt(2) / math.sqrt(2))
    m = {(r["g"], r["response"]): r["n"] for r in profile.multi_response_counts(df, ["f1", "f2"], ["g"]).collect()}
    assert m == {("a", "f1"): 2, ("a", "f2"): 1}


def test_prepare_for_append_turns_nan_into_null(spark):
    df = spark.createDataFrame([(1, float("nan")), (2, 1.5)], "k long, v double")
    target = StructType([StructField("k", LongType()), StructField("v", DoubleType())])
    got = {r["k"]: r["v"] for r in tables.prepare_for_append(df, target).collect()}
    assert got == {1: None, 2: 1.5}


def test_filter_rows_and_text_helpers(spark):
    df = spark.createDataFrame([("Web dev", " "), ("Web Dev", "x"), ("Ops", None)], "d string, t string")
    assert clean.filter_rows(df, d=["Web dev", "Ops"]).count() == 2
    fixed = df.select(clean.canonicalize_text(F.col("d"), {"Web dev": "Web Dev"}).alias("d")).distinct().count()
    assert fixed == 2
    assert clean.blank_to_null(df, ["t"]).where("t IS NULL").count() == 2
    report = {r["column_name"]: (r["all_null"], r["any_null"]) for r in clean.column_null_report(df).collect()}
    assert report == {"d": (False, False), "t": (False, True)}
