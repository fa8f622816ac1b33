"""A late customer extract gives the history of extracts in order, and every key in use stays valid."""

import datetime as dt
import os
import random

from quarry.operators.scd import overlapping_versions
from quarry.plans import late_extracts
from quarry.plans.warehouse import load_dim_customer
from quarry.sources.star_schema import STAR_SCHEMAS
from quarry.sources.store import TableStore

EXTRACTS = "customer_id string, extract_date date, customer_zip_code_prefix string, customer_city string, customer_state string"
PLACES = ("geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double, geolocation_city string, geolocation_state string")


def history(dimension):
    return sorted(map(str, (tuple(r) for r in dimension.drop("customer_key").collect())))


def test_any_late_extract_gives_the_history_in_date_order(spark, scratch):
    rng = random.Random(3)
    day = lambda n: dt.date(2018, 1, n)
    # Made-up customers who move between two cities or none, and miss some extracts.
    rows = [(f"c{i:03}", day(n), str(n), rng.choice(["a", "b", None]), "s") for i in range(150) for n in range(1, 7) if rng.random() < 0.8]
    rows += rows[:20]
    extracts = spark.createDataFrame(rows, EXTRACTS).cache()
    places = spark.createDataFrame([("2", 1.5, 2.5, "x", "y")], PLACES)
    whole = history(load_dim_customer(None, extracts, places).snapshot)
    for n in (1, 2, 4, 6):
        late = extracts.where(f"extract_date = DATE'{day(n)}'")
        others = extracts.where(f"extract_date <> DATE'{day(n)}'")
        store = TableStore(spark, f"{scratch}/{n}")
        store.replace("dim_customer", load_dim_customer(None, others, places).snapshot)
        before = {r.customer_key: (r.customer_id, r.customer_city, r.customer_state, r.is_current) for r in store.read("dim_customer").collect()}
        corrected = late_extracts.apply_late_extract(store, others, late, places, "first")
        assert history(corrected) == whole
        after = {r.customer_key: (r.customer_id, r.customer_city, r.customer_state) for r in corrected.collect()}
        assert len(after) == len(whole)
        assert {k: v[:3] for k, v in before.items()} == {k: after[k] for k in before}
        again = late_extracts.apply_late_extract(store, extracts, late, places, "second")
        assert sorted(map(str, again.collect())) == sorted(map(str, corrected.collect()))


def test_job_equals_the_load_in_date_order(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    got = late_extracts.load_late_customer_extract_job(spark, folder)
    assert got.schema.names == STAR_SCHEMAS["dim_customer"].names
    assert history(got) == history(load_dim_customer(None, read("shop_customers"), read("geolocation")).snapshot)


def test_overlaps_are_found(spark):
    day = lambda n: dt.date(2018, 1, n)
    versions = spark.createDataFrame([("a", day(1), day(3)), ("a", day(2), None), ("b", day(1), None), ("b", day(4), None), ("c", day(1), day(2)), ("c", day(2), None)],
                                     "customer_id string, start_date date, end_date date")
    assert sorted(r.customer_id for r in overlapping_versions(versions, "customer_id").collect()) == ["a", "b"]
