"""Loads that must not lose rows, and results on values at the edge, with expected rows worked out by hand."""

import datetime as dt
from types import SimpleNamespace

import pytest

from quarry.operators.profile import describe_categorical, histogram
from quarry.plans import star_queries as q
from quarry.plans import warehouse as wh
from quarry.sources.store import TableStore

CUSTOMERS = ("customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, "
             "customer_state string, extract_date date")


def test_commits_stay_visible_beyond_six_digits(spark, scratch):
    store = TableStore(spark, scratch)
    store.fs.mkdirs(f"{scratch}/t/v999998-delta")  # an interrupted write that only moves the number on
    for i in range(3):
        store.append("t", spark.range(i, i + 1))
    assert [f.rsplit("/", 1)[1] for f in store.live_folders("t")] == ["v999999-full", "v1000000-delta", "v1000001-delta"]
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2]


def test_rejected_commits_show_the_old_rows(spark, scratch):
    store = TableStore(spark, scratch)
    store.append("t", spark.range(1))
    before = store.live_folders("t")
    store.replace("t", spark.range(9))
    store.reject_since("t", before)
    assert store.read("t").count() == 1
    store.append("t", spark.range(5, 6))
    assert store.read("t").count() == 2


def test_customer_who_turns_up_late_in_an_applied_extract_is_added(spark):
    day, later = dt.date(2017, 1, 2), dt.date(2018, 1, 2)
    row = lambda name, at: (name, name, "01000", "sp", "SP", at)
    geo = spark.createDataFrame([], "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double, geolocation_city string, geolocation_state string")
    first = wh.load_dim_customer(None, spark.createDataFrame([row("a", day), row("a", later)], CUSTOMERS), geo).snapshot
    again = wh.load_dim_customer(first, spark.createDataFrame([row("a", day), row("a", later), row("b", day)], CUSTOMERS), geo)
    assert [(r.customer_id, r.start_date, r.is_current) for r in again.added.collect()] == [("b", day, 1)]


def test_unfinished_run_is_resumed_for_the_same_inputs_only(spark, scratch):
    store = TableStore(spark, scratch)
    run = wh.LoadProgress(store, "ten rows")
    run.mark("dim_orders")
    assert wh.LoadProgress(store, "ten rows").done("dim_orders")
    assert not wh.LoadProgress(store, "eleven rows").done("dim_orders")


def test_all_null_column_keeps_its_row(spark):
    rows = spark.createDataFrame([("x", None), ("x", None), (None, None)], "a string, b string")
    assert sorted(tuple(r) for r in describe_categorical(rows, ["a", "b"]).collect()) == [("a", 2, 1, "x", 2), ("b", 0, 0, None, None)]


def test_every_value_lies_within_its_bin(spark):
    values = [40.91, 74.57, 125.06]
    bins = histogram(spark.createDataFrame([(v,) for v in values], "v double"), "v").collect()
    for r in bins:
        assert r.n == sum(r.lower <= v < r.upper or (r.bin == 9 and v == values[-1]) for v in values)


def test_seller_shares_and_delivery_delays(spark):
    lines = spark.createDataFrame([(1, "10.00", "2.00"), (1, "6.00", "0.00"), (2, "2.00", "0.00"), (3, None, "1.00")], "seller_key long, price string, freight_value string")
    lines = lines.selectExpr("seller_key", "CAST(price AS DECIMAL(10,2)) price", "CAST(freight_value AS DECIMAL(10,2)) freight_value")
    star = SimpleNamespace(fact_order_items=lines, dim_sellers=spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d")], "seller_key long, seller_id string"))
    got = sorted((r.seller_id, r["items"], r.revenue and float(r.revenue), r.share) for r in q.seller_revenue_share(star).collect())
    assert got == [("a", 2, 18.0, 0.9), ("b", 1, 2.0, 0.1), ("c", 1, None, None)]

    at = lambda day, hour=0: dt.datetime(2018, 1, day, hour)
    orders = [("o1", "delivered", at(1), "a", at(3, 12), at(3)), ("o2", "DELIVERED ", at(1), "a", at(5), at(4)), ("o3", "delivered", at(1), "?", None, at(4)),
              ("o4", "shipped", at(1), "a", None, at(4)), ("o1", "shipped", at(1), "a", None, None)]
    orders = spark.createDataFrame(orders, "order_id string, order_status string, order_purchase_timestamp timestamp_ntz, customer_id string, "
                                           "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz")
    customers = spark.createDataFrame([("a", "SP", 1), ("a", "RJ", 0)], "customer_id string, customer_state string, is_current int")
    got = {r.customer_state: tuple(r)[1:] for r in q.delivery_delay_by_state(orders, customers).collect()}
    assert got == {"SP": (2, pytest.approx(3.25), 0.5), None: (1, None, None)}


def test_each_load_keeps_the_customer_version_of_its_time(spark, scratch):
    first, second = dt.date(2017, 1, 2), dt.date(2018, 1, 2)
    table = lambda rows, columns: spark.createDataFrame(rows, columns)
    bought = lambda year: dt.datetime(year, 6, 1, 12)
    sources = wh.MarketplaceSources(
        shop_customers=table([("a", "a", "1", "sp", "SP", first), ("a", "a", "1", "rio", "RJ", second), ("b", "b", "1", "bh", "MG", second)], CUSTOMERS),
        geolocation=table([], "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double, geolocation_city string, geolocation_state string"),
        category_names=table([], "product_category_name string, product_category_name_english string"),
        sellers=table([("s", "1", "sp", "SP")], "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string"),
        products=table([("p", None, 1, 1, 1, 1.0, 1.0, 1.0, 1.0)], "product_id string, product_category_name string, product_name_lenght int, product_description_lenght int, "
                       "product_photos_qty int, product_weight_g double, product_length_cm double, product_height_cm double, product_width_cm double"),
        # o2 is bought early by a customer whom only the second extract names; o3 after the last extract.
        shop_orders=table([("o1", "a", "delivered", bought(2016)), ("o2", "b", "delivered", bought(2016)), ("o3", "a", "delivered", bought(2019))],
                          "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz"),
        order_lines=table([(o, 1, "p", "s", None, None, None) for o in ("o1", "o2", "o3")], "order_id string, order_item_id int, product_id string, seller_id string, "
                          "shipping_limit_date timestamp_ntz, price decimal(10,2), freight_value decimal(10,2)"),
        reviews=table([], "review_id string, order_id string, review_score int, review_comment_title string, review_comment_message string, "
                      "review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz"))
    lines = wh.warehouse_incremental_load(spark, sources, f"{scratch}/star")
    assert sorted(tuple(r) for r in lines.collect()) == [
        ("o1", 1, first, first, "sp"), ("o2", 1, second, second, "bh"), ("o3", 1, second, second, "rio")]


def test_latest_customer_values_are_merged_extract_by_extract(spark, scratch):
    first, second = dt.date(2017, 1, 2), dt.date(2018, 1, 2)
    row = lambda name, city, at: (name, name, "1", city, "SP", at)
    store = TableStore(spark, scratch)
    extracts = spark.createDataFrame([row("b", "sp", first), row("a", "x", second), row("b", None, second), row("c", "y", first)], CUSTOMERS)
    expected = [(1, "b", None, second), (2, "c", "y", first), (3, "a", "x", second)]
    for _ in range(2):  # merging all extracts again changes nothing
        got = wh.merge_customer_extracts(store, extracts).select("customer_key", "customer_id", "customer_city", "last_extract_date")
        assert sorted(tuple(r) for r in got.collect()) == expected


def test_reports_count_people_and_orders_once(spark):
    at = lambda month: dt.datetime(2018, month, 28, 23)
    orders = spark.createDataFrame([("o1", "s", at(1), "a"), ("o1", "t", at(2), "a"), ("o2", "s", at(3), "a2"), ("o3", "s", at(1), "b"), ("o4", "s", None, "b"), ("o5", "s", at(3), "?")],
                                   "order_id string, order_status string, order_purchase_timestamp timestamp_ntz, customer_id string")
    day, later = dt.date(2017, 1, 2), dt.date(2018, 1, 2)
    customers = spark.createDataFrame([("a", "P", day), ("a2", "Q", day), ("a2", "P", later), ("a2", "Z", later), ("b", "R", day)], "customer_id string, customer_unique_id string, extract_date date")
    got = sorted(tuple(r) for r in q.customer_cohort_retention(orders, customers).collect())
    assert got == [(dt.date(2018, 1, 1), 0, 2, 2, 1.0), (dt.date(2018, 1, 1), 2, 2, 1, 0.5)]

    star = SimpleNamespace(fact_order_items=spark.createDataFrame([(1, 1), (1, 2), (1, 3), (2, 1), (3, 3)], "order_key long, product_key long"),
                           dim_products=spark.createDataFrame([(1, "toys"), (2, "toys"), (3, None)], "product_key long, product_category_name_english string"),
                           fact_reviews=spark.createDataFrame([(1, 5), (1, 4), (2, 1), (3, None)], "order_key long, review_score int"))
    assert {r[0]: tuple(r)[1:] for r in q.category_ratings(star).collect()} == {"toys": (2, 2, 2.75), None: (2, 1, 4.5)}
