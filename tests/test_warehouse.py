import datetime as dt

from pyspark.sql import functions as F

from quarry.operators.keys import assign_sequence
from quarry.operators.scd import scd2_versions
from quarry.plans import star_queries as q
from quarry.plans import warehouse as wh
from quarry.plans import warehouse_jobs
from quarry.plans.warehouse_jobs import warehouse_restart_after_stop
from quarry.sources.store import TableStore

D = dt.date


def _customers(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, customer_unique_id string, "
                                       "customer_zip_code_prefix string, customer_city string, "
                                       "customer_state string, extract_date date")


def _geo(spark):
    rows = [("01000", -10.0, -40.0, "a", "AA"), ("01000", -11.0, -41.0, "b", "AA"),
            ("02000", -20.0, -45.0, "c", "BB")]
    return spark.createDataFrame(rows, "geolocation_zip_code_prefix string, geolocation_lat double, "
                                       "geolocation_lng double, geolocation_city string, geolocation_state string")


def test_calendar_has_one_row_per_day_with_monday_one(spark):
    cal = wh.build_calendar(spark)
    assert cal.count() == 1461
    first = cal.where(F.col("full_date") == F.lit("2016-01-01").cast("date")).first()
    assert (first["date_key"], first["day_of_week"], first["day_of_week_name"]) == ("20160101", 5, "Friday")
    assert first["is_holiday"] == 1 and first["is_weekend"] == 0
    good_friday = cal.where(F.col("full_date") == F.lit("2016-03-25").cast("date")).first()
    assert good_friday["is_holiday"] == 1


def test_scd2_move_zip_only_change_and_rerun(spark):
    rows = [
        ("c1", "u1", "01000", "sp", "SP", D(2017, 1, 2)),
        ("c1", "u1", "01000", "rio", "RJ", D(2018, 1, 2)),   # moved
        ("c2", "u2", "02000", "sp", "SP", D(2017, 1, 2)),
        ("c2", "u2", "09999", "sp", "SP", D(2018, 1, 2)),    # zip only
        ("c3", "u3", "09999", "bh", None, D(2017, 1, 2)),
        ("c3", "u3", "09999", "bh", None, D(2018, 1, 2)),    # null state equals null state
        ("c3", "u3", "09999", "bh", None, D(2018, 1, 2)),    # exact repeat
    ]
    extracts = _customers(spark, rows)
    result = wh.load_dim_customer(None, extracts, _geo(spark))
    dim = {(r["customer_id"], r["start_date"]): r for r in result.snapshot.collect()}
    assert set(dim) == {("c1", D(2017, 1, 2)), ("c1", D(2018, 1, 2)), ("c2", D(2017, 1, 2)),
                        ("c3", D(2017, 1, 2))}
    old, new = dim[("c1", D(2017, 1, 2))], dim[("c1", D(2018, 1, 2))]
    assert (old["end_date"], old["is_current"]) == (D(2018, 1, 2), 0)
    assert (new["end_date"], new["is_current"]) == (None, 1)
    assert new["customer_key"] > old["customer_key"]
    assert float(old["geolocation_lat"]) == -11.0       # smallest (lat, lng, ...) row of the zip
    assert dim[("c3", D(2017, 1, 2))]["geolocation_lat"] is None
    again = wh.load_dim_customer(result.snapshot, extracts, _geo(spark))
    assert again.added.count() == 0
    assert sorted(again.snapshot.collect()) == sorted(result.snapshot.collect())


def test_scd2_incremental_equals_all_at_once(spark):
    rows = [("c1", "u", "01000", "a", "X", D(2017, 1, 2)), ("c1", "u", "01000", "b", "X", D(2018, 1, 2)),
            ("c2", "u", "01000", "a", "X", D(2018, 1, 2)), ("c1", "u", "01000", "a", "X", D(2019, 1, 2))]
    all_at_once = wh.load_dim_customer(None, _customers(spark, rows), _geo(spark)).snapshot
    first = wh.load_dim_customer(None, _customers(spark, rows[:1]), _geo(spark)).snapshot
    second = wh.load_dim_customer(first, _customers(spark, rows[1:3]), _geo(spark)).snapshot
    third = wh.load_dim_customer(second, _customers(spark, rows[3:]), _geo(spark)).snapshot
    key = lambda df: sorted((r["customer_id"], r["start_date"], r["end_date"], r["is_current"])
                            for r in df.collect())
    assert key(all_at_once) == key(third)
    current = third.where("is_current = 1").groupBy("customer_id").count().where("count > 1").count()
    assert current == 0


def test_full_load_is_idempotent_and_keys_are_stable(spark, data_dir, scratch):
    src = wh.read_marketplace(spark, f"{data_dir}/sf0.001")
    root = f"{scratch}/wh"
    first = {r["table_name"]: r["row_count"] for r in wh.warehouse_full_load(spark, src, root).collect()}
    store = TableStore(spark, root)
    keys_before = store.read("fact_order_items").select("order_id", "order_item_id", "order_item_key").collect()
    second = {r["table_name"]: r["row_count"] for r in wh.warehouse_full_load(spark, src, root).collect()}
    assert first == second and first["dim_date"] == 1461
    keys_after = store.read("fact_order_items").select("order_id", "order_item_id", "order_item_key").collect()
    assert sorted(keys_before) == sorted(keys_after)
    funnel = [r["rows_remaining"] for r in store.read("report_fact_join_funnel").orderBy("step").collect()]
    assert funnel == sorted(funnel, reverse=True) and funnel[-1] == first["fact_order_items"]


def test_restart_after_stop_matches_one_run(spark, data_dir, scratch):
    src = wh.read_marketplace(spark, f"{data_dir}/sf0.001")
    once = {r["table_name"]: r["row_count"] for r in wh.warehouse_full_load(spark, src, f"{scratch}/a").collect()}
    restarted = warehouse_restart_after_stop(spark, src, f"{scratch}/b", completed_steps=4).collect()
    assert {r["table_name"]: r["row_count"] for r in restarted} == once
    assert all(r["row_count"] == r["natural_key_count"] for r in restarted)


def _tiny_star(spark):
    fact_cols = ("order_item_key bigint, order_key bigint, order_item_id int, customer_key bigint, "
                 "product_key bigint, seller_key bigint, date_key string, price int, "
                 "freight_value int, order_id string, product_id string, seller_id string, "
                 "customer_id string")
    facts = spark.createDataFrame([
        (1, 10, 1, 1, 1, 1, "20180102", 10, 1, "o1", "p", "s", "c"),
        (2, 10, 2, 1, 1, 1, "20180102", 20, 2, "o1", "p", "s", "c"),
        (3, 10, 3, 1, 1, 1, "20180102", 30, None, "o1", "p", "s", "c"),
        (4, 11, 1, 1, 1, 1, "20180103", 5, 5, "o2", "p", "s", "c")], fact_cols)
    facts = facts.withColumn("price", F.col("price").cast("decimal(10,2)")).withColumn(
        "freight_value", F.col("freight_value").cast("decimal(10,2)"))
    reviews = spark.createDataFrame([(1, "r1", 10, 5, None, None, "o1"), (2, "r2", 10, 2, None, None, "o1")],
                                    "review_key bigint, review_id string, order_key bigint, review_score int, "
                                    "review_comment_message string, review_creation_date timestamp_ntz, "
                                    "order_id string")
    empty = spark.createDataFrame([], "x int")
    return wh.Star(wh.build_calendar(spark), empty, empty, empty, empty, facts, reviews)


def test_fan_out_queries_on_an_order_with_three_items_and_two_reviews(spark):
    star = _tiny_star(spark)
    spend = {r["order_id"]: r for r in q.order_spend_and_rating(star).collect()}
    assert str(spend["o1"]["total_spent"]) == "66.00"          # (11 + 22) counted once per review
    assert spend["o1"]["avg_rating"] == 3.5 and spend["o2"]["avg_rating"] is None
    safe = {r["order_id"]: r for r in q.drill_across(star).collect()}
    assert (safe["o1"]["n_items"], str(safe["o1"]["total_spent"]), safe["o1"]["n_reviews"]) == (3, "33.00", 2)
    assert safe["o2"]["n_reviews"] == 0
    sat = {r["satisfaction"]: r for r in q.satisfaction_summary(star).collect()}
    assert sat["Satisfied"]["orders"] == 3 and sat["Unsatisfied"]["orders"] == 4
    daily = q.daily_sales(star)
    assert daily.count() == 1461 and daily.agg(F.sum("items")).first()[0] == 4
    weeks = {r["week_start"]: r for r in q.weekly_sales(daily).collect()}
    assert weeks[D(2015, 12, 28)]["calendar_days"] == 3


def test_fact_partitions_round_trip_and_prune(spark, data_dir, scratch):
    from quarry.plans.warehouse_jobs import write_fact_partitions
    src = wh.read_marketplace(spark, f"{data_dir}/sf0.001")
    wh.warehouse_full_load(spark, src, f"{scratch}/wh")
    star = wh.read_star(TableStore(spark, f"{scratch}/wh"))
    months = write_fact_partitions(star, f"{scratch}/layout").collect()
    assert sum(r["row_count"] for r in months) == star.fact_order_items.count()
    back = spark.read.parquet(f"{scratch}/layout/fact_order_items").withColumn("month", F.col("month").cast("string"))
    cols = star.fact_order_items.columns
    assert back.select(*cols).exceptAll(star.fact_order_items).count() == 0
    assert star.fact_order_items.exceptAll(back.select(*cols)).count() == 0
    one = spark.read.parquet(f"{scratch}/layout/fact_order_items").where(F.col("month") == months[0]["month"])
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan


def test_scd1_overwrites_attributes_and_keeps_first_keys(spark):
    rows1 = [("c1", "u", "01000", "a", "X", D(2017, 1, 2)), ("c2", "u", "02000", "b", "Y", D(2017, 1, 2))]
    rows2 = [("c2", "u", "02999", "b2", "Y", D(2018, 1, 2)), ("c3", "u", "03000", "c", "Z", D(2018, 1, 2))]
    first = wh.customer_scd1_latest(None, _customers(spark, rows1))
    second = wh.customer_scd1_latest(first, _customers(spark, rows2))
    got = {r["customer_id"]: r for r in second.collect()}
    keys1 = {r["customer_id"]: r["customer_key"] for r in first.collect()}
    assert got["c2"]["customer_key"] == keys1["c2"] and got["c2"]["customer_city"] == "b2"
    assert got["c2"]["last_extract_date"] == D(2018, 1, 2)
    assert got["c1"]["customer_city"] == "a" and got["c3"]["customer_key"] > max(keys1.values())
    again = wh.customer_scd1_latest(second, _customers(spark, rows2))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, second.collect()))


def test_product_load_adds_only_new_products_with_new_keys(spark):
    cols = ("product_id string, product_category_name string, product_name_lenght int, "
            "product_description_lenght int, product_photos_qty int, product_weight_g double, "
            "product_length_cm double, product_height_cm double, product_width_cm double")
    p1 = [("p2", "cat_a", 10, 20, 1, 100.0, 1.0, 2.0, 3.0), ("p1", None, None, None, None, None, None, None, None)]
    p2 = p1 + [("p0", "cat_b", 5, 5, 1, 1.005, 1.0, 1.0, 1.0), p1[0]]
    names = spark.createDataFrame([("cat_a", "a_english"), ("cat_b", None)],
                                  "product_category_name string, product_category_name_english string")
    first = wh.load_dim_products(None, spark.createDataFrame(p1, cols), names)
    added = wh.load_dim_products(first, spark.createDataFrame(p2, cols), names)
    assert [(r["product_id"], r["product_key"]) for r in added.collect()] == [("p0", 3)]
    dim = {r["product_id"]: r for r in first.unionByName(added).collect()}
    assert (dim["p1"]["product_key"], dim["p2"]["product_key"]) == (1, 2)
    assert dim["p2"]["product_category_name_english"] == "a_english"
    assert dim["p1"]["product_category_name_english"] is None and dim["p1"]["product_photos_qty"] is None
    assert str(dim["p0"]["product_weight_g"]) == "1.01"


def test_added_rows_validation_finds_duplicates_and_orphans(spark):
    from quarry.operators.quality import added_unique_violations, orphan_keys
    previous = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    added = spark.createDataFrame([(3, "c"), (1, "again"), (4, "d"), (4, "d2")], "k int, v string")
    assert added_unique_violations(previous, added, ["k"]).first()["violations"] == 4
    clean = spark.createDataFrame([(5, "e")], "k int, v string")
    assert added_unique_violations(previous, clean, ["k"]).first()["violations"] == 0
    parents = spark.createDataFrame([(1,), (3,)], "k int")
    assert orphan_keys(added.select("k"), parents, "k", "k").count() == 2


def test_one_dimension_loads_alone_and_keeps_its_keys(spark, data_dir, scratch):
    src = wh.read_marketplace(spark, f"{data_dir}/sf0.001")
    wh.warehouse_full_load(spark, src, scratch, steps=["dim_products"])
    star = wh.read_star(wh.TableStore(spark, scratch))
    alone = sorted(map(tuple, star.dim_products.select("product_id", "product_key").collect()))
    assert alone and star.dim_orders.isEmpty() and star.dim_customer.isEmpty()
    checked = wh.TableStore(spark, scratch).read("report_constraints")
    assert {r["table_name"] for r in checked.collect()} == {"dim_products"}
    wh.warehouse_full_load(spark, src, scratch)
    star = wh.read_star(wh.TableStore(spark, scratch))
    assert sorted(map(tuple, star.dim_products.select("product_id", "product_key").collect())) == alone
    assert star.fact_order_items.count() > 0


def test_coordinate_coverage_loads_no_orders_and_no_facts(spark, data_dir, scratch):
    source = f"{scratch}/source"
    for name in wh.SOURCE_TABLES:
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{source}/{name}.parquet")
    src = wh.read_marketplace(spark, source)
    got = {r["entity"]: (r["total_rows"], r["missing_coordinates"]) for r in warehouse_jobs.geolocation_coverage_job(spark, source).collect()}
    star = wh.read_star(wh.TableStore(spark, warehouse_jobs._star_root(spark, source)))
    assert star.dim_orders.isEmpty() and star.fact_order_items.isEmpty() and star.fact_reviews.isEmpty()
    zips = {r[0] for r in src.geolocation.select("geolocation_zip_code_prefix").collect()}
    sellers = src.sellers.distinct().collect()
    customers = wh.load_dim_customer(None, src.shop_customers, src.geolocation).snapshot.collect()
    assert got == {"sellers": (len(sellers), sum(r["seller_zip_code_prefix"] not in zips for r in sellers)),
                   "customers": (len(customers), sum(r["customer_zip_code_prefix"] not in zips for r in customers))}


def test_new_lines_are_numbered_where_they_are_kept(spark, capsys):
    kept = spark.range(0, 1000, 1, 7).withColumn("even", F.col("id") % 2 == 0).persist()
    kept.count()
    numbered = assign_sequence(kept.where("even"), None, 50, "key", stable=True)
    assert sorted(r["key"] for r in numbered.collect()) == list(range(51, 551))
    numbered.explain()
    assert "InMemoryTableScan" in capsys.readouterr().out  # not a written copy
    kept.unpersist()


def test_customer_versions_read_the_extracts_once(spark, scratch, capsys):
    rows = [("c1", "01000", "sp", "SP", D(2017, 1, 2)), ("c1", "02000", "sp", "SP", D(2018, 1, 2)), ("c1", "03000", "rio", "RJ", D(2019, 1, 2)),
            ("c2", "04000", None, "SP", D(2018, 1, 2))]
    spark.createDataFrame(rows, "customer_id string, customer_zip_code_prefix string, customer_city string, customer_state string, extract_date date").write.parquet(f"{scratch}/c")
    _, opened = scd2_versions(None, spark.read.parquet(f"{scratch}/c"), "customer_id", "extract_date", wh.CUSTOMER_TRACKED,
                              ["customer_zip_code_prefix", *wh.CUSTOMER_TRACKED])
    got = opened.select("customer_id", "customer_zip_code_prefix", "customer_city", "start_date", "end_date").collect()
    assert {tuple(r) for r in got} == {("c1", "01000", "sp", D(2017, 1, 2), D(2019, 1, 2)), ("c1", "03000", "rio", D(2019, 1, 2), None),
                                       ("c2", "04000", None, D(2018, 1, 2), None)}
    opened.explain()
    assert capsys.readouterr().out.count("FileScan parquet") == 1


def test_first_rows_are_checked_without_a_lookup_among_earlier_ones(spark, scratch):
    store = TableStore(spark, scratch)
    wh.create_star_tables(store)
    before = {name: store.live_folders(name) for name in wh.STAR_TABLES}
    sellers = spark.createDataFrame([(1, "s1"), (2, "s2"), (3, "s2")], "seller_key long, seller_id string")
    columns = [F.lit(None).alias(f.name) if f.name not in sellers.columns else f.name for f in wh.STAR_SCHEMAS["dim_sellers"]]
    store.append("dim_sellers", wh.conform(sellers.select(*columns), "dim_sellers"))
    report = wh.load_constraint_report(spark, store, wh.read_star(store), before)
    assert {(r["columns"], r["violations"]) for r in report.collect() if r["check_name"] == "unique"} == {("seller_key", 0), ("seller_id", 2)}
    assert "LeftSemi" not in report._jdf.queryExecution().optimizedPlan().toString()


def test_incremental_loads_look_up_once_when_rows_arrive(spark, data_dir, scratch, monkeypatch):
    sources, given = wh.read_marketplace(spark, f"{data_dir}/sf0.001"), []
    monkeypatch.setattr(wh, "warehouse_full_load", lambda spark, src, *_, **__: given.append(src))
    days = list(wh.incremental_loads(spark, sources, scratch))
    assert len(days) == len(given) > 1
    for src in given:
        orders = src.shop_orders.select("order_id").distinct()
        for name in ("shop_orders", "order_lines", "reviews"):
            rows, whole = getattr(src, name), getattr(sources, name)
            assert rows.columns and sorted(rows.columns) == sorted(whole.columns)
            assert "Join" not in rows._jdf.queryExecution().optimizedPlan().toString()
            assert rows.count() == whole.join(orders, "order_id", "left_semi").count()
    assert given[-1].order_lines.count() == sources.order_lines.join(sources.shop_orders, "order_id", "left_semi").count()
