"""Facts in buckets by order: refreshed from new rows alone, joined without moving rows."""

from decimal import Decimal

from quarry.plans import order_buckets
from quarry.plans.star_queries import drill_across, satisfaction_summary
from quarry.sources.star_schema import STAR_SCHEMAS
from quarry.sources.store import TableStore


def line(key, order, price):
    return key, order, key, 1, 1, 1, "20180101", Decimal(price), Decimal(1), f"o{order}", "p", "s", "c"


def test_refresh_adds_new_rows_and_joins_move_none(spark, scratch):
    store = TableStore(spark, scratch)
    for name, schema in STAR_SCHEMAS.items():
        store.create(name, schema)
    load = lambda name, rows: store.append(name, spark.createDataFrame(rows, STAR_SCHEMAS[name]))
    assert order_buckets.refresh_order_buckets(store, 5) == {"fact_order_items": 0, "fact_reviews": 0}
    load("fact_order_items", [line(i, i % 40, 10) for i in range(1, 201)])
    load("fact_reviews", [(i, f"r{i}", i % 30, 1 + i % 5, None, None, f"o{i % 30}") for i in range(1, 61)])
    assert order_buckets.refresh_order_buckets(store, 5) == {"fact_order_items": 200, "fact_reviews": 60}
    assert order_buckets.refresh_order_buckets(store, 5) == {"fact_order_items": 0, "fact_reviews": 0}
    load("fact_order_items", [line(i, i % 50, 7) for i in range(201, 231)])
    assert order_buckets.refresh_order_buckets(store, 5) == {"fact_order_items": 30, "fact_reviews": 0}

    stored, dealt = order_buckets.read_star(store), order_buckets.star_by_order(store, 5)
    for question in (drill_across, satisfaction_summary):
        assert sorted(map(str, question(dealt).collect())) == sorted(map(str, question(stored).collect()))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = lambda star: drill_across(star)._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" in plan(stored)
        assert "Exchange" not in plan(dealt) and "Join" in plan(dealt)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_a_new_catalog_finds_the_files(spark, scratch):
    schema = STAR_SCHEMAS["fact_order_items"]
    first = order_buckets.BucketedTable(spark, scratch, "lines", schema, "order_key", 3)
    first.append(spark.createDataFrame([line(1, 1, 5), line(2, 2, 5)], schema))
    spark.sql(f"DROP TABLE {first.name}")  # the files stay: they belong to the folder
    again = order_buckets.BucketedTable(spark, scratch, "lines", schema, "order_key", 3)
    assert again.read().count() == 2
