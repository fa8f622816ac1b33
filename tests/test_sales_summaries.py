"""Stored sales sums after each load against sums of all lines."""

from pyspark.sql import functions as F

from quarry.plans import sales_summaries as s
from quarry.plans import star_queries as q
from quarry.plans import warehouse as wh
from quarry.sources.star_schema import STAR_SCHEMAS
from quarry.sources.store import TableStore


def _append(store, name, rows):
    columns = [f.name for f in STAR_SCHEMAS[name].fields]
    frame = store.spark.createDataFrame(rows, "a long, b long, c int, d string, e string")
    named = {"fact_order_items": {"order_item_key": "a", "order_key": "b", "order_item_id": "c", "date_key": "d", "price": "e", "freight_value": "e"},
             "dim_orders": {"order_key": "b", "order_id": "d"}}[name]
    values = [F.expr(named.get(c, "1" if c in ("customer_key", "product_key", "seller_key") else "NULL")).cast(STAR_SCHEMAS[name][c].dataType).alias(c) for c in columns]
    store.append(name, frame.select(*values))


def test_each_refresh_equals_sums_of_all_lines(spark, scratch):
    store = TableStore(spark, scratch)
    wh.create_star_tables(store)
    store.append("dim_date", wh.build_calendar(spark))
    loads = [[(1, 1, 1, "20180105", "2.00"), (2, 1, 2, "20180105", "3.00"), (3, 2, 1, "20180106", None)],
             # A further line of a known order, one of a new order on the same day, and a new day.
             [(4, 1, 3, "20180105", "4.00"), (5, 3, 1, "20180105", "1.50"), (6, 4, 1, "20190101", "1.00")],
             [], [(7, 5, 1, "20180106", "7.25")]]
    touched = []
    for lines in loads:
        if lines:
            _append(store, "fact_order_items", lines)
            _append(store, "dim_orders", [(0, order, 0, str(order), None) for order in {line[1] for line in lines}])
        touched.append(sorted(map(tuple, s.refresh_sales_summaries(store).collect())))
        star = wh.read_star(store)
        assert sorted(map(tuple, s.stored_daily_sales(store).collect())) == sorted(map(tuple, q.daily_sales(star).collect()))
        weekly = q.weekly_sales(q.daily_sales(star))
        assert sorted(map(tuple, store.read(s.WEEKLY).collect())) == sorted(map(tuple, weekly.collect()))
    assert touched == [[("20180105", 2), ("20180106", 1)], [("20180105", 2), ("20190101", 1)], [], [("20180106", 1)]]


def test_only_new_lines_are_summed(spark, scratch):
    store = TableStore(spark, scratch)
    wh.create_star_tables(store)
    store.append("dim_date", wh.build_calendar(spark))
    _append(store, "fact_order_items", [(1, 1, 1, "20180105", "2.00")])
    _append(store, "dim_orders", [(0, 1, 0, "1", None)])
    s.refresh_sales_summaries(store)
    lines = wh.read_star(store).fact_order_items
    plan = s.sales_of_new_lines(lines, 1, 1)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(order_item_key,1)" in plan and "LessThanOrEqual(order_item_key" not in plan


def test_staged_rows_are_shown_for_all_tables_at_once(spark, scratch):
    store = TableStore(spark, scratch)
    for name in ("a", "b"):
        store.append(name, spark.range(1))
    load = TableStore(spark, scratch, "run-000001")
    load.append("a", spark.range(1, 3))
    load.replace("b", spark.range(7, 9))
    assert (store.read("a").count(), store.read("b").count()) == (1, 1)
    assert (load.read("a").count(), load.read("b").count()) == (3, 2)
    store.append("a", spark.range(50, 51))
    store.publish("run-000001")
    assert (store.read("a").count(), store.read("b").count()) == (4, 2)
    partly = TableStore(spark, scratch, "run-000002")
    partly.append("a", spark.range(4))
    partly.append("b", spark.range(4))
    store.publish("run-000002", ["b"])
    assert (store.read("a").count(), store.read("b").count()) == (4, 6)


def test_lines_of_new_orders_are_found_without_summing_them(spark, scratch, monkeypatch):
    store = TableStore(spark, scratch)
    wh.create_star_tables(store)
    _append(store, "fact_order_items", [(1, 1, 1, "20180105", "2.00"), (2, 2, 1, "20180105", "3.00")])
    lines, checked = wh.read_star(store).fact_order_items, []
    whole = type(lines).isEmpty
    monkeypatch.setattr(type(lines), "isEmpty", lambda df: checked.append(df._jdf.queryExecution().optimizedPlan().toString()) or whole(df))
    sums = s.sales_of_new_lines(lines, 1, 1).collect()
    assert [(r["date_key"], r["orders"], r["items"]) for r in sums] == [("20180105", 1, 1)]
    assert len(checked) == 1 and "Aggregate" not in checked[0]
