import datetime as dt
import os
import time
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from quarry.plans import warehouse as wh
from quarry.plans.warehouse_jobs import loaded_star
from quarry.streaming import daily_revenue, order_lines_fact
from quarry.streaming.customer_extracts import run_customer_stream
from quarry.streaming.daily_revenue import daily_totals, run_daily_revenue_stream
from quarry.streaming.line_state import smallest_line_state
from quarry.streaming.order_lines_fact import OrderLineFactLoader, run_order_line_stream

D = dt.date
CUSTOMER_COLS = ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city",
                 "customer_state", "extract_date"]


def _write(folder, name, rows, columns):
    os.makedirs(folder, exist_ok=True)
    table = pa.Table.from_pylist([dict(zip(columns, r)) for r in rows])
    pq.write_table(table, os.path.join(folder, name))
    time.sleep(1.1)  # the file source orders new files by modification time


def _geo(spark):
    return spark.createDataFrame([("01000", -10.0, -40.0, "a", "AA")],
                                 "geolocation_zip_code_prefix string, geolocation_lat double, "
                                 "geolocation_lng double, geolocation_city string, geolocation_state string")


def test_customer_stream_equals_the_batch_load_however_extracts_are_split(spark, scratch):
    inbox, root = f"{scratch}/inbox", f"{scratch}/dim"
    first, second, third = D(2017, 1, 2), D(2018, 1, 2), D(2019, 1, 2)
    row = lambda name, city, at: (name, name, "01000", city, "SP", at)
    # Both files hold rows of both extracts, the later one first.
    files = [[row("c1", "bh", second), row("c1", "sp", first)], [row("c2", "rio", second), row("c2", "rio", first), row("c3", "sp", first)]]
    _write(inbox, "part-0.parquet", files[0], CUSTOMER_COLS)
    stopped = run_customer_stream(spark, inbox, root, _geo(spark), input_ended=False)
    assert stopped.dimension().count() == 0
    _write(inbox, "part-1.parquet", files[1], CUSTOMER_COLS)
    run_customer_stream(spark, inbox, root, _geo(spark))
    # New input: one row of an extract applied before, one of a new extract.
    late, new = row("c4", "x", first), row("c2", "sp", third)
    _write(inbox, "part-2.parquet", [late, new], CUSTOMER_COLS)
    loader = run_customer_stream(spark, inbox, root, _geo(spark))
    got = sorted(tuple(r) for r in loader.dimension().select("customer_id", "start_date", "end_date", "is_current", "customer_city").collect())
    assert got == [("c1", first, second, 0, "sp"), ("c1", second, None, 1, "bh"), ("c2", first, third, 0, "rio"),
                   ("c2", third, None, 1, "sp"), ("c3", first, None, 1, "sp")]
    assert [(r["extract_date"], r["rows"]) for r in loader.rejected().collect()] == [(first, 1)]


def _split_lines(spark, data_dir, inbox):
    lines = pq.read_table(f"{data_dir}/sf0.001/order_lines.parquet")
    # Arrival order differs from key order, and restated lines land in different batches.
    os.makedirs(inbox, exist_ok=True)
    for i, start in enumerate((2, 0, 1)):
        part = lines.take(list(range(start, lines.num_rows, 3)))
        pq.write_table(part, os.path.join(inbox, f"lines-{i}.parquet"))
        time.sleep(1.1)


def test_order_line_stream_equals_batch_fact(spark, data_dir, scratch):
    src = wh.read_marketplace(spark, f"{data_dir}/sf0.001")
    wh.warehouse_full_load(spark, src, f"{scratch}/wh")
    star = wh.read_star(wh.TableStore(spark, f"{scratch}/wh"))
    inbox = f"{scratch}/lines"
    _split_lines(spark, data_dir, inbox)
    loader = run_order_line_stream(spark, inbox, f"{scratch}/stream", star.dimensions(),
                                   wh.kept_orders(src.shop_orders))
    cols = [c for c in star.fact_order_items.columns if c != "order_item_key"]
    got = loader.store.read("fact_order_items").select(*cols).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, star.fact_order_items.select(*cols).collect()))
    assert loader.store.read("fact_order_items").select("order_item_key").distinct().count() == len(got)


def test_daily_revenue_stream_equals_batch_totals(spark, data_dir, scratch):
    orders = wh.kept_orders(spark.read.parquet(f"{data_dir}/sf0.001/shop_orders.parquet"))
    inbox = f"{scratch}/lines"
    _split_lines(spark, data_dir, inbox)
    loader = run_daily_revenue_stream(spark, inbox, f"{scratch}/daily", orders)
    lines = wh.collapse_order_lines(spark.read.parquet(f"{data_dir}/sf0.001/order_lines.parquet"))
    expected = daily_totals(lines, orders).collect()
    assert sorted(map(tuple, loader.result().collect())) == sorted(map(tuple, expected))


def test_replayed_batches_are_applied_once(spark, data_dir, scratch):
    from quarry.streaming.daily_revenue import DailyRevenueLoader, purchase_dates
    orders = wh.kept_orders(spark.read.parquet(f"{data_dir}/sf0.001/shop_orders.parquet"))
    lines = spark.read.parquet(f"{data_dir}/sf0.001/order_lines.parquet")
    emitted = smallest_line_state(lines.join(purchase_dates(orders), "order_id", "inner"), ["purchase_date"])
    loader = DailyRevenueLoader(spark, f"{scratch}/daily")
    loader.process_batch(emitted, 0)
    first = sorted(map(tuple, loader.result().collect()))
    loader.process_batch(emitted, 0)
    assert sorted(map(tuple, loader.result().collect())) == first
    assert loader.store.delta_count("amounts") == 1


def test_daily_revenue_follows_replaced_and_repeated_lines(spark, scratch):
    inbox, day, later = f"{scratch}/inbox", dt.datetime(2018, 3, 1, 9), dt.datetime(2018, 5, 2, 9)
    orders = spark.createDataFrame([("o1", "delivered", day, "c"), ("o2", "delivered", later, "c"), ("o3", "created", None, "c")],
                                   "order_id string, order_status string, order_purchase_timestamp timestamp_ntz, customer_id string")

    def line(order, item, product, price):
        return {"order_id": order, "order_item_id": item, "product_id": product, "seller_id": "s", "shipping_limit_date": day,
                "price": None if price is None else Decimal(price), "freight_value": Decimal("1.00")}

    schema = pa.schema([("order_id", pa.string()), ("order_item_id", pa.int32()), ("product_id", pa.string()), ("seller_id", pa.string()),
                        ("shipping_limit_date", pa.timestamp("us")), ("price", pa.decimal128(10, 2)), ("freight_value", pa.decimal128(10, 2))])
    batches = [[line("o1", 1, "p5", "10.00"), line("o2", 1, "p1", "7.00"), line("o3", 1, "p1", "9.00")],
               [line("o1", 1, "p3", "20.00"), line("o2", 1, "p1", "7.00"), line("o2", 2, "p1", None)],   # smaller, repeated and priceless lines
               [line("o1", 1, "p4", "90.00"), line("o1", 1, "p2", "30.00"), line("o1", 1, "p1", "40.00")]]  # the smallest of several counts
    expected = [[(day.date(), 1, "11.00"), (later.date(), 1, "8.00")], [(day.date(), 1, "21.00"), (later.date(), 2, "8.00")],
                [(day.date(), 1, "41.00"), (later.date(), 2, "8.00")]]
    os.makedirs(inbox)
    for i, (rows, want) in enumerate(zip(batches, expected)):
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{inbox}/lines-{i}.parquet")
        loader = run_daily_revenue_stream(spark, inbox, f"{scratch}/daily", orders)
        assert sorted((d, n, str(r)) for d, n, r in loader.result().collect()) == want


def _in_three_files(spark, data_dir, scratch):
    source = f"{scratch}/source"
    for name in wh.SOURCE_TABLES:
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").repartition(3 if name == "order_lines" else 1).write.parquet(f"{source}/{name}.parquet")
    return source


def test_line_fact_takes_a_backlog_of_files_in_one_batch(spark, data_dir, scratch, monkeypatch):
    loaders, run = [], order_lines_fact.run_order_line_stream
    monkeypatch.setattr(order_lines_fact, "run_order_line_stream", lambda *a, **b: loaders.append(run(*a, **b)) or loaders[0])
    source = _in_three_files(spark, data_dir, scratch)
    got = order_lines_fact.stream_order_lines_job(spark, source).drop("order_item_key")
    assert loaders[0].batches.done(0) and not loaders[0].batches.done(1)
    want = loaded_star(spark, source).fact_order_items.select(*got.columns)
    assert got.exceptAll(want).isEmpty() and got.count() == want.count()


def test_daily_revenue_takes_a_backlog_of_files_in_one_batch(spark, data_dir, scratch, monkeypatch):
    loaders, run = [], daily_revenue.run_daily_revenue_stream
    monkeypatch.setattr(daily_revenue, "run_daily_revenue_stream", lambda *a, **b: loaders.append(run(*a, **b)) or loaders[0])
    source = _in_three_files(spark, data_dir, scratch)
    got = daily_revenue.stream_daily_revenue_job(spark, source).collect()
    assert loaders[0].batches.done(0) and not loaders[0].batches.done(1)
    src = wh.read_marketplace(spark, source)
    assert sorted(map(tuple, got)) == sorted(map(tuple, daily_totals(wh.collapse_order_lines(src.order_lines), wh.kept_orders(src.shop_orders)).collect()))


def test_keys_stay_distinct_when_a_batch_stops_half_way(spark, data_dir, scratch):
    src = wh.read_marketplace(spark, f"{data_dir}/sf0.001")
    wh.warehouse_full_load(spark, src, f"{scratch}/wh")
    star = wh.read_star(wh.TableStore(spark, f"{scratch}/wh"))
    loader = OrderLineFactLoader(spark, f"{scratch}/stream", star.dimensions(), wh.kept_orders(src.shop_orders))
    halves = [smallest_line_state(src.order_lines.where(F.crc32("order_id") % 2 == i)) for i in (0, 1)]
    loader.process_batch(halves[0], 0)
    mark, loader.batches.mark = loader.batches.mark, lambda *_: None  # the second batch stops before it is marked
    loader.process_batch(halves[1], 1)
    loader.batches.mark = mark
    loader.process_batch(halves[1], 1)
    fact = loader.fact()
    assert fact.count() == star.fact_order_items.count() == fact.select("order_item_key").distinct().count()
