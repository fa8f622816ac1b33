"""Star-schema warehouse loads for the marketplace sources.

Every load is a function from the existing table (or None) and raw inputs to the rows
to add (append-only tables) or to the next snapshot (the type-2 customer dimension).
Loads are idempotent: a rerun on the same inputs adds nothing and never changes a
surrogate key. ``warehouse_full_load`` runs them in dependency order against a
``TableStore`` and can resume after being stopped at any point.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor, as_completed
from dataclasses import dataclass, replace
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quarry.functions.dates import brazil_holidays, calendar_attributes, date_key, date_spine, flag_holidays
from quarry.operators.clean import cast_columns
from quarry.operators.keys import (assign_sequence, max_key, new_rows,
                                   smallest_per_key)
from quarry.operators.quality import added_rows_constraint_report, enrichment_coverage
from quarry.operators.scd import classify_changes, latest_per_key, scd1_merge, scd2_versions
from quarry.sources.star_schema import CARRIED_IDS, NATURAL_KEYS, STAR_SCHEMAS, STAR_TABLES, create_star_tables
from quarry.sources.store import TableStore
from quarry.sources.tables import read_csv, read_table

CALENDAR_START = "2016-01-01"
CALENDAR_END = "2019-12-31"

SOURCE_TABLES = ["shop_customers", "geolocation", "category_names", "sellers", "products",
                 "shop_orders", "order_lines", "reviews"]


@dataclass
class MarketplaceSources:
    """Raw marketplace tables, as DataFrames."""
    shop_customers: DataFrame
    geolocation: DataFrame
    category_names: DataFrame
    sellers: DataFrame
    products: DataFrame
    shop_orders: DataFrame
    order_lines: DataFrame
    reviews: DataFrame


def read_marketplace(spark: SparkSession, root: str) -> MarketplaceSources:
    return MarketplaceSources(**{name: read_table(spark, root, name) for name in SOURCE_TABLES})


#: Columns of the source files that are not text.
SOURCE_TYPES = {
    "shop_customers": {"extract_date": "date"},
    "geolocation": {"geolocation_lat": "double", "geolocation_lng": "double"},
    "category_names": {},
    "sellers": {},
    "products": {"product_name_lenght": "int", "product_description_lenght": "int", "product_photos_qty": "int", "product_weight_g": "double",
                 "product_length_cm": "double", "product_height_cm": "double", "product_width_cm": "double"},
    "shop_orders": {"order_purchase_timestamp": "timestamp_ntz", "order_approved_at": "timestamp_ntz",
                    "order_delivered_customer_date": "timestamp_ntz", "order_estimated_delivery_date": "timestamp_ntz"},
    "order_lines": {"order_item_id": "int", "shipping_limit_date": "timestamp_ntz", "price": "decimal(10,2)", "freight_value": "decimal(10,2)"},
    "reviews": {"review_score": "int", "review_creation_date": "timestamp_ntz", "review_answer_timestamp": "timestamp_ntz"},
}


def read_marketplace_csv(spark: SparkSession, root: str) -> MarketplaceSources:
    """The sources from comma-separated files, ``<name>.csv`` each, a file or a folder of files.

    Zip prefixes and other codes stay text. Only reviews may hold line breaks; the other files
    are split among tasks.
    """
    read = lambda name: cast_columns(read_csv(spark, f"{root.rstrip('/')}/{name}.csv", multi_line=name == "reviews"), SOURCE_TYPES[name])
    return MarketplaceSources(**{name: read(name) for name in SOURCE_TABLES})


def conform(df: DataFrame, table: str) -> DataFrame:
    """Cast and order columns to the star table's declared schema."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STAR_SCHEMAS[table].fields])


# ---------------------------------------------------------------- lookups

def zip_coordinates(geolocation: DataFrame) -> DataFrame:
    """One row per zip prefix: the smallest (lat, lng, city, state) row and the zip's row count."""
    geo = geolocation.select("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
                             "geolocation_city", "geolocation_state")
    return smallest_per_key(
        geo, ["geolocation_zip_code_prefix"],
        ["geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state"],
        extra_aggs={"n_rows": F.count(F.lit(1))})


def _coordinates_lookup(geolocation: DataFrame) -> DataFrame:
    return zip_coordinates(geolocation).drop("n_rows")


# ---------------------------------------------------------------- dim_date

def build_calendar(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END,
                   holidays: DataFrame | None = None) -> DataFrame:
    """Calendar rows from start to end with the 11 dimension columns."""
    days = date_spine(spark, start, end)
    if holidays is None:
        holidays = brazil_holidays(spark, int(str(start)[:4]), int(str(end)[:4]))
    return conform(flag_holidays(calendar_attributes(days), holidays), "dim_date")


def load_dim_date(existing: DataFrame | None, calendar: DataFrame) -> DataFrame:
    """Calendar days not yet in the dimension."""
    return new_rows(calendar, existing, ["full_date"])


# ---------------------------------------------------------------- dim_customer

CUSTOMER_TRACKED = ["customer_city", "customer_state"]


def collapse_customer_extracts(shop_customers: DataFrame) -> DataFrame:
    """One row per (customer_id, extract_date): the smallest by (zip, city, state), nulls last."""
    rows = shop_customers.select("customer_id", "extract_date", "customer_zip_code_prefix",
                                 "customer_city", "customer_state")
    return smallest_per_key(rows, ["customer_id", "extract_date"],
                            ["customer_zip_code_prefix", "customer_city", "customer_state"])


def applied_through(existing: DataFrame | None):
    """Latest extract date already reflected in a type-2 customer dimension."""
    if existing is None:
        return None
    row = existing.agg(F.greatest(F.max("start_date"), F.max("end_date")).alias("d")).first()
    return row["d"] if row else None


def customer_change_detection(shop_customers: DataFrame) -> DataFrame:
    """Each (customer_id, extract_date) classed new, changed or unchanged, from an empty start."""
    collapsed = collapse_customer_extracts(shop_customers)
    return classify_changes(None, collapsed, "customer_id", "extract_date", CUSTOMER_TRACKED).select(
        "customer_id", "extract_date", "change_type")


@dataclass
class CustomerLoad:
    snapshot: DataFrame
    added: DataFrame


def with_customer_coordinates(versions: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Versions with the coordinates, city and state of their exact zip text."""
    geo = _coordinates_lookup(geolocation).withColumnRenamed("geolocation_zip_code_prefix", "customer_zip_code_prefix")
    return versions.join(geo, "customer_zip_code_prefix", "left")


def load_dim_customer(existing: DataFrame | None, shop_customers: DataFrame,
                      geolocation: DataFrame, through=None) -> CustomerLoad:
    """Next type-2 snapshot of dim_customer after applying the extracts in date order.

    A row dated on or before the start of its customer's latest version is reflected
    already and skipped, so a rerun adds nothing, while a customer who turns up late in an
    extract applied before is still added. ``through`` skips whole extracts up to its date.
    """
    collapsed = collapse_customer_extracts(shop_customers)
    if through is not None:
        collapsed = collapsed.where(F.col("extract_date") > F.lit(through))
    elif existing is not None:
        latest = existing.groupBy("customer_id").agg(F.max("start_date").alias("_latest"))
        collapsed = (collapsed.join(latest, "customer_id", "left")
                     .where(F.col("_latest").isNull() | (F.col("extract_date") > F.col("_latest"))).drop("_latest"))
    kept, opened = scd2_versions(
        existing, collapsed, "customer_id", "extract_date", CUSTOMER_TRACKED,
        carried=["customer_zip_code_prefix", "customer_city", "customer_state"])
    enriched = with_customer_coordinates(opened, geolocation)
    start = max_key(existing, "customer_key")
    keyed = assign_sequence(enriched, ["start_date", "customer_id"], start, "customer_key")
    added = conform(keyed, "dim_customer")
    snapshot = added if kept is None else conform(kept, "dim_customer").unionByName(added)
    return CustomerLoad(snapshot=snapshot, added=added)


def customer_scd1_latest(existing: DataFrame | None, shop_customers: DataFrame) -> DataFrame:
    """Type-1 customer dimension: latest extract values, key kept from first appearance."""
    collapsed = collapse_customer_extracts(shop_customers)
    values = ["customer_zip_code_prefix", "customer_city", "customer_state"]
    latest = latest_per_key(collapsed, "customer_id", "extract_date", values)
    if existing is not None:
        # Only extracts later than the dimension's own date overwrite a row.
        latest = latest.join(existing.select("customer_id", F.col("last_extract_date").alias("_seen")),
                             "customer_id", "left").where(
            F.col("_seen").isNull() | (F.col("last_extract_date") > F.col("_seen"))).drop("_seen")
    updated, fresh = scd1_merge(existing, latest, "customer_id", values, "last_extract_date")
    start = max_key(existing, "customer_key")
    keyed = assign_sequence(fresh, ["first_seen", "customer_id"], start, "customer_key")
    cols = ["customer_key", "customer_id", *values, "last_extract_date"]
    keyed = keyed.select(*cols)
    return keyed if updated is None else updated.select(*cols).unionByName(keyed)


def merge_customer_extracts(store: TableStore, shop_customers: DataFrame) -> DataFrame:
    """Merge every extract into the stored type-1 dimension, in date order; merging one again changes nothing."""
    for (day,) in sorted(shop_customers.select("extract_date").distinct().collect(), key=lambda r: str(r[0] or "")):
        existing = store.read("customer_latest") if store.exists("customer_latest") else None
        extract = shop_customers.where(F.col("extract_date").eqNullSafe(F.lit(day)))
        store.replace("customer_latest", customer_scd1_latest(existing, extract))
    return store.read("customer_latest")


# ---------------------------------------------------------------- products, sellers, orders

def load_dim_products(existing: DataFrame | None, products: DataFrame,
                      category_names: DataFrame) -> DataFrame:
    """Products not yet loaded, with the English category name and typed measures."""
    distinct = smallest_per_key(products, ["product_id"], [])
    names = category_names.select("product_category_name", "product_category_name_english")
    fresh = new_rows(distinct, existing, ["product_id"]).join(names, "product_category_name", "left")
    keyed = assign_sequence(fresh, ["product_id"], max_key(existing, "product_key"), "product_key")
    return conform(keyed, "dim_products")


def load_dim_sellers(existing: DataFrame | None, sellers: DataFrame,
                     geolocation: DataFrame) -> DataFrame:
    """Sellers not yet loaded, with coordinates of their exact zip text."""
    distinct = smallest_per_key(sellers, ["seller_id"], [])
    geo = _coordinates_lookup(geolocation).select(
        F.col("geolocation_zip_code_prefix").alias("seller_zip_code_prefix"),
        "geolocation_lat", "geolocation_lng")
    fresh = new_rows(distinct, existing, ["seller_id"]).join(geo, "seller_zip_code_prefix", "left")
    keyed = assign_sequence(fresh, ["seller_id"], max_key(existing, "seller_key"), "seller_key")
    return conform(keyed, "dim_sellers")


def kept_orders(shop_orders: DataFrame) -> DataFrame:
    """One row per order_id: the smallest by (status, purchase time, customer_id), nulls last."""
    rows = shop_orders.select("order_id", "order_status", "order_purchase_timestamp", "customer_id")
    return smallest_per_key(rows, ["order_id"],
                            ["order_status", "order_purchase_timestamp", "customer_id"])


def load_dim_orders(existing: DataFrame | None, shop_orders: DataFrame) -> DataFrame:
    """Orders not yet loaded (insert-only: a loaded order's status never changes)."""
    fresh = new_rows(kept_orders(shop_orders).drop("customer_id"), existing, ["order_id"])
    keyed = assign_sequence(fresh, ["order_id"], max_key(existing, "order_key"), "order_key")
    return conform(keyed, "dim_orders")


# ---------------------------------------------------------------- facts

LINE_ORDER = ["product_id", "seller_id", "shipping_limit_date", "price", "freight_value"]


def collapse_order_lines(order_lines: DataFrame) -> DataFrame:
    """One line per (order_id, order_item_id): the smallest by LINE_ORDER, nulls last."""
    rows = order_lines.select("order_id", "order_item_id", *LINE_ORDER)
    return smallest_per_key(rows, ["order_id", "order_item_id"], LINE_ORDER)


@dataclass
class Dimensions:
    dim_date: DataFrame
    dim_customer: DataFrame
    dim_products: DataFrame
    dim_sellers: DataFrame
    dim_orders: DataFrame


def resolve_order_lines(lines: DataFrame, orders_kept: DataFrame, dims: Dimensions) -> DataFrame:
    """Collapsed lines with every lookup result and a match flag per lookup step.

    Lookups are left joins so that one plan yields both the kept lines and the funnel.
    The calendar and seller lookups are bounded and broadcast after a size check; the
    order, product and customer lookups shuffle on their keys (AQE splits skewed keys).
    """
    orders = (dims.dim_orders.select("order_id", "order_key")
              .join(orders_kept.select("order_id", "customer_id", "order_purchase_timestamp"),
                    "order_id", "left"))
    products = dims.dim_products.select("product_id", "product_key")
    sellers = dims.dim_sellers.select("seller_id", "seller_key")
    customers = dims.dim_customer.where(F.col("is_current") == 1).select("customer_id", "customer_key")
    dates = F.broadcast(dims.dim_date.select(F.col("date_key").alias("_cal_key")))
    # What an order adds to its lines comes after the lookups that do not need it, so these exchange less.
    resolved = (lines.join(products, "product_id", "left")
                .join(sellers, "seller_id", "left")
                .join(orders, "order_id", "left")
                .join(customers, "customer_id", "left")
                .withColumn("date_key", date_key("order_purchase_timestamp"))
                .join(dates, F.col("date_key") == F.col("_cal_key"), "left"))
    ok_orders = F.col("order_key").isNotNull()
    ok_products = ok_orders & F.col("product_key").isNotNull()
    ok_sellers = ok_products & F.col("seller_key").isNotNull()
    ok_customers = ok_sellers & F.col("customer_key").isNotNull()
    ok_dates = ok_customers & F.col("_cal_key").isNotNull()
    return resolved.select(
        "*", ok_orders.alias("_ok_orders"), ok_products.alias("_ok_products"),
        ok_sellers.alias("_ok_sellers"), ok_customers.alias("_ok_customers"),
        ok_dates.alias("_ok_dates")).drop("_cal_key")


FUNNEL_STEPS = ["start", "orders", "products", "sellers", "customers", "dates"]


def fact_join_funnel(resolved: DataFrame) -> DataFrame:
    """Lines remaining after each lookup step, from one aggregate over the resolved lines."""
    counts = resolved.agg(
        F.count(F.lit(1)).alias("start"),
        *[F.count_if(F.col(f"_ok_{s}")).alias(s) for s in FUNNEL_STEPS[1:]])
    stack = ", ".join(f"{i + 1}, '{s}', `{s}`" for i, s in enumerate(FUNNEL_STEPS))
    return counts.selectExpr(f"stack({len(FUNNEL_STEPS)}, {stack}) as (step, step_name, rows_remaining)")


def _given_columns(table: str, key: str) -> list[str]:
    """The columns of a star table that its rows have before they get their surrogate key."""
    return [name for name in STAR_SCHEMAS[table].names if name != key]


def load_fact_order_items(existing: DataFrame | None, resolved: DataFrame, all_new: bool = False) -> DataFrame:
    """Resolved lines passing every lookup and not yet in the fact, with new keys.

    ``all_new`` tells that ``resolved`` is persisted and holds no line of the fact.
    """
    kept = resolved.where(F.col("_ok_dates")).select(*_given_columns("fact_order_items", "order_item_key"))
    fresh = kept if all_new else new_rows(kept, existing, ["order_key", "order_item_id"])
    # Fact keys need only be unique, so the new lines are numbered without a global sort.
    keyed = assign_sequence(fresh, None, max_key(existing, "order_item_key"), "order_item_key", stable=all_new)
    return conform(keyed, "fact_order_items")


REVIEW_ORDER = ["order_id", "review_score", "review_comment_title", "review_comment_message",
                "review_creation_date", "review_answer_timestamp"]


def load_fact_reviews(existing: DataFrame | None, reviews: DataFrame, dim_orders: DataFrame) -> DataFrame:
    """Reviews not yet loaded whose order is in dim_orders, one row per review_id."""
    rows = reviews.select("review_id", *REVIEW_ORDER)
    if existing is not None:
        rows = rows.join(existing.select("review_id"), "review_id", "left_anti")
    collapsed = smallest_per_key(rows, ["review_id"], REVIEW_ORDER)
    resolved = (collapsed.join(dim_orders.select("order_id", "order_key"), "order_id", "inner")
                .select(*_given_columns("fact_reviews", "review_key")))
    keyed = assign_sequence(resolved, None, max_key(existing, "review_key"), "review_key")
    return conform(keyed, "fact_reviews")


# ---------------------------------------------------------------- the full load

class LoadProgress:
    """Run markers: which steps of the current load run have completed.

    An unfinished run is taken up again only for the ``inputs`` it began with; other inputs
    start a new run, whose steps all read them.
    """

    def __init__(self, store: TableStore, inputs: str):
        self.store = store
        self.base = f"{store.root}/_load_runs"
        runs = sorted(int(n[4:]) for n in store.fs.list_names(self.base) if n.startswith("run-"))
        last = runs[-1] if runs else 0
        self.run = f"run-{last:06d}"
        noted = f"{self.base}/{self.run}/inputs.json"
        if (not last or store.fs.exists(f"{self.base}/{self.run}/_COMPLETE")
                or not store.fs.exists(noted) or store.fs.read_text(noted) != inputs):
            self.run = f"run-{last + 1:06d}"
            store.fs.mkdirs(f"{self.base}/{self.run}")
            store.fs.touch(f"{self.base}/{self.run}/inputs.json", inputs)

    def done(self, step: str) -> bool:
        return self.store.fs.exists(f"{self.base}/{self.run}/{step}.done")

    def mark(self, step: str) -> None:
        self.store.fs.touch(f"{self.base}/{self.run}/{step}.done")

    def complete(self) -> None:
        self.store.fs.touch(f"{self.base}/{self.run}/_COMPLETE")

    def starting_folders(self, tables: list[str]) -> dict[str, list[str]]:
        """Committed folders of each table when this run began (kept across a restart)."""
        path = f"{self.base}/{self.run}/starting_folders.json"
        if self.store.fs.exists(path):
            return json.loads(self.store.fs.read_text(path))
        folders = {t: self.store.live_folders(t) for t in tables}
        self.store.fs.touch(path, json.dumps(folders))
        return folders


@dataclass
class Star:
    """The seven star tables as DataFrames."""
    dim_date: DataFrame
    dim_customer: DataFrame
    dim_products: DataFrame
    dim_sellers: DataFrame
    dim_orders: DataFrame
    fact_order_items: DataFrame
    fact_reviews: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def dimensions(self) -> Dimensions:
        return Dimensions(self.dim_date, self.dim_customer, self.dim_products,
                          self.dim_sellers, self.dim_orders)


def read_star(store: TableStore) -> Star:
    return Star(**{name: store.read(name, STAR_SCHEMAS[name]) for name in STAR_TABLES})


LOAD_STEPS = ["dim_date", "dim_customer", "dim_products", "dim_sellers", "dim_orders",
              "fact_order_items", "fact_reviews"]
# Steps within a stage only read tables of earlier stages, so they run as concurrent jobs.
LOAD_STAGES = [["dim_date", "dim_customer", "dim_products", "dim_sellers", "dim_orders"],
               ["fact_order_items", "fact_reviews"]]


def run_load_step(step: str, store: TableStore, src: MarketplaceSources,
                  calendar: DataFrame) -> None:
    """Run one load step against the store's committed tables and commit its output."""
    def current(name):
        """The table's rows, or None before its first ones: then nothing is looked up in it."""
        table = store.read(name, STAR_SCHEMAS[name])
        return None if table.isEmpty() else table

    if step == "dim_date":
        store.append("dim_date", load_dim_date(current("dim_date"), calendar))
    elif step == "dim_customer":
        result = load_dim_customer(current("dim_customer"), src.shop_customers, src.geolocation)
        store.replace("dim_customer", result.snapshot)
    elif step == "dim_products":
        store.append("dim_products", load_dim_products(current("dim_products"), src.products,
                                                       src.category_names))
    elif step == "dim_sellers":
        store.append("dim_sellers", load_dim_sellers(current("dim_sellers"), src.sellers, src.geolocation))
    elif step == "dim_orders":
        store.append("dim_orders", load_dim_orders(current("dim_orders"), src.shop_orders))
    elif step == "fact_order_items":
        dims, fact = read_star(store).dimensions(), current("fact_order_items")
        line = ["order_id", "order_item_id"]
        # Loaded lines leave before the lookups, so these cost what the load brings.
        loaded = 0 if fact is None else src.order_lines.select(*line).join(fact.select(*line), line, "left_semi").distinct().count()
        resolved = resolve_order_lines(collapse_order_lines(new_rows(src.order_lines, fact, line)).drop("shipping_limit_date"),
                                       kept_orders(src.shop_orders), dims)
        # The funnel and the load both read the resolved lines; keep them rather than
        # running the lookups twice (lost blocks are recomputed from the same plan).
        resolved = resolved.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # Lines loaded earlier have passed every lookup.
            funnel = fact_join_funnel(resolved).withColumn("rows_remaining", F.col("rows_remaining") + loaded)
            store.replace("report_fact_join_funnel", funnel.coalesce(1))
            # Rows sorted by date within files keep row-group date ranges narrow for pruning.
            added = load_fact_order_items(fact, resolved, all_new=True)
            store.append("fact_order_items", added.sortWithinPartitions("date_key", "product_key"))
        finally:
            resolved.unpersist()
    elif step == "fact_reviews":
        store.append("fact_reviews", load_fact_reviews(current("fact_reviews"), src.reviews,
                                                       store.read("dim_orders", STAR_SCHEMAS["dim_orders"])))
    else:
        raise ValueError(f"unknown load step {step}")


class ConstraintViolation(RuntimeError):
    pass


def describe_inputs(store: TableStore, sources: MarketplaceSources, batch: str = "") -> str:
    """What tells one load's inputs from another's: the files of every source table, and their folders' sizes and times.

    Tables without files are told apart by their row counts, parts of the same files by ``batch``.
    """
    described: dict[str, object] = {"batch": batch} if batch else {}
    for name, df in sorted(vars(sources).items()):
        if df is not None:
            files = sorted(df.inputFiles())
            folders = sorted({f if f.count("/") < 2 else f.rsplit("/", 1)[0] for f in files})
            seen = files + [store.fs.describe(folder) for folder in folders]
            described[name] = hashlib.sha256("\n".join(seen).encode()).hexdigest() if files else df.count()
    return json.dumps(described)


def warehouse_full_load(spark: SparkSession, sources: MarketplaceSources, root: str,
                        calendar: DataFrame | None = None, validate: bool = True,
                        steps: list[str] | None = None, batch: str = "",
                        origin: MarketplaceSources | None = None) -> DataFrame:
    """Create missing star tables, load dimensions then facts, validate, publish, and report.

    Steps already completed by an interrupted earlier run are skipped; steps are
    idempotent, so rerunning a step that was stopped mid-write adds nothing twice. The
    dimension loads run as concurrent Spark jobs, then the two fact loads.
    New rows are staged: readers see those of all tables at once, after they were checked. If
    they violate a constraint they are never shown and the run is closed.
    ``steps`` limits the run to some of the steps, whose rows are checked and shown too; the run
    then stays open, and the next load takes up the other steps. ``batch`` names the part of the
    sources that this load brings, where several loads read the same files. ``origin`` are the
    sources that the given ones were copied from: an unfinished run is known by those.
    Returns one row per star table with its row count.
    """
    store = TableStore(spark, root)
    create_star_tables(store)
    progress = LoadProgress(store, describe_inputs(store, origin or sources, batch))
    before = progress.starting_folders(STAR_TABLES)
    staged = TableStore(spark, root, progress.run)
    calendar = calendar if calendar is not None else build_calendar(spark)
    todo = LOAD_STEPS if steps is None else [s for s in LOAD_STEPS if s in steps]
    for stage in LOAD_STAGES:
        pending = [s for s in stage if s in todo and not progress.done(s)]
        if not pending:
            continue
        with ThreadPoolExecutor(max_workers=len(pending)) as pool:
            running = {pool.submit(run_load_step, s, staged, sources, calendar): s for s in pending}
            for done in as_completed(running):
                done.result()
                progress.mark(running[done])
    star = read_star(staged)
    coverage = enrichment_coverage(
        {"customers": star.dim_customer, "sellers": star.dim_sellers}, "geolocation_lat")
    store.replace("report_coordinate_gaps", coverage.coalesce(1))
    if validate:
        report = load_constraint_report(spark, staged, star, before)
        store.replace("report_constraints", report.coalesce(1))
        bad = store.read("report_constraints").where(F.col("violations") > 0).limit(20).collect()
        if bad:
            progress.complete()
            raise ConstraintViolation(f"star constraints violated: {bad}")
    if all(map(progress.done, LOAD_STEPS)):
        store.publish(progress.run)
        progress.complete()
    else:
        store.publish(progress.run, [s for s in LOAD_STEPS if progress.done(s)])
    return star_row_counts(star)


def load_constraint_report(spark: SparkSession, store: TableStore, star: Star,
                           before: dict[str, list[str]]) -> DataFrame:
    """Constraints checked for what this load changed.

    Append-only tables are checked on the rows the load appended (against the rows they
    already had); a table whose snapshot was replaced, or that was empty, is checked whole. So a daily load
    costs in proportion to its new rows, not to the whole history.
    """
    previous, added, full = {}, {}, []
    for name in STAR_TABLES:
        now = store.live_folders(name)
        old = before.get(name, [])
        if any(f.endswith("-full") for f in now if f not in old) or not set(old) <= set(now):
            full.append(name)
            continue
        new = [f for f in now if f not in old]
        if not new:
            continue
        schema = STAR_SCHEMAS[name]
        earlier = spark.read.schema(schema).parquet(*old) if old else None
        if earlier is None or earlier.isEmpty():
            full.append(name)
            continue
        added[name], previous[name] = spark.read.schema(schema).parquet(*new), earlier
    return added_rows_constraint_report(star, previous, added, full)


def arrivals(shop_orders: DataFrame, days: list) -> DataFrame:
    """Each order with the day of the load that it arrives for: the first later than its purchase, else the last."""
    bought = F.to_date("order_purchase_timestamp")
    first = F.coalesce(*[F.when(bought < F.lit(day), F.lit(day)) for day in days], F.lit(days[-1] if days else None).cast("date"))
    return kept_orders(shop_orders).select("order_id", first.alias("arrives"))


def incremental_loads(spark: SparkSession, sources: MarketplaceSources, root: str) -> Iterator[dt.date]:
    """Load the star once per customer extract, each time with the orders that have arrived by then.

    Yields the day of each load when its rows are shown. Without any extract nothing is loaded.
    The tables that grow are copied once with the day that each row arrives for; every load
    reads its part of these copies, without looking its orders up again.
    """
    store = TableStore(spark, root)
    create_star_tables(store)
    days = sorted(r[0] for r in sources.shop_customers.select("extract_date").distinct().collect() if r[0])
    if not days:
        return
    arriving = arrivals(sources.shop_orders, days).checkpoint(eager=True)
    growing = ("shop_orders", "order_lines", "reviews")
    for name in growing:
        store.replace(f"arriving_{name}", getattr(sources, name).join(arriving, "order_id"))
    calendar = build_calendar(spark)
    for day in days:
        so_far = {name: store.read(f"arriving_{name}").where(F.col("arrives") <= F.lit(day)).drop("arrives") for name in growing}
        extract = sources.shop_customers.where(F.col("extract_date") == F.lit(day))
        warehouse_full_load(spark, replace(sources, shop_customers=extract, **so_far), root, calendar=calendar, batch=str(day), origin=sources)
        yield day


def warehouse_incremental_load(spark: SparkSession, sources: MarketplaceSources, root: str) -> DataFrame:
    """Run all incremental loads and tell which of them brought each line.

    A fact line keeps the customer version that was current when it was loaded. Returns each
    line with the day of its load (``loaded_on``) and that version's start and city.
    """
    store, loaded_on, last_key = TableStore(spark, root), F.lit(None).cast("date"), 0
    for day in incremental_loads(spark, sources, root):
        # Keys grow from load to load, so those above the last load's largest are new.
        loaded_on = F.when(F.col("order_item_key") > last_key, F.lit(day)).otherwise(loaded_on)
        last_key = max_key(read_star(store).fact_order_items, "order_item_key")
    star = read_star(store)
    versions = star.dim_customer.select("customer_key", F.col("start_date").alias("version_start_date"), "customer_city")
    return star.fact_order_items.join(versions, "customer_key").select(
        "order_id", "order_item_id", loaded_on.alias("loaded_on"), "version_start_date", "customer_city")


def star_columns(star: Star) -> DataFrame:
    """Every declared column of the star tables with its position, type and nullability, and the table's row count.

    The source ids that facts carry for their readers are not part of the star's declaration.
    """
    rows = [(name, f.name, at, f.dataType.simpleString(), f.nullable) for name in STAR_TABLES
            for at, f in enumerate((f for f in STAR_SCHEMAS[name].fields if f.name not in CARRIED_IDS.get(name, ())), 1)]
    columns = star.dim_date.sparkSession.createDataFrame(
        rows, "table_name string, column_name string, position int, data_type string, nullable boolean")
    return columns.join(star_row_counts(star), "table_name")


def star_contents(star: Star) -> DataFrame:
    """Non-null values, distinct values and characters of every column except surrogate keys, to compare two stars."""
    parts = []
    for name in STAR_TABLES[1:]:
        fields = [f for f in STAR_SCHEMAS[name].fields if not f.name.endswith("_key") and f.name not in CARRIED_IDS.get(name, ())]
        counts = [F.struct(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"), F.count(f.name).alias("non_null"), F.count_distinct(f.name).alias("distinct_values"),
                           (F.coalesce(F.sum(F.length(f.name)), F.lit(0)) if f.dataType == StringType() else F.lit(None)).cast("long").alias("characters")) for f in fields]
        parts.append(star.table(name).agg(F.array(*counts).alias("columns")))
    return reduce(DataFrame.unionByName, parts).select(F.inline("columns"))


def star_row_counts(star: Star, natural_keys: bool = False) -> DataFrame:
    """Row count (and optionally distinct natural keys) per star table."""
    parts = []
    for name in STAR_TABLES:
        df = star.table(name)
        aggs = [F.count(F.lit(1)).alias("row_count")]
        if natural_keys:
            aggs.append(F.count_distinct(*[F.col(c) for c in NATURAL_KEYS[name]]).alias("natural_key_count"))
        parts.append(df.agg(*aggs).select(F.lit(name).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
