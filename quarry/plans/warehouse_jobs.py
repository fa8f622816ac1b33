"""Warehouse jobs over a folder of raw marketplace tables: each takes (spark, source_dir).

Star queries run on a loaded star. ``loaded_star`` loads the warehouse from the source
folder into the session's shared work folder once per session and source folder, then
reads the committed star tables; since loads are idempotent, loading again would add
nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import sales_summaries
from quarry.plans import star_queries as q
from quarry.plans import warehouse as wh
from quarry.session import work_path
from quarry.sources.store import TableStore
from quarry.sources.tables import read_table, write_clustered
from quarry.sources.star_schema import STAR_SCHEMAS, columns_schema

_LOADED: dict[tuple[str, str], str] = {}


def _star_root(spark: SparkSession, source_dir: str) -> str:
    digest = hashlib.sha1(source_dir.encode("utf-8")).hexdigest()[:16]
    return work_path(spark, "star", digest)


def loaded_star_store(spark: SparkSession, source_dir: str) -> TableStore:
    """The store of the star loaded from ``source_dir`` (loaded on first use in this session)."""
    key = (spark.sparkContext.applicationId, source_dir)
    root = _LOADED.get(key)
    if root is None:
        root = _star_root(spark, source_dir)
        wh.warehouse_full_load(spark, wh.read_marketplace(spark, source_dir), root)
        _LOADED[key] = root
    return TableStore(spark, root)


def loaded_star(spark: SparkSession, source_dir: str) -> wh.Star:
    return wh.read_star(loaded_star_store(spark, source_dir))


def loaded_dimensions(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    """Some dimensions of the star; unless the whole star is loaded, only their steps run.

    A later load of the whole star takes the finished steps over.
    """
    if (spark.sparkContext.applicationId, source_dir) not in _LOADED:
        root = _star_root(spark, source_dir)
        wh.warehouse_full_load(spark, wh.read_marketplace(spark, source_dir), root, steps=list(names))
        return [TableStore(spark, root).read(name, STAR_SCHEMAS[name]) for name in names]
    return [loaded_star(spark, source_dir).table(name) for name in names]


def loaded_dimension(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One dimension of the star, loaded as ``loaded_dimensions`` does."""
    return loaded_dimensions(spark, source_dir, name)[0]


def _sources_and_dimensions(spark: SparkSession, source_dir: str) -> tuple[wh.MarketplaceSources, wh.Dimensions]:
    src = wh.read_marketplace(spark, source_dir)
    dims = loaded_star(spark, source_dir).dimensions()
    return src, dims


# ---------------------------------------------------------------- loads

def zip_coordinates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return wh.zip_coordinates(read_table(spark, source_dir, "geolocation"))


# The load jobs return the committed tables of the session's warehouse load, which
# wrote and switched snapshots, appended new rows, reported coordinate gaps and the
# fact funnel, and checked every unique, not-null and foreign key before completing.

def load_dim_customer_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return loaded_dimension(spark, source_dir, "dim_customer")


def load_dim_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return loaded_dimension(spark, source_dir, "dim_products")


def load_dim_sellers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return loaded_dimension(spark, source_dir, "dim_sellers")


def load_dim_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return loaded_dimension(spark, source_dir, "dim_orders")


def load_fact_order_items_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return loaded_star(spark, source_dir).fact_order_items


def load_fact_reviews_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return loaded_star(spark, source_dir).fact_reviews


def fact_join_funnel_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src, dims = _sources_and_dimensions(spark, source_dir)
    resolved = wh.resolve_order_lines(wh.collapse_order_lines(src.order_lines),
                                      wh.kept_orders(src.shop_orders), dims)
    return wh.fact_join_funnel(resolved)


def warehouse_full_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """A complete load into a fresh warehouse folder; returns row counts per table."""
    root = work_path(spark, "warehouse", unique=True)
    counts = wh.warehouse_full_load(spark, wh.read_marketplace(spark, source_dir), root)
    return spark.createDataFrame(counts.collect(), counts.schema)


def star_constraint_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from quarry.operators.quality import star_constraint_report
    return star_constraint_report(loaded_star(spark, source_dir))


def geolocation_coverage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from quarry.operators.quality import enrichment_coverage
    customers, sellers = loaded_dimensions(spark, source_dir, "dim_customer", "dim_sellers")
    return enrichment_coverage({"customers": customers, "sellers": sellers}, "geolocation_lat")


def customer_change_detection_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return wh.customer_change_detection(read_table(spark, source_dir, "shop_customers"))


def customer_scd1_latest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    store = TableStore(spark, work_path(spark, "customer_latest", unique=True))
    return wh.merge_customer_extracts(store, read_table(spark, source_dir, "shop_customers"))


# ---------------------------------------------------------------- star queries

def customer_version_as_of_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.customer_version_as_of(loaded_star(spark, source_dir))


def revenue_by_city_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.revenue_by_city(loaded_star(spark, source_dir))


def revenue_by_city_historical_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.revenue_by_city_historical(loaded_star(spark, source_dir))


def top_cities_recent_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.top_cities_recent(loaded_star(spark, source_dir), "2019-12-31", 30, 10)


def category_by_quarter_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.category_by_quarter(loaded_star(spark, source_dir), 2018)


def satisfaction_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.satisfaction_summary(loaded_star(spark, source_dir))


def order_spend_and_rating_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.order_spend_and_rating(loaded_star(spark, source_dir))


def drill_across_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.drill_across(loaded_star(spark, source_dir))


def daily_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.daily_sales(loaded_star(spark, source_dir))


def weekly_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.weekly_sales(q.daily_sales(loaded_star(spark, source_dir)))


def price_quartiles_approx_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.price_quartiles_approx(read_table(spark, source_dir, "order_lines"),
                                    read_table(spark, source_dir, "products"))


# ---------------------------------------------------------------- layout and ingest

def write_fact_partitions(star: wh.Star, root: str) -> DataFrame:
    """Write the item fact partitioned by month and clustered, and the review fact by order.

    Rows are range-partitioned on (date_key, product_key) and sorted within files, so
    each file covers a narrow key range and Parquet min/max statistics skip files.
    Returns one row per written month partition.
    """
    items = star.fact_order_items.withColumn("month", F.substring("date_key", 1, 6))
    write_clustered(items, f"{root}/fact_order_items", ["month"], ["date_key", "product_key"])
    write_clustered(star.fact_reviews, f"{root}/fact_reviews", [], ["order_key"])
    spark = star.fact_order_items.sparkSession
    schema = items.schema
    written = spark.read.schema(schema).parquet(f"{root}/fact_order_items")
    return written.groupBy("month").agg(
        F.count(F.lit(1)).alias("row_count"), F.min("date_key").alias("min_date_key"),
        F.max("date_key").alias("max_date_key"))


def write_fact_partitions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    root = work_path(spark, "layout", unique=True)
    return write_fact_partitions(loaded_star(spark, source_dir), root)


ORDER_LINES_SCHEMA = columns_schema(
    "order_id string, order_item_id int, product_id string, seller_id string, "
    "shipping_limit_date timestamp_ntz, price decimal(10,2), freight_value decimal(10,2)")


def quarantine_order_lines(lines: DataFrame) -> DataFrame:
    """Label each raw line 'null_key', 'duplicate' or 'clean'.

    Exact copies are counted with an aggregate over all columns, so a heavily repeated
    line collapses map-side; copies beyond the first of a group are 'duplicate'.
    """
    keys = ["order_id", "order_item_id", "product_id", "seller_id"]
    null_key = F.lit(False)
    for c in keys:
        null_key = null_key | F.col(c).isNull()
    groups = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("copies"))
    labelled = groups.select(
        "*", F.when(null_key, "null_key").otherwise("clean").alias("outcome"))
    return labelled


def ingest_order_lines(spark: SparkSession, source_dir: str, out_root: str) -> DataFrame:
    """Read lines with the declared schema; write clean rows and quarantined rows.

    Quarantined rows are written once per distinct row with ``row_count``, the number
    of input rows it stands for, so a line repeated millions of times is one record
    and never a hot task.
    """
    lines = spark.read.schema(ORDER_LINES_SCHEMA).parquet(f"{source_dir.rstrip('/')}/order_lines.parquet")
    grouped = quarantine_order_lines(lines).checkpoint(eager=True)
    clean = grouped.where(F.col("outcome") == "clean").drop("outcome", "copies")
    dups = (grouped.where((F.col("outcome") == "clean") & (F.col("copies") > 1))
            .withColumn("outcome", F.lit("duplicate"))
            .withColumn("row_count", F.col("copies") - 1).drop("copies"))
    nulls = grouped.where(F.col("outcome") == "null_key").withColumnRenamed("copies", "row_count")
    clean.write.mode("errorifexists").parquet(f"{out_root}/clean")
    dups.unionByName(nulls).write.mode("errorifexists").parquet(f"{out_root}/quarantine")
    summary = grouped.select(
        F.when(F.col("outcome") == "null_key", F.col("copies")).alias("null_key"),
        F.when(F.col("outcome") == "clean", F.lit(1)).alias("clean"),
        F.when(F.col("outcome") == "clean", F.col("copies") - 1).alias("duplicate"))
    totals = summary.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
                           for c in ["clean", "duplicate", "null_key"]])
    stacked = totals.selectExpr("stack(3, 'clean', clean, 'duplicate', duplicate, 'null_key', null_key)"
                                " as (outcome, row_count)")
    return stacked.where(F.col("row_count") > 0)


def ingest_order_lines_quarantine_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest_order_lines(spark, source_dir, work_path(spark, "ingest", unique=True))


# ---------------------------------------------------------------- restart after a stop

def warehouse_restart_after_stop(spark: SparkSession, sources: wh.MarketplaceSources, root: str,
                                 completed_steps: int = 3) -> DataFrame:
    """Stop a load part-way, leave a half-written table, restart it and verify the outcome.

    The first ``completed_steps`` load steps run and commit; the next step's output is
    then written without its commit marker, as a writer that died mid-write leaves it.
    The restarted load skips the completed steps, ignores the uncommitted folder and
    finishes. Raises if a surrogate key written before the stop changed. Returns row
    and natural-key counts per star table.
    """
    store = TableStore(spark, root)
    calendar = wh.build_calendar(spark)
    first = wh.LOAD_STEPS[:completed_steps]
    wh.warehouse_full_load(spark, sources, root, calendar=calendar, steps=first)
    # The commit folders as they stood at the stop; they are never rewritten afterwards.
    before = {name: store.live_folders(name) for name in first if _key_column(name)}
    _write_uncommitted(store, wh.LOAD_STEPS[completed_steps], sources, calendar)
    wh.warehouse_full_load(spark, sources, root, calendar=calendar)
    star = wh.read_star(store)
    for name, folders in before.items():
        cols = [*wh.NATURAL_KEYS[name], _key_column(name)]
        old = spark.read.schema(wh.STAR_SCHEMAS[name]).parquet(*folders).select(*cols)
        if old.exceptAll(star.table(name).select(*cols)).limit(1).count():
            raise AssertionError(f"surrogate keys of {name} changed across the restart")
    return wh.star_row_counts(star, natural_keys=True)


def _key_column(table: str) -> str | None:
    return {"dim_customer": "customer_key", "dim_products": "product_key", "dim_sellers": "seller_key",
            "dim_orders": "order_key", "fact_order_items": "order_item_key",
            "fact_reviews": "review_key"}.get(table)


def _write_uncommitted(store: TableStore, step: str, sources: wh.MarketplaceSources, calendar) -> None:
    """Write ``step``'s next folder the way an interrupted writer leaves it (no _SUCCESS)."""
    spark = store.spark
    path = f"{store.table_dir(step)}/v{store._next_version(step):06d}-delta"
    # Rows that no load makes: readers that took them in would show them in every count.
    partial = spark.range(3).select(*[
        (F.lit(None) if f.dataType.typeName() in ("date", "timestamp", "timestamp_ntz") else F.concat(F.lit("-9"), "id"))
        .cast(f.dataType).alias(f.name) for f in wh.STAR_SCHEMAS[step]])
    partial.write.mode("errorifexists").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(marker):
        fs.delete(marker, False)


def warehouse_restart_after_stop_job(spark: SparkSession, source_dir: str) -> DataFrame:
    root = work_path(spark, "warehouse_restart", unique=True)
    counts = warehouse_restart_after_stop(spark, wh.read_marketplace(spark, source_dir), root)
    return spark.createDataFrame(counts.collect(), counts.schema)


def sales_by_weekday_and_holiday_job(spark: SparkSession, source_dir: str) -> DataFrame:
    star = loaded_star(spark, source_dir)
    return q.sales_by_weekday_and_holiday(q.daily_sales(star), star.dim_date)


def category_ratings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.category_ratings(loaded_star(spark, source_dir))


def customer_cohort_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.customer_cohort_retention(read_table(spark, source_dir, "shop_orders"),
                                       read_table(spark, source_dir, "shop_customers"))


def warehouse_incremental_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    root = work_path(spark, "warehouse_incremental", unique=True)
    return wh.warehouse_incremental_load(spark, wh.read_marketplace(spark, source_dir), root)


def sales_summary_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored daily sales of every date that an incremental load touched, as they stood after that load."""
    root = work_path(spark, "warehouse_summaries", unique=True)
    store = TableStore(spark, root)
    schema = columns_schema("loaded_on date, full_date date, new_items bigint, orders bigint, items bigint, revenue decimal(21,2)")
    store.create("sales_refreshes", schema)
    for day in wh.incremental_loads(spark, wh.read_marketplace(spark, source_dir), root):
        touched = sales_summaries.refresh_sales_summaries(store)
        dated = touched.select(F.to_date("date_key", "yyyyMMdd").alias("full_date"), "new_items")
        after = dated.join(sales_summaries.stored_daily_sales(store), "full_date").withColumn("loaded_on", F.lit(day))
        store.append("sales_refreshes", after.select(*schema.names).coalesce(1))
    return store.read("sales_refreshes", schema)


def create_star_tables_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The declared columns of the loaded star's tables, after a second creation that must change nothing."""
    loaded_star(spark, source_dir)
    store = TableStore(spark, _star_root(spark, source_dir))
    wh.create_star_tables(store)
    return wh.star_columns(wh.read_star(store))


def seller_revenue_share_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.seller_revenue_share(loaded_star(spark, source_dir))


def delivery_delay_by_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reads only the orders and the customer extracts, not the whole star."""
    src = wh.read_marketplace(spark, source_dir)
    return q.delivery_delay_by_state(src.shop_orders, wh.load_dim_customer(None, src.shop_customers, src.geolocation).snapshot)


# ---------------------------------------------------------------- the same results as DuckDB SQL

ZIP_COORDINATES_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY geolocation_lat,
             geolocation_lng, geolocation_city, geolocation_state) AS rn,
           count(*) OVER (PARTITION BY geolocation_zip_code_prefix) AS n_rows FROM geolocation)
SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state, n_rows
FROM r WHERE rn = 1
"""

CUSTOMER_CHANGE_DETECTION_SQL = """
WITH c AS (SELECT *, row_number() OVER (PARTITION BY customer_id, extract_date ORDER BY
             customer_zip_code_prefix NULLS LAST, customer_city NULLS LAST, customer_state NULLS LAST) AS rn
           FROM shop_customers),
k AS (SELECT customer_id, extract_date, customer_city, customer_state,
        lag(extract_date) OVER w AS prev_date, lag(customer_city) OVER w AS prev_city,
        lag(customer_state) OVER w AS prev_state
      FROM c WHERE rn = 1 WINDOW w AS (PARTITION BY customer_id ORDER BY extract_date))
SELECT customer_id, extract_date,
  CASE WHEN prev_date IS NULL THEN 'new'
       WHEN customer_city IS DISTINCT FROM prev_city OR customer_state IS DISTINCT FROM prev_state THEN 'changed'
       ELSE 'unchanged' END AS change_type
FROM k
"""

LOAD_DIM_ORDERS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_status NULLS LAST,
             order_purchase_timestamp NULLS LAST, customer_id NULLS LAST) AS rn FROM shop_orders)
SELECT CAST(row_number() OVER (ORDER BY order_id) AS BIGINT) AS order_key, order_id, order_status,
       order_purchase_timestamp
FROM r WHERE rn = 1
"""

LOAD_DIM_PRODUCTS_SQL = """
WITH p AS (SELECT DISTINCT * FROM products)
SELECT CAST(row_number() OVER (ORDER BY p.product_id) AS BIGINT) AS product_key, p.product_id,
       p.product_category_name, p.product_name_lenght, p.product_description_lenght, p.product_photos_qty,
       CAST(p.product_weight_g AS DECIMAL(10,2)) AS product_weight_g,
       CAST(p.product_length_cm AS DECIMAL(10,2)) AS product_length_cm,
       CAST(p.product_height_cm AS DECIMAL(10,2)) AS product_height_cm,
       CAST(p.product_width_cm AS DECIMAL(10,2)) AS product_width_cm,
       c.product_category_name_english
FROM p LEFT JOIN category_names c ON p.product_category_name = c.product_category_name
"""

LOAD_DIM_CUSTOMER_SQL = q.STAR_SQL + """
SELECT customer_key, customer_id, customer_zip_code_prefix, customer_city, customer_state, geolocation_lat,
       geolocation_lng, geolocation_city, geolocation_state, start_date, end_date,
       CAST(CASE WHEN end_date IS NULL THEN 1 ELSE 0 END AS INT) AS is_current
FROM dim_customer
"""

LOAD_DIM_SELLERS_SQL = """
WITH geo AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY geolocation_lat,
    geolocation_lng, geolocation_city, geolocation_state) AS rn FROM geolocation) WHERE rn = 1),
s AS (SELECT DISTINCT * FROM sellers)
SELECT CAST(row_number() OVER (ORDER BY s.seller_id) AS BIGINT) AS seller_key, s.seller_id, s.seller_zip_code_prefix,
       s.seller_city, s.seller_state, CAST(g.geolocation_lat AS DECIMAL(10,8)) AS geolocation_lat,
       CAST(g.geolocation_lng AS DECIMAL(11,8)) AS geolocation_lng
FROM s LEFT JOIN geo g ON g.geolocation_zip_code_prefix = s.seller_zip_code_prefix
"""

GEOLOCATION_COVERAGE_SQL = q.STAR_SQL + """
, s AS (SELECT DISTINCT * FROM sellers)
SELECT 'customers' AS entity, count(*) AS total_rows, count(*) FILTER (WHERE geolocation_lat IS NULL)
       AS missing_coordinates FROM dim_customer
UNION ALL
SELECT 'sellers', count(*), count(*) FILTER (WHERE g.zip IS NULL)
FROM s LEFT JOIN geo g ON g.zip = s.seller_zip_code_prefix
"""

FACT_JOIN_FUNNEL_SQL = q.STAR_SQL + """
, flags AS (
  SELECT o.order_id IS NOT NULL AS ok_o,
         o.order_id IS NOT NULL AND p.product_id IS NOT NULL AS ok_p,
         o.order_id IS NOT NULL AND p.product_id IS NOT NULL AND s.seller_id IS NOT NULL AS ok_s,
         o.order_id IS NOT NULL AND p.product_id IS NOT NULL AND s.seller_id IS NOT NULL
           AND c.customer_id IS NOT NULL AS ok_c,
         o.order_id IS NOT NULL AND p.product_id IS NOT NULL AND s.seller_id IS NOT NULL
           AND c.customer_id IS NOT NULL AND cal.date_key IS NOT NULL AS ok_d
  FROM lines l
  LEFT JOIN orders_kept o ON o.order_id = l.order_id
  LEFT JOIN prods p ON p.product_id = l.product_id
  LEFT JOIN sells s ON s.seller_id = l.seller_id
  LEFT JOIN dim_customer c ON c.customer_id = o.customer_id AND c.end_date IS NULL
  LEFT JOIN calendar cal ON cal.date_key = strftime(o.order_purchase_timestamp, '%Y%m%d'))
SELECT * FROM (VALUES (1, 'start'), (2, 'orders'), (3, 'products'), (4, 'sellers'), (5, 'customers'),
                      (6, 'dates')) AS st(step, step_name)
CROSS JOIN LATERAL (SELECT CASE st.step WHEN 1 THEN count(*) WHEN 2 THEN count(*) FILTER (WHERE ok_o)
  WHEN 3 THEN count(*) FILTER (WHERE ok_p) WHEN 4 THEN count(*) FILTER (WHERE ok_s)
  WHEN 5 THEN count(*) FILTER (WHERE ok_c) ELSE count(*) FILTER (WHERE ok_d) END AS rows_remaining FROM flags)
"""

CUSTOMER_SCD1_LATEST_SQL = """
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, extract_date ORDER BY
    customer_zip_code_prefix NULLS LAST, customer_city NULLS LAST, customer_state NULLS LAST) AS rn
    FROM shop_customers) WHERE rn = 1),
l AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY extract_date DESC) AS latest,
             min(extract_date) OVER (PARTITION BY customer_id) AS first_seen FROM c)
SELECT CAST(row_number() OVER (ORDER BY first_seen, customer_id) AS BIGINT) AS customer_key, customer_id,
       customer_zip_code_prefix, customer_city, customer_state, extract_date AS last_extract_date
FROM l WHERE latest = 1
"""

_STAR_COUNTS = """
SELECT 'dim_date' AS table_name, count(*) AS row_count FROM calendar
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_products', count(*) FROM prods
UNION ALL SELECT 'dim_sellers', count(*) FROM sells
UNION ALL SELECT 'dim_orders', count(*) FROM orders_kept
UNION ALL SELECT 'fact_order_items', count(*) FROM fact
UNION ALL SELECT 'fact_reviews', count(*) FROM fact_reviews
"""

WAREHOUSE_FULL_LOAD_SQL = q.STAR_SQL + _STAR_COUNTS

WAREHOUSE_RESTART_AFTER_STOP_SQL = (q.STAR_SQL + ", counts AS (" + _STAR_COUNTS
                                    + ") SELECT table_name, row_count, row_count AS natural_key_count FROM counts")

INGEST_ORDER_LINES_QUARANTINE_SQL = """
WITH g AS (SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
                  count(*) AS copies FROM order_lines GROUP BY ALL),
o AS (
  SELECT 'null_key' AS outcome, sum(copies) AS row_count FROM g
   WHERE order_id IS NULL OR order_item_id IS NULL OR product_id IS NULL OR seller_id IS NULL
  UNION ALL
  SELECT 'clean', count(*) FROM g
   WHERE NOT (order_id IS NULL OR order_item_id IS NULL OR product_id IS NULL OR seller_id IS NULL)
  UNION ALL
  SELECT 'duplicate', sum(copies - 1) FROM g
   WHERE NOT (order_id IS NULL OR order_item_id IS NULL OR product_id IS NULL OR seller_id IS NULL))
SELECT outcome, CAST(row_count AS BIGINT) AS row_count FROM o WHERE row_count > 0
"""

WRITE_FACT_PARTITIONS_SQL = q.STAR_SQL + """
SELECT substr(date_key, 1, 6) AS month, count(*) AS row_count, min(date_key) AS min_date_key,
       max(date_key) AS max_date_key
FROM fact GROUP BY 1
"""

STREAM_DAILY_REVENUE_SQL = q.STAR_SQL + """
SELECT CAST(o.order_purchase_timestamp AS DATE) AS purchase_date, count(*) AS items,
       coalesce(sum(l.price + l.freight_value), 0) AS revenue
FROM lines l JOIN orders_kept o ON o.order_id = l.order_id
WHERE o.order_purchase_timestamp IS NOT NULL
GROUP BY 1
"""

ORDER_LINES_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, '{t}' AS data_type, count({c}) AS non_null, "
    f"count(*) - count({c}) AS null_count, count(*) AS row_count FROM order_lines"
    for i, (c, t) in enumerate([("order_id", "string"), ("order_item_id", "int"), ("product_id", "string"),
                                ("seller_id", "string"), ("shipping_limit_date", "timestamp_ntz"),
                                ("price", "decimal(10,2)"), ("freight_value", "decimal(10,2)")]))
