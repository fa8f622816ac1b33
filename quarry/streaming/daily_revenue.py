"""Daily item counts and revenue by purchase date from a stream of order lines.

Lines arrive in any event-time order, some months late, and every line counts, so no
watermark drops state: the smallest line per (order, item) is kept in Structured
Streaming state (a stream-static join supplies each line's purchase date first). A new
line is added to its day's totals. Only for a line that replaces another is the old
amount looked up, in an append-only log of amounts, and only in the files that may hold its
date. The daily table holds one row per calendar day, so rewriting it stays small however
long the history grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import warehouse as wh
from quarry.plans.warehouse_jobs import ORDER_LINES_SCHEMA
from quarry.session import work_path
from quarry.sources.star_schema import columns_schema
from quarry.sources.store import TableStore
from quarry.streaming.batches import BatchLog, file_stream, state_on_disk
from quarry.streaming.line_state import LINE_KEYS, smallest_line_state, unpack_lines

AMOUNT_SCHEMA = columns_schema("order_id string, order_item_id int, purchase_date date, amount decimal(11,2), batch_id bigint")
DAILY_SCHEMA = columns_schema("purchase_date date, items bigint, revenue decimal(21,2)")
# The daily table also tells the last batch that it includes.
STORED_SCHEMA = columns_schema("purchase_date date, items bigint, revenue decimal(21,2), batch_id bigint")


def purchase_dates(orders_kept: DataFrame) -> DataFrame:
    return orders_kept.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", F.to_date("order_purchase_timestamp").alias("purchase_date"))


def totals_by_date(dated_lines: DataFrame) -> DataFrame:
    """Lines and revenue (price + freight where both are known, else 0) per purchase date."""
    return dated_lines.groupBy("purchase_date").agg(
        F.count(F.lit(1)).alias("items"),
        F.coalesce(F.sum(F.col("price") + F.col("freight_value")),
                   F.lit(0).cast("decimal(21,2)")).cast("decimal(21,2)").alias("revenue"))


def daily_totals(lines: DataFrame, orders_kept: DataFrame) -> DataFrame:
    """Per purchase date: lines of orders with a purchase time, and their revenue."""
    return totals_by_date(lines.join(purchase_dates(orders_kept), "order_id", "inner"))


class DailyRevenueLoader:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = TableStore(spark, root)
        self.batches = BatchLog(self.store, "daily_revenue")
        self.store.create("amounts", AMOUNT_SCHEMA)
        self.store.create("daily_revenue", STORED_SCHEMA)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Add one micro-batch to the daily totals; a batch that they include already is skipped."""
        if self.batches.done(batch_id):
            return
        amount = F.coalesce(F.col("price") + F.col("freight_value"), F.lit(0)).cast("decimal(11,2)")
        touched = unpack_lines(batch, ["purchase_date"]).select(
            *LINE_KEYS, "purchase_date", amount.alias("amount"), F.lit(batch_id).cast("long").alias("batch_id"), "is_new").checkpoint(eager=True)
        daily = self.store.read("daily_revenue", STORED_SCHEMA)
        included = daily.agg(F.max("batch_id")).first()[0]
        if included is None or included < batch_id:
            self.store.append("amounts", touched.drop("is_new").sortWithinPartitions("purchase_date"))
            self._add(daily, touched, batch_id)
        self.batches.mark(batch_id)

    def _add(self, daily: DataFrame, touched: DataFrame, batch_id: int) -> None:
        changes = touched.select("purchase_date", F.col("is_new").cast("long").alias("items"), F.col("amount").alias("revenue"))
        replaced = touched.where("NOT is_new").select(*LINE_KEYS, "purchase_date")
        first, last = replaced.agg(F.min("purchase_date"), F.max("purchase_date")).first()
        if first:
            before = (self.store.read("amounts", AMOUNT_SCHEMA)
                      .where(F.col("purchase_date").between(first, last) & (F.col("batch_id") < batch_id))
                      .join(replaced, [*LINE_KEYS, "purchase_date"], "left_semi")
                      .groupBy(*LINE_KEYS, "purchase_date").agg(F.max_by("amount", "batch_id").alias("amount")))
            changes = changes.unionByName(before.select("purchase_date", F.lit(0).cast("long").alias("items"), (-F.col("amount")).alias("revenue")))
        totals = daily.drop("batch_id").unionByName(changes).groupBy("purchase_date").agg(
            F.sum("items").alias("items"), F.sum("revenue").cast("decimal(21,2)").alias("revenue"))
        self.store.replace("daily_revenue", totals.withColumn("batch_id", F.lit(batch_id).cast("long")).coalesce(1))

    def result(self) -> DataFrame:
        return self.store.read("daily_revenue", STORED_SCHEMA).select(*DAILY_SCHEMA.fieldNames())


def run_daily_revenue_stream(spark: SparkSession, input_path: str, root: str, orders_kept: DataFrame,
                             files_per_batch: int | None = 1) -> DailyRevenueLoader:
    """Consume every available file under ``input_path``; ``files_per_batch`` None suits a backlog of many files."""
    loader = DailyRevenueLoader(spark, root)
    # Orders are reduced to their purchase dates once, not in every batch.
    lookup_bytes = loader.store.fs.size(loader.store.replace("purchase_dates", purchase_dates(orders_kept)))
    lines = file_stream(spark, ORDER_LINES_SCHEMA, input_path, files_per_batch, lookup_bytes)
    dated = lines.join(loader.store.read("purchase_dates"), "order_id", "inner")
    state = smallest_line_state(dated, ["purchase_date"])
    with state_on_disk(spark):
        query = (state.writeStream.outputMode("update").foreachBatch(loader.process_batch)
                 .option("checkpointLocation", f"{root}/_stream_checkpoint")
                 .trigger(availableNow=True).start())
    query.awaitTermination()
    return loader


def stream_daily_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    orders = spark.read.parquet(f"{source_dir.rstrip('/')}/shop_orders.parquet")
    root = work_path(spark, "daily_revenue_stream", unique=True)
    loader = run_daily_revenue_stream(spark, f"{source_dir.rstrip('/')}/order_lines.parquet", root,
                                      wh.kept_orders(orders), files_per_batch=None)
    return loader.result()
