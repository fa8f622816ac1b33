"""Order-item fact fed by a stream of order lines, with upserts of restated lines.

The smallest line per (order, item) lives in Structured Streaming state. Each micro-batch
resolves only the lines it touched against the fixed dimensions, exactly as the batch
load resolves lines, and merges them into the fact by appending one record per touched
key (marked resolved or not) to an append-only fact log; keys seen for the first time
are numbered into an append-only key map, from the highest key noted with the batch
before. Neither log is read to merge a batch.
The fact is the latest record per key that resolved, with the key given on first
appearance. Replayed batches are skipped; a batch replayed after a partial write only
repeats records, and a key keeps its smallest assigned number.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.keys import assign_sequence
from quarry.plans import warehouse as wh
from quarry.plans.warehouse_jobs import ORDER_LINES_SCHEMA, loaded_star
from quarry.session import work_path
from quarry.sources.star_schema import STAR_SCHEMAS, columns_schema
from quarry.sources.store import TableStore
from quarry.streaming.batches import BatchLog, file_stream, state_on_disk
from quarry.streaming.line_state import LINE_KEYS, smallest_line_state, unpack_lines

# Fact rows without their surrogate key, plus the batch and whether the line resolved.
FACT_LOG_SCHEMA = columns_schema(
    "order_key bigint, order_item_id int, customer_key bigint, product_key bigint, seller_key bigint, "
    "date_key string, price decimal(10,2), freight_value decimal(10,2), order_id string, product_id string, "
    "seller_id string, customer_id string, batch_id bigint, resolved boolean")
KEY_MAP_SCHEMA = columns_schema("order_id string, order_item_id int, order_item_key bigint, batch_id bigint")
FACT_COLUMNS = [f.name for f in STAR_SCHEMAS["fact_order_items"].fields]


class OrderLineFactLoader:
    def __init__(self, spark: SparkSession, root: str, dims: wh.Dimensions, orders_kept: DataFrame):
        self.spark = spark
        self.store = TableStore(spark, root)
        self.dims = dims
        # Orders are reduced to one row each once, not in every batch.
        self.store.replace("orders", orders_kept.select("order_id", "customer_id", "order_purchase_timestamp"))
        self.orders_kept = self.store.read("orders")
        self.batches = BatchLog(self.store, "order_lines")
        self.store.create("fact_log", FACT_LOG_SCHEMA)
        self.store.create("key_map", KEY_MAP_SCHEMA)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch: resolve the touched lines and append their fact records."""
        if self.batches.done(batch_id):
            return
        touched = unpack_lines(batch).checkpoint(eager=True)
        resolved = wh.resolve_order_lines(touched.drop("is_new"), self.orders_kept, self.dims)
        records = resolved.select(*[F.col(c) for c in FACT_LOG_SCHEMA.fieldNames()[:-2]],
                                  F.lit(batch_id).cast("long").alias("batch_id"),
                                  F.col("_ok_dates").alias("resolved"))
        self.store.append("fact_log", _cast_to(records, FACT_LOG_SCHEMA))
        fresh = touched.where("is_new").select(*LINE_KEYS)
        high = self._highest_key(batch_id)
        keyed = assign_sequence(fresh, None, high, "order_item_key")
        self.store.append("key_map", keyed.select(*LINE_KEYS, "order_item_key",
                                                  F.lit(batch_id).cast("long").alias("batch_id")))
        self.batches.mark(batch_id, json.dumps([high + fresh.count(), self.store.live_folders("key_map")[-1]]))

    def _highest_key(self, batch_id: int) -> int:
        """The highest key given so far.

        The note of the batch before holds it, unless keys were written since: a batch that
        stopped half-way gave some, and the key map tells which.
        """
        note = self.batches.note(batch_id - 1)
        if note:
            high, folder = json.loads(note)
            if folder == self.store.live_folders("key_map")[-1]:
                return high
        return self.store.read("key_map", KEY_MAP_SCHEMA).agg(F.max("order_item_key")).first()[0] or 0

    def fact(self) -> DataFrame:
        """The fact: the latest record per key that resolved, with its first-given key."""
        log = self.store.read("fact_log", FACT_LOG_SCHEMA)
        others = [c for c in FACT_LOG_SCHEMA.fieldNames() if c not in (*LINE_KEYS, "batch_id")]
        latest = log.groupBy(*LINE_KEYS).agg(
            F.max(F.struct("batch_id", *others)).alias("_last")).select(
            *LINE_KEYS, *[F.col(f"_last.{c}").alias(c) for c in others])
        keys = self.store.read("key_map", KEY_MAP_SCHEMA).groupBy(*LINE_KEYS).agg(
            F.min("order_item_key").alias("order_item_key"))
        kept = latest.where("resolved").join(keys, LINE_KEYS, "inner")
        return wh.conform(kept, "fact_order_items")


def _cast_to(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def run_order_line_stream(spark: SparkSession, input_path: str, root: str, dims: wh.Dimensions,
                          orders_kept: DataFrame, files_per_batch: int | None = 1) -> OrderLineFactLoader:
    """Consume every available file under ``input_path``; restarting with the same ``root``
    resumes from the stream checkpoint (state included). ``files_per_batch`` None suits a backlog
    of many files: see ``file_stream``."""
    loader = OrderLineFactLoader(spark, root, dims, orders_kept)
    lookup_bytes = loader.store.fs.size(loader.store.table_dir("orders"))
    state = smallest_line_state(file_stream(spark, ORDER_LINES_SCHEMA, input_path, files_per_batch, lookup_bytes))
    with state_on_disk(spark):
        query = (state.writeStream.outputMode("update").foreachBatch(loader.process_batch)
                 .option("checkpointLocation", f"{root}/_stream_checkpoint")
                 .trigger(availableNow=True).start())
    query.awaitTermination()
    loader.store.replace("fact_order_items", loader.fact())
    return loader


def stream_order_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    star = loaded_star(spark, source_dir)
    orders = spark.read.parquet(f"{source_dir.rstrip('/')}/shop_orders.parquet")
    root = work_path(spark, "order_line_stream", unique=True)
    loader = run_order_line_stream(spark, f"{source_dir.rstrip('/')}/order_lines.parquet", root,
                                   star.dimensions(), wh.kept_orders(orders), files_per_batch=None)
    return loader.store.read("fact_order_items", STAR_SCHEMAS["fact_order_items"])
