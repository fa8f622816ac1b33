"""Copies of both facts dealt into buckets by order, so that questions about orders join them without a shuffle."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.keys import max_key
from quarry.plans.star_queries import drill_across
from quarry.plans.warehouse import Star, read_star
from quarry.plans.warehouse_jobs import loaded_star_store
from quarry.sources.buckets import BucketedTable
from quarry.sources.star_schema import STAR_SCHEMAS
from quarry.sources.store import TableStore

#: The facts and the key that grows with every load.
FACT_KEYS = {"fact_order_items": "order_item_key", "fact_reviews": "review_key"}


def refresh_order_buckets(store: TableStore, buckets: int) -> dict[str, int]:
    """Add the fact rows loaded since the last refresh; returns how many, by fact.

    A stopped refresh has added a fact's rows wholly or not at all, and the next one goes on
    from there. Choose ``buckets`` for facts as large as they will grow: about a task's worth each.
    """
    added = {}
    for name, copy in _copies(store, buckets).items():
        key = FACT_KEYS[name]
        fresh = store.read(name, STAR_SCHEMAS[name]).where(F.col(key) > max_key(copy.read(), key))
        added[name] = fresh.count()
        if added[name]:
            copy.append(fresh)
    return added


def star_by_order(store: TableStore, buckets: int) -> Star:
    """The star with both facts read from their buckets, as of the last refresh."""
    return replace(read_star(store), **{name: copy.read() for name, copy in _copies(store, buckets).items()})


def _copies(store: TableStore, buckets: int) -> dict[str, BucketedTable]:
    return {name: BucketedTable(store.spark, store.root, name, STAR_SCHEMAS[name], "order_key", buckets) for name in FACT_KEYS}


def order_value_from_buckets_job(spark: SparkSession, source_dir: str, buckets: int | None = None) -> DataFrame:
    """Per-order spend and rating, each fact summed and joined within its buckets (by default as many as shuffle partitions)."""
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    store = loaded_star_store(spark, source_dir)
    refresh_order_buckets(store, buckets)
    return drill_across(star_by_order(store, buckets))
