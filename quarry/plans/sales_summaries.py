"""Daily and weekly sales kept beside the star and brought up to date from new fact lines alone.

The daily table has a row per purchase date with sales. A refresh sums the lines loaded since
the last one and adds them to their dates. Items and revenue simply add up. An order counts
once, so lines of orders that were known before are looked up among the older lines; most
new lines belong to new orders and need no such lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.keys import max_key
from quarry.plans.star_queries import payment_value, weekly_sales
from quarry.plans.warehouse import read_star
from quarry.sources.star_schema import columns_schema
from quarry.sources.store import TableStore

DAILY, WEEKLY = "daily_sales_summary", "weekly_sales_summary"
#: The last two columns tell up to which fact line and order key the sums reach.
DAILY_COLUMNS = columns_schema("date_key string, orders bigint, items bigint, revenue decimal(21,2), through_line bigint, through_order bigint")


def sales_of_new_lines(lines: DataFrame, through_line: int, through_order: int) -> DataFrame:
    """Items, revenue and newly selling orders per date, of fact lines with keys above ``through_line``."""
    fresh, older = lines.where(F.col("order_item_key") > through_line), lines.where(F.col("order_item_key") <= through_line)
    pairs = fresh.groupBy("date_key", "order_key").agg(F.count(F.lit(1)).alias("items"), F.sum(payment_value()).alias("revenue"))
    pair = ["date_key", "order_key"]
    known = fresh.where(F.col("order_key") <= through_order).select(*pair)
    totals = pairs.groupBy("date_key").agg(F.count(F.lit(1)).alias("orders"), F.sum("items").alias("items"), F.sum("revenue").cast("decimal(21,2)").alias("revenue"))
    if known.isEmpty():
        return totals
    sold = older.where(F.col("order_key") <= through_order).select(*pair).join(known, pair, "left_semi").distinct()
    again = sold.groupBy("date_key").agg(F.count(F.lit(1)).alias("again"))
    return totals.join(again, "date_key", "left").select("date_key", (F.col("orders") - F.coalesce("again", F.lit(0))).alias("orders"), "items", "revenue")


def refresh_sales_summaries(store: TableStore) -> DataFrame:
    """Bring the stored summaries up to date with the star; returns the items that were new per date.

    The sums and the keys that they reach are committed together, so a refresh that was
    stopped is done again from the same lines, and one without new lines changes nothing.
    """
    star = read_star(store)
    store.create(DAILY, DAILY_COLUMNS)
    stored = store.read(DAILY, DAILY_COLUMNS)
    through_line, through_order = max_key(stored, "through_line"), max_key(stored, "through_order")
    last_line = max_key(star.fact_order_items, "order_item_key")
    if last_line == through_line:
        return stored.select("date_key", F.col("items").alias("new_items")).limit(0)
    # One row a date at most.
    new = sales_of_new_lines(star.fact_order_items, through_line, through_order).checkpoint(eager=True)
    sums = (stored.select("date_key", "orders", "items", "revenue").unionByName(new).groupBy("date_key")
            .agg(F.sum("orders").alias("orders"), F.sum("items").alias("items"), F.sum("revenue").cast("decimal(21,2)").alias("revenue")))
    reached = sums.withColumns({"through_line": F.lit(last_line), "through_order": F.lit(max_key(star.dim_orders, "order_key"))})
    store.replace(DAILY, reached.coalesce(1))
    store.replace(WEEKLY, weekly_sales(stored_daily_sales(store)).coalesce(1))
    return new.select("date_key", F.col("items").alias("new_items"))


def stored_daily_sales(store: TableStore) -> DataFrame:
    """The daily sales series over the whole calendar from the stored sums; days without sales are zeros."""
    money = "decimal(21,2)"
    days = read_star(store).dim_date.select("date_key", "full_date").join(store.read(DAILY, DAILY_COLUMNS), "date_key", "left")
    return days.select("full_date", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"), F.coalesce("items", F.lit(0)).cast("long").alias("items"),
                       F.coalesce("revenue", F.lit(0).cast(money)).cast(money).alias("revenue"))
