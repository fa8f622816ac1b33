"""Who buys, what is bought together, and what drives the ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.regression import ols_several
from quarry.plans.star_queries import STAR_SQL, buyers_orders, days_between, drill_across, timed_orders
from quarry.plans.warehouse import CALENDAR_END, CALENDAR_START, Star
from quarry.plans.warehouse_jobs import loaded_star
from quarry.sources.tables import read_table

#: Days that an order keeps its buyer active, as reported.
ACTIVE_DAYS = (1, 7, 30)


def active_customers_by_day(shop_orders: DataFrame, shop_customers: DataFrame, first: str = CALENDAR_START,
                            last: str = CALENDAR_END, windows: tuple[int, ...] = ACTIVE_DAYS) -> DataFrame:
    """Distinct people who ordered within the last days, for each day from ``first`` to ``last``.

    A person is active from an order until the window has passed or they order again, so
    their spans don't overlap, and a day's people are the spans begun less those ended. No
    order is copied to the days that it counts for, and no distinct people are counted by day.
    """
    ordered = buyers_orders(shop_orders, shop_customers).select("person", F.to_date("order_purchase_timestamp").alias("day")).distinct()
    # One row a person and day, whatever the number of orders.
    spans = ordered.withColumn("again", F.lead("day").over(Window.partitionBy("person").orderBy("day")))
    start = F.lit(first).cast("date")
    steps = []
    for w in windows:
        end = F.least(F.date_add("day", w), F.col("again"))  # a null next order is passed over
        steps += [F.struct(F.greatest("day", start).alias("full_date"), *[F.lit(int(v == w)).alias(f"active_{v}") for v in windows]),
                  F.struct(F.greatest(end, start).alias("full_date"), *[F.lit(-int(v == w)).alias(f"active_{v}") for v in windows])]
    names = [f"active_{w}" for w in windows]
    changes = spans.select(F.inline(F.array(*steps))).groupBy("full_date").agg(*[F.sum(c).alias(c) for c in names])
    calendar = shop_orders.sparkSession.sql(f"SELECT explode(sequence(DATE'{first}', DATE'{last}')) AS full_date")
    # The running sum goes over one row a day.
    so_far = Window.orderBy("full_date").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.join(changes, "full_date", "left").select(
        "full_date", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("long").alias(c) for c in names])


def categories_bought_together(star: Star) -> DataFrame:
    """Pairs of categories in the same order, and how much more often than chance they meet.

    Orders with equal sets of categories are counted first. Pairs are then formed once for
    each different set, so the many orders of one category, or of the same few, cost nothing more.
    """
    category = "product_category_name_english"
    named = star.dim_products.where(F.col(category).isNotNull()).select("product_key", category)
    baskets = (star.fact_order_items.select("order_key", "product_key").join(named, "product_key")
               .groupBy("order_key").agg(F.array_sort(F.collect_set(category)).alias("basket"))
               .groupBy("basket").agg(F.count(F.lit(1)).alias("orders")))
    single = baskets.select(F.explode("basket").alias("category"), "orders").groupBy("category").agg(F.sum("orders").alias("n"))
    pairs = (baskets.where(F.size("basket") > 1)
             .select("basket", "orders", F.posexplode("basket").alias("at", "category_a"))
             .select("category_a", F.explode(F.slice("basket", F.col("at") + 2, F.size("basket"))).alias("category_b"), "orders")
             .groupBy("category_a", "category_b").agg(F.sum("orders").alias("orders_together")))
    side = lambda x: single.select(F.col("category").alias(f"category_{x}"), F.col("n").alias(f"orders_{x}"))
    total = baskets.agg(F.sum("orders").alias("_all"))  # one row
    lift = F.col("orders_together").cast("double") * F.col("_all") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (pairs.join(side("a"), "category_a").join(side("b"), "category_b").crossJoin(F.broadcast(total))
            .select("category_a", "category_b", "orders_together", "orders_a", "orders_b", lift.alias("lift")))


RATING_DRIVERS = ["delivery_days", "days_late", "n_items", "total_spent"]


def rated_deliveries(star: Star, shop_orders: DataFrame) -> DataFrame:
    """Rated orders that were delivered: rating, days to delivery, days late (negative if early), items and spend."""
    purchase, arrival, estimate = "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"
    times = timed_orders(shop_orders).select(
        "order_id", days_between(purchase, arrival).alias("delivery_days"),
        F.date_diff(F.to_date(arrival), F.to_date(estimate)).alias("days_late"))
    return drill_across(star).join(times, "order_id").select("order_id", "avg_rating", *RATING_DRIVERS).dropna()


def review_score_drivers(star: Star, shop_orders: DataFrame) -> DataFrame:
    """What moves an order's rating: delivery time, lateness, items and spend, each with the others held fixed."""
    return ols_several(rated_deliveries(star, shop_orders).checkpoint(), "avg_rating", RATING_DRIVERS)


def active_customers_by_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return active_customers_by_day(read_table(spark, source_dir, "shop_orders"), read_table(spark, source_dir, "shop_customers"))


def categories_bought_together_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return categories_bought_together(loaded_star(spark, source_dir))


def review_score_drivers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return review_score_drivers(loaded_star(spark, source_dir), read_table(spark, source_dir, "shop_orders"))


# ---------------------------------------------------------------- the same results as DuckDB SQL

ACTIVE_CUSTOMERS_BY_DAY_SQL = """
WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_status NULLS LAST,
             order_purchase_timestamp NULLS LAST, customer_id NULLS LAST) AS rn FROM shop_orders) WHERE rn = 1),
c AS (SELECT * FROM (SELECT customer_id, customer_unique_id, row_number() OVER (PARTITION BY customer_id
        ORDER BY extract_date DESC, customer_unique_id) AS rn FROM shop_customers) WHERE rn = 1),
a AS (SELECT DISTINCT c.customer_unique_id AS person, CAST(o.order_purchase_timestamp AS DATE) AS day
      FROM o JOIN c USING (customer_id) WHERE o.order_purchase_timestamp IS NOT NULL),
days AS (SELECT CAST(d AS DATE) AS full_date FROM generate_series(TIMESTAMP '2016-01-01', TIMESTAMP '2019-12-31', INTERVAL 1 DAY) AS t(d))
SELECT full_date, count(DISTINCT person) FILTER (WHERE day = full_date) AS active_1,
       count(DISTINCT person) FILTER (WHERE day > full_date - 7) AS active_7, count(DISTINCT person) AS active_30
FROM days LEFT JOIN a ON day <= full_date AND day > full_date - 30 GROUP BY full_date
"""

CATEGORIES_BOUGHT_TOGETHER_SQL = STAR_SQL + """
, held AS (SELECT DISTINCT order_id, product_category_name_english AS category FROM fact
           WHERE product_category_name_english IS NOT NULL),
n AS (SELECT category, count(*) AS n FROM held GROUP BY 1),
p AS (SELECT a.category AS category_a, b.category AS category_b, count(*) AS orders_together
      FROM held a JOIN held b ON a.order_id = b.order_id AND a.category < b.category GROUP BY 1, 2)
SELECT category_a, category_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM held) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM p JOIN n a ON a.category = category_a JOIN n b ON b.category = category_b
"""
