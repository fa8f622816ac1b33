"""Analytical queries over the loaded star schema.

Payment value is ``price + freight_value`` (null when either is null). Sums stay
decimal; means are fractional doubles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.dates import in_last_days
from quarry.operators.keys import smallest_per_key
from quarry.plans.warehouse import Star, collapse_order_lines, kept_orders


def payment_value() -> F.Column:
    return F.col("price") + F.col("freight_value")


def days_between(start: str, end: str) -> F.Column:
    """Days with fractions between two times without a zone, whatever the session's time zone is."""
    part = lambda unit: F.expr(f"extract({unit} FROM ({end} - {start}))")
    minutes = (part("DAY").cast("long") * 24 + part("HOUR")) * 60 + part("MINUTE")
    return (minutes * 60_000_000 + (part("SECOND") * 1_000_000).cast("long")) / 86_400_000_000


def _current_customers(star: Star) -> DataFrame:
    return star.dim_customer.where(F.col("is_current") == 1).select("customer_key", "customer_city")


def revenue_by_city(star: Star) -> DataFrame:
    """Payment total per customer city, using current customer versions only."""
    lines = star.fact_order_items.select("customer_key", payment_value().alias("pv"))
    joined = lines.join(_current_customers(star), "customer_key", "inner")
    return joined.groupBy("customer_city").agg(F.sum("pv").alias("revenue"))


def _lines_with_versions(star: Star) -> DataFrame:
    """Each fact line with its payment value and the customer version of its purchase date.

    Equi-join on customer_id with the half-open validity interval as a residual
    condition; a customer has few versions, so the join does not fan out.
    """
    lines = star.fact_order_items.select(
        "order_id", "order_item_id", "customer_id", payment_value().alias("pv"),
        F.to_date("date_key", "yyyyMMdd").alias("_d"))
    versions = star.dim_customer.select(
        F.col("customer_id").alias("_cid"), F.col("start_date").alias("version_start_date"),
        F.col("end_date").alias("_end"), "customer_city", "customer_state")
    cond = ((F.col("customer_id") == F.col("_cid")) & (F.col("version_start_date") <= F.col("_d"))
            & (F.col("_end").isNull() | (F.col("_d") < F.col("_end"))))
    return lines.join(versions, cond, "left")


def customer_version_as_of(star: Star) -> DataFrame:
    """Each fact line with the customer version valid on its purchase date (or nulls)."""
    return _lines_with_versions(star).select(
        "order_id", "order_item_id", "customer_id", "version_start_date", "customer_city",
        "customer_state")


def revenue_by_city_historical(star: Star) -> DataFrame:
    """Payment total per city the customer had on the purchase date."""
    return _lines_with_versions(star).groupBy("customer_city").agg(F.sum("pv").alias("revenue"))


def top_cities_recent(star: Star, as_of: str | dt.date = "2019-12-31", days: int = 30,
                      k: int = 10) -> DataFrame:
    """The k cities with the highest revenue on days later than as_of minus days."""
    dates = F.broadcast(star.dim_date.select("date_key", "full_date"))
    # The same bound as a literal on the fact's date key reaches the Parquet scan, where
    # row-group statistics of date-sorted files skip older data.
    first_key = (dt.date.fromisoformat(str(as_of)) - dt.timedelta(days=days)).strftime("%Y%m%d")
    lines = (star.fact_order_items.where(F.col("date_key") > F.lit(first_key))
             .select("order_key", "customer_key", "date_key", payment_value().alias("pv"))
             .join(dates, "date_key", "inner").where(in_last_days("full_date", days, as_of))
             .join(_current_customers(star), "customer_key", "inner"))
    per_city = lines.groupBy("customer_city").agg(
        F.count_distinct("order_key").alias("orders"), F.sum("pv").alias("revenue"))
    order = [F.col("revenue").desc_nulls_last(), F.col("customer_city").asc_nulls_last()]
    top = per_city.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "customer_city", "orders", "revenue")


def category_by_quarter(star: Star, year: int = 2018) -> DataFrame:
    """Items sold and item revenue per quarter and English category for one fiscal year."""
    dates = F.broadcast(star.dim_date.where(F.col("fiscal_year") == year)
                        .select("date_key", "fiscal_year", "quarter"))
    products = star.dim_products.select("product_key", "product_category_name_english")
    # The calendar's fiscal year is the calendar year, so the year also bounds the date key
    # literally, which the Parquet scan can use.
    lines = (star.fact_order_items.where(F.col("date_key").between(f"{year}0101", f"{year}1231"))
             .select("product_key", "date_key", "price")
             .join(dates, "date_key", "inner").join(products, "product_key", "inner"))
    out = lines.groupBy("fiscal_year", "quarter", "product_category_name_english").agg(
        F.count(F.lit(1)).alias("items_sold"), F.sum("price").alias("revenue"))
    return out.orderBy(F.col("quarter").asc(), F.col("revenue").desc_nulls_last(),
                       F.col("product_category_name_english").asc_nulls_last())


def _line_review_pairs(star: Star) -> DataFrame:
    lines = star.fact_order_items.select("order_key", "order_id", "price", "freight_value")
    reviews = star.fact_reviews.select("order_key", "review_score")
    return lines.join(reviews, "order_key", "left")


def satisfaction_summary(star: Star) -> DataFrame:
    """Satisfied (score >= 4) against the rest, over the line-to-review join as written."""
    pairs = _line_review_pairs(star).withColumn(
        "satisfaction", F.when(F.col("review_score") >= 4, "Satisfied").otherwise("Unsatisfied"))
    out = pairs.groupBy("satisfaction").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(payment_value().cast("double")).alias("avg_order_value"),
        F.avg(F.col("review_score").cast("double")).alias("avg_rating"))
    return out.orderBy(F.col("orders").desc(), F.col("satisfaction"))


def order_spend_and_rating(star: Star) -> DataFrame:
    """Spend and mean rating per order over the raw line-to-review join (spend repeats)."""
    pairs = _line_review_pairs(star)
    return pairs.groupBy("order_id").agg(
        F.sum(payment_value()).alias("total_spent"),
        F.avg(F.col("review_score").cast("double")).alias("avg_rating"))


def drill_across(star: Star) -> DataFrame:
    """Per-order spend and rating with each fact summarised to order grain before joining."""
    spend = star.fact_order_items.groupBy("order_key", "order_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.sum(payment_value()).alias("total_spent"))
    rating = star.fact_reviews.groupBy("order_key").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg(F.col("review_score").cast("double")).alias("avg_rating"))
    joined = spend.join(rating, "order_key", "left")
    return joined.select("order_id", "n_items", "total_spent",
                         F.coalesce(F.col("n_reviews"), F.lit(0)).alias("n_reviews"), "avg_rating")


def seller_revenue_share(star: Star) -> DataFrame:
    """Each seller's lines, revenue and share of all revenue: how far sales hang on a few sellers."""
    per_key = star.fact_order_items.groupBy("seller_key").agg(F.count(F.lit(1)).alias("items"), F.sum(payment_value()).alias("revenue"))
    # Lines are summed per seller before the join, so one large seller is one row in it.
    per_seller = (per_key.join(star.dim_sellers.select("seller_key", "seller_id"), "seller_key")
                  .select("seller_id", "items", F.col("revenue").cast("decimal(21,2)").alias("revenue")))
    total = per_key.agg(F.sum("revenue").cast("double").alias("_total"))
    share = F.col("revenue").cast("double") / F.nullif(F.col("_total"), F.lit(0.0))
    return per_seller.crossJoin(F.broadcast(total)).select("seller_id", "items", "revenue", share.alias("share"))


def timed_orders(shop_orders: DataFrame) -> DataFrame:
    """The rows that the order dimension keeps, with their delivery times; further ties go to the earliest times."""
    order = ["order_status", "order_purchase_timestamp", "customer_id", "order_delivered_customer_date", "order_estimated_delivery_date"]
    return smallest_per_key(shop_orders.select("order_id", *order), ["order_id"], order)


def delivery_delay_by_state(shop_orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Delivered orders per customer state, their mean days to delivery and the share that came late.

    An order counts once, by the same row that the order dimension keeps. Orders of
    unknown customers form the row without a state. Late means on a later date than
    estimated; the share is of orders with a delivery time.
    """
    times = ["order_delivered_customer_date", "order_estimated_delivery_date"]
    delivered = timed_orders(shop_orders).where(F.lower(F.trim("order_status")) == "delivered")
    states = dim_customer.where(F.col("is_current") == 1).select("customer_id", "customer_state")
    arrived, estimated = (F.col(c) for c in times)
    days = days_between("order_purchase_timestamp", times[0])
    late = F.when(arrived.isNotNull(), F.coalesce((F.to_date(arrived) > F.to_date(estimated)).cast("int"), F.lit(0)))
    return (delivered.join(states, "customer_id", "left").groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("delivered_orders"), F.avg(days).alias("mean_days"), F.avg(late).alias("late_share")))


def daily_sales(star: Star) -> DataFrame:
    """One row per calendar day with orders, items and revenue; empty days are zeros."""
    per_day = star.fact_order_items.groupBy("date_key").agg(
        F.count_distinct("order_key").alias("orders"), F.count(F.lit(1)).alias("items"),
        F.sum(payment_value()).alias("revenue"))
    days = star.dim_date.select("date_key", "full_date")
    joined = days.join(per_day, "date_key", "left")
    return joined.select(
        "full_date", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("items", F.lit(0)).cast("long").alias("items"),
        F.coalesce("revenue", F.lit(0).cast("decimal(21,2)")).cast("decimal(21,2)").alias("revenue"))


def weekly_sales(daily: DataFrame) -> DataFrame:
    """Monday-based weekly summary of a daily sales series."""
    weeks = daily.withColumn("week_start", F.to_date(F.date_trunc("week", "full_date")))
    out = weeks.groupBy("week_start").agg(
        F.count(F.lit(1)).cast("int").alias("calendar_days"),
        F.count_if(F.col("items") > 0).cast("int").alias("days_with_sales"),
        F.sum("items").cast("long").alias("items"),
        F.sum("revenue").cast("decimal(21,2)").alias("revenue"))
    return out.withColumn("avg_daily_revenue",
                          (F.col("revenue") / F.col("calendar_days")).cast("double"))


def sales_by_weekday_and_holiday(daily: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Sales per day of the week, holidays apart; days without sales count in the daily mean."""
    kind = ["day_of_week", "is_holiday", "day_of_week_name", "is_weekend"]
    days = daily.join(F.broadcast(dim_date.select("full_date", *kind)), "full_date")  # one row a day
    out = days.groupBy(*kind).agg(
        F.count(F.lit(1)).alias("days"), F.sum("items").alias("items"),
        F.sum("revenue").cast("decimal(21,2)").alias("revenue"))
    return out.withColumn("avg_daily_revenue", F.col("revenue").cast("double") / F.col("days"))


def category_ratings(star: Star) -> DataFrame:
    """Orders, rated orders and mean rating per English category.

    An order counts once in each of its categories, with the mean of its review scores,
    however many lines or reviews it has.
    """
    categories = star.dim_products.select("product_key", "product_category_name_english")
    placed = (star.fact_order_items.select("order_key", "product_key").join(categories, "product_key")
              .select("order_key", "product_category_name_english").distinct())
    ratings = star.fact_reviews.groupBy("order_key").agg(F.avg(F.col("review_score").cast("double")).alias("rating"))
    return placed.join(ratings, "order_key", "left").groupBy("product_category_name_english").agg(
        F.count(F.lit(1)).alias("orders"), F.count("rating").alias("rated_orders"), F.avg("rating").alias("avg_rating"))


def buyers_orders(shop_orders: DataFrame, shop_customers: DataFrame) -> DataFrame:
    """Kept orders with the ``person`` behind them.

    That is the one whom the latest extract names for the order's customer_id. Orders without a
    purchase time or a known person are left out.
    """
    named = shop_customers.groupBy("customer_id", "extract_date").agg(F.min("customer_unique_id").alias("person"))
    people = named.groupBy("customer_id").agg(F.max_by("person", "extract_date").alias("person")).where("person IS NOT NULL")
    return kept_orders(shop_orders).where("order_purchase_timestamp IS NOT NULL").join(people, "customer_id")


def customer_cohort_retention(shop_orders: DataFrame, shop_customers: DataFrame) -> DataFrame:
    """Share of each month's new customers who order again in each later month, by ``buyers_orders``."""
    month = F.to_date(F.date_trunc("month", "order_purchase_timestamp"))
    active = buyers_orders(shop_orders, shop_customers).select("person", month.alias("month")).distinct()
    # A person has one row a month by now, so no window grows with the number of orders.
    cohorts = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("person")))
    later = F.months_between("month", "cohort_month").cast("int")
    counts = cohorts.groupBy("cohort_month", later.alias("months_later")).agg(F.count(F.lit(1)).alias("active"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("active"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_month", "months_later", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention"))


def price_quartiles_approx(order_lines: DataFrame, products: DataFrame,
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate price quartiles per product category (exact line counts).

    ``percentile_approx`` keeps a bounded sketch per group, so a hot category costs
    no more memory than a small one; rank error is about n / accuracy.
    """
    lines = collapse_order_lines(order_lines).where(F.col("price").isNotNull()).select("product_id", "price")
    cats = smallest_per_key(products.select("product_id", "product_category_name"), ["product_id"], [])
    joined = lines.join(cats, "product_id", "inner")
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    out = joined.groupBy("product_category_name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("product_category_name", "n",
                      *[F.col("_q")[i].cast("decimal(10,2)").alias(name)
                        for i, name in enumerate(["p25", "p50", "p75"])])


# ---------------------------------------------------------------- the same results as DuckDB SQL

# The loaded star from an empty warehouse, stated in one WITH clause over the raw tables.
STAR_SQL = """
WITH geo AS (
  SELECT geolocation_zip_code_prefix AS zip, geolocation_lat AS lat, geolocation_lng AS lng,
         geolocation_city AS gcity, geolocation_state AS gstate
  FROM (SELECT *, row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY geolocation_lat,
          geolocation_lng, geolocation_city, geolocation_state) AS rn FROM geolocation) WHERE rn = 1),
cust AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, extract_date ORDER BY
    customer_zip_code_prefix NULLS LAST, customer_city NULLS LAST, customer_state NULLS LAST) AS rn
    FROM shop_customers) WHERE rn = 1),
chg AS (
  SELECT *, lag(extract_date) OVER w AS prev_date, lag(customer_city) OVER w AS prev_city,
         lag(customer_state) OVER w AS prev_state
  FROM cust WINDOW w AS (PARTITION BY customer_id ORDER BY extract_date)),
versions AS (
  SELECT customer_id, customer_zip_code_prefix, customer_city, customer_state, extract_date AS start_date
  FROM chg WHERE prev_date IS NULL OR customer_city IS DISTINCT FROM prev_city
     OR customer_state IS DISTINCT FROM prev_state),
dim_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY v.start_date, v.customer_id) AS BIGINT) AS customer_key,
         v.customer_id, v.customer_zip_code_prefix, v.customer_city, v.customer_state,
         CAST(g.lat AS DECIMAL(10,8)) AS geolocation_lat, CAST(g.lng AS DECIMAL(11,8)) AS geolocation_lng,
         g.gcity AS geolocation_city, g.gstate AS geolocation_state, v.start_date,
         lead(v.start_date) OVER (PARTITION BY v.customer_id ORDER BY v.start_date) AS end_date
  FROM versions v LEFT JOIN geo g ON g.zip = v.customer_zip_code_prefix),
orders_kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_status NULLS LAST,
    order_purchase_timestamp NULLS LAST, customer_id NULLS LAST) AS rn FROM shop_orders) WHERE rn = 1),
prods AS (
  SELECT DISTINCT p.product_id, p.product_category_name, c.product_category_name_english
  FROM products p LEFT JOIN category_names c ON p.product_category_name = c.product_category_name),
sells AS (SELECT DISTINCT seller_id FROM sellers),
calendar AS (
  SELECT CAST(d AS DATE) AS full_date, strftime(d, '%Y%m%d') AS date_key,
         CAST(quarter(d) AS INT) AS quarter, CAST(year(d) AS INT) AS fiscal_year
  FROM generate_series(TIMESTAMP '2016-01-01', TIMESTAMP '2019-12-31', INTERVAL 1 DAY) AS t(d)),
lines AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY
    product_id NULLS LAST, seller_id NULLS LAST, shipping_limit_date NULLS LAST, price NULLS LAST,
    freight_value NULLS LAST) AS rn FROM order_lines) WHERE rn = 1),
fact AS (
  SELECT l.order_id, l.order_item_id, l.price, l.freight_value, l.price + l.freight_value AS pv,
         o.customer_id, c.customer_city, cal.date_key, cal.full_date, cal.quarter, cal.fiscal_year,
         p.product_category_name_english
  FROM lines l
  JOIN orders_kept o ON o.order_id = l.order_id
  JOIN prods p ON p.product_id = l.product_id
  JOIN sells s ON s.seller_id = l.seller_id
  JOIN dim_customer c ON c.customer_id = o.customer_id AND c.end_date IS NULL
  JOIN calendar cal ON cal.date_key = strftime(o.order_purchase_timestamp, '%Y%m%d')),
revs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY order_id NULLS LAST,
    review_score NULLS LAST, review_comment_title NULLS LAST, review_comment_message NULLS LAST,
    review_creation_date NULLS LAST, review_answer_timestamp NULLS LAST) AS rn FROM reviews) WHERE rn = 1),
fact_reviews AS (SELECT r.* FROM revs r JOIN orders_kept o ON o.order_id = r.order_id)
"""

REVENUE_BY_CITY_SQL = STAR_SQL + "SELECT customer_city, sum(pv) AS revenue FROM fact GROUP BY customer_city"

CUSTOMER_VERSION_AS_OF_SQL = STAR_SQL + """
SELECT f.order_id, f.order_item_id, f.customer_id, v.start_date AS version_start_date, v.customer_city,
       v.customer_state
FROM fact f LEFT JOIN dim_customer v ON v.customer_id = f.customer_id AND v.start_date <= f.full_date
     AND (v.end_date IS NULL OR f.full_date < v.end_date)
"""

REVENUE_BY_CITY_HISTORICAL_SQL = STAR_SQL + """
SELECT v.customer_city, sum(f.pv) AS revenue
FROM fact f LEFT JOIN dim_customer v ON v.customer_id = f.customer_id AND v.start_date <= f.full_date
     AND (v.end_date IS NULL OR f.full_date < v.end_date)
GROUP BY v.customer_city
"""

TOP_CITIES_RECENT_SQL = STAR_SQL + """
, per_city AS (
  SELECT customer_city, count(DISTINCT order_id) AS orders, sum(pv) AS revenue
  FROM fact WHERE full_date > DATE '2019-12-31' - INTERVAL 30 DAY GROUP BY customer_city)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, customer_city ASC NULLS LAST) AS INT) AS rank,
       customer_city, orders, revenue
FROM per_city ORDER BY rank LIMIT 10
"""

CATEGORY_BY_QUARTER_SQL = STAR_SQL + """
SELECT fiscal_year, quarter, product_category_name_english, count(*) AS items_sold, sum(price) AS revenue
FROM fact WHERE fiscal_year = 2018 GROUP BY 1, 2, 3
"""

SATISFACTION_SUMMARY_SQL = STAR_SQL + """
SELECT CASE WHEN r.review_score >= 4 THEN 'Satisfied' ELSE 'Unsatisfied' END AS satisfaction,
       count(*) AS orders, avg(f.pv) AS avg_order_value, avg(r.review_score) AS avg_rating
FROM fact f LEFT JOIN fact_reviews r ON r.order_id = f.order_id GROUP BY 1
"""

ORDER_SPEND_AND_RATING_SQL = STAR_SQL + """
SELECT f.order_id, sum(f.pv) AS total_spent, avg(r.review_score) AS avg_rating
FROM fact f LEFT JOIN fact_reviews r ON r.order_id = f.order_id GROUP BY f.order_id
"""

DRILL_ACROSS_SQL = STAR_SQL + """
, spend AS (SELECT order_id, count(*) AS n_items, sum(pv) AS total_spent FROM fact GROUP BY order_id),
rating AS (SELECT order_id, count(*) AS n_reviews, avg(review_score) AS avg_rating FROM fact_reviews GROUP BY order_id)
SELECT s.order_id, s.n_items, s.total_spent, coalesce(r.n_reviews, 0) AS n_reviews, r.avg_rating
FROM spend s LEFT JOIN rating r ON r.order_id = s.order_id
"""

DAILY_SALES_SQL = STAR_SQL + """
, per_day AS (SELECT date_key, count(DISTINCT order_id) AS orders, count(*) AS items, sum(pv) AS revenue
              FROM fact GROUP BY date_key)
SELECT c.full_date, coalesce(p.orders, 0) AS orders, coalesce(p.items, 0) AS items,
       coalesce(p.revenue, 0) AS revenue
FROM calendar c LEFT JOIN per_day p ON p.date_key = c.date_key
"""

WEEKLY_SALES_SQL = DAILY_SALES_SQL.replace("SELECT c.full_date, coalesce", ", daily AS (SELECT c.full_date, coalesce", 1) + """
)
SELECT CAST(date_trunc('week', full_date) AS DATE) AS week_start, CAST(count(*) AS INT) AS calendar_days,
       CAST(count(*) FILTER (WHERE items > 0) AS INT) AS days_with_sales, sum(items) AS items,
       sum(revenue) AS revenue, CAST(sum(revenue) AS DOUBLE) / count(*) AS avg_daily_revenue
FROM daily GROUP BY 1
"""

CATEGORY_RATINGS_SQL = STAR_SQL + """
, placed AS (SELECT DISTINCT order_id, product_category_name_english FROM fact),
rated AS (SELECT order_id, avg(review_score) AS rating FROM fact_reviews GROUP BY 1)
SELECT product_category_name_english, count(*) AS orders, count(rating) AS rated_orders, avg(rating) AS avg_rating
FROM placed LEFT JOIN rated USING (order_id) GROUP BY 1
"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_status NULLS LAST,
             order_purchase_timestamp NULLS LAST, customer_id NULLS LAST) AS rn FROM shop_orders) WHERE rn = 1),
c AS (SELECT * FROM (SELECT customer_id, customer_unique_id, row_number() OVER (PARTITION BY customer_id
        ORDER BY extract_date DESC, customer_unique_id) AS rn FROM shop_customers) WHERE rn = 1),
m AS (SELECT c.customer_unique_id AS person, date_trunc('month', o.order_purchase_timestamp) AS month
      FROM o JOIN c USING (customer_id) WHERE o.order_purchase_timestamp IS NOT NULL),
f AS (SELECT person, min(month) AS cohort FROM m GROUP BY person),
s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY cohort),
a AS (SELECT cohort, date_diff('month', cohort, month) AS later, count(DISTINCT person) AS active
      FROM m JOIN f USING (person) GROUP BY 1, 2)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(later AS INT) AS months_later, cohort_size, active,
       active / cohort_size AS retention
FROM a JOIN s USING (cohort)
"""
