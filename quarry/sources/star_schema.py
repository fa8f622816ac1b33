"""Typed definitions of the seven star tables and their declared constraints."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql.types import (BooleanType, DateType, DecimalType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)

from quarry.sources.store import TableStore


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


STAR_SCHEMAS: dict[str, StructType] = {
    "dim_date": _s(
        ("date_key", StringType(), False), ("full_date", DateType(), False),
        ("day_of_week", IntegerType(), True), ("day_of_week_name", StringType(), True),
        ("day_of_month", IntegerType(), True), ("month", IntegerType(), True),
        ("month_name", StringType(), True), ("quarter", IntegerType(), True),
        ("fiscal_year", IntegerType(), True), ("is_weekend", IntegerType(), True),
        ("is_holiday", IntegerType(), True)),
    "dim_customer": _s(
        ("customer_key", LongType(), False), ("customer_id", StringType(), False),
        ("customer_zip_code_prefix", StringType(), True), ("customer_city", StringType(), True),
        ("customer_state", StringType(), True), ("geolocation_lat", DecimalType(10, 8), True),
        ("geolocation_lng", DecimalType(11, 8), True), ("geolocation_city", StringType(), True),
        ("geolocation_state", StringType(), True), ("start_date", DateType(), False),
        ("end_date", DateType(), True), ("is_current", IntegerType(), False)),
    "dim_products": _s(
        ("product_key", LongType(), False), ("product_id", StringType(), False),
        ("product_category_name", StringType(), True), ("product_name_lenght", IntegerType(), True),
        ("product_description_lenght", IntegerType(), True), ("product_photos_qty", IntegerType(), True),
        ("product_weight_g", DecimalType(10, 2), True), ("product_length_cm", DecimalType(10, 2), True),
        ("product_height_cm", DecimalType(10, 2), True), ("product_width_cm", DecimalType(10, 2), True),
        ("product_category_name_english", StringType(), True)),
    "dim_sellers": _s(
        ("seller_key", LongType(), False), ("seller_id", StringType(), False),
        ("seller_zip_code_prefix", StringType(), True), ("seller_city", StringType(), True),
        ("seller_state", StringType(), True), ("geolocation_lat", DecimalType(10, 8), True),
        ("geolocation_lng", DecimalType(11, 8), True)),
    "dim_orders": _s(
        ("order_key", LongType(), False), ("order_id", StringType(), False),
        ("order_status", StringType(), True), ("order_purchase_timestamp", TimestampNTZType(), True)),
    "fact_order_items": _s(
        ("order_item_key", LongType(), False), ("order_key", LongType(), False),
        ("order_item_id", IntegerType(), False), ("customer_key", LongType(), False),
        ("product_key", LongType(), False), ("seller_key", LongType(), False),
        ("date_key", StringType(), False), ("price", DecimalType(10, 2), True),
        ("freight_value", DecimalType(10, 2), True), ("order_id", StringType(), True),
        ("product_id", StringType(), True), ("seller_id", StringType(), True),
        ("customer_id", StringType(), True)),
    "fact_reviews": _s(
        ("review_key", LongType(), False), ("review_id", StringType(), False),
        ("order_key", LongType(), False), ("review_score", IntegerType(), True),
        ("review_comment_message", StringType(), True),
        ("review_creation_date", TimestampNTZType(), True), ("order_id", StringType(), True)),
}

STAR_TABLES = list(STAR_SCHEMAS)

# Source ids that fact rows carry beside the star's own columns.
CARRIED_IDS = {"fact_order_items": ("order_id", "product_id", "seller_id", "customer_id"), "fact_reviews": ("order_id",)}

# Primary and unique keys per table (a tuple is a composite key).
UNIQUE_KEYS: dict[str, list[tuple[str, ...]]] = {
    "dim_date": [("date_key",), ("full_date",)],
    "dim_customer": [("customer_key",), ("customer_id", "end_date")],
    "dim_products": [("product_key",), ("product_id",)],
    "dim_sellers": [("seller_key",), ("seller_id",)],
    "dim_orders": [("order_key",), ("order_id",)],
    "fact_order_items": [("order_item_key",), ("order_key", "order_item_id")],
    "fact_reviews": [("review_key",), ("review_id",)],
}

# Foreign keys: (child table, column, parent table, parent column).
FOREIGN_KEYS = [
    ("fact_order_items", "order_key", "dim_orders", "order_key"),
    ("fact_order_items", "customer_key", "dim_customer", "customer_key"),
    ("fact_order_items", "product_key", "dim_products", "product_key"),
    ("fact_order_items", "seller_key", "dim_sellers", "seller_key"),
    ("fact_order_items", "date_key", "dim_date", "date_key"),
    ("fact_reviews", "order_key", "dim_orders", "order_key"),
]

# Natural keys, used to compare loads independently of surrogate key values.
NATURAL_KEYS: dict[str, tuple[str, ...]] = {
    "dim_date": ("full_date",),
    "dim_customer": ("customer_id", "start_date"),
    "dim_products": ("product_id",),
    "dim_sellers": ("seller_id",),
    "dim_orders": ("order_id",),
    "fact_order_items": ("order_id", "order_item_id"),
    "fact_reviews": ("review_id",),
}


def not_null_columns(table: str) -> list[str]:
    return [f.name for f in STAR_SCHEMAS[table].fields if not f.nullable]


def create_star_tables(store: TableStore) -> None:
    """Create every star table that has no committed version yet (re-runnable)."""
    with ThreadPoolExecutor(max_workers=len(STAR_SCHEMAS)) as pool:
        list(pool.map(lambda item: store.create(*item), STAR_SCHEMAS.items()))


_SIMPLE_TYPES = {"string": StringType(), "int": IntegerType(), "bigint": LongType(), "date": DateType(),
                 "timestamp_ntz": TimestampNTZType(), "boolean": BooleanType(), "double": DoubleType()}


def columns_schema(spec: str) -> StructType:
    """Schema from 'name type, ...' text using simple types and decimal(p,s), without a session."""
    fields = []
    protected = re.sub(r"decimal\((\d+),\s*(\d+)\)", r"decimal(\1;\2)", spec)
    for part in [p.strip() for p in protected.split(",") if p.strip()]:
        name, type_text = part.split(None, 1)
        type_text = type_text.strip()
        if type_text.startswith("decimal("):
            p, s = type_text[len("decimal("):-1].split(";")
            dtype = DecimalType(int(p), int(s))
        else:
            dtype = _SIMPLE_TYPES[type_text]
        fields.append(StructField(name, dtype, True))
    return StructType(fields)
