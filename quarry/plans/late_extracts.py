"""Customer extracts that arrive after newer ones: the history is corrected, and keys in use stay valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.keys import assign_sequence, max_key
from quarry.operators.scd import carry_keys, overlapping_versions, scd2_versions
from quarry.plans.warehouse import CUSTOMER_TRACKED, collapse_customer_extracts, conform, load_dim_customer, with_customer_coordinates
from quarry.session import work_path
from quarry.sources.star_schema import STAR_SCHEMAS
from quarry.sources.store import TableStore
from quarry.sources.tables import read_table


def correct_history(existing: DataFrame, extracts: DataFrame, late: DataFrame, geolocation: DataFrame) -> DataFrame:
    """The customer dimension as if the rows of ``late`` had come in time.

    ``extracts`` holds the rows applied before. Only the customers in the late rows are worked
    out again, from all their rows; all others keep their versions untouched. Applying the same
    rows again changes nothing.
    """
    touched = late.select("customer_id").distinct()
    rows = extracts.unionByName(late).join(touched, "customer_id", "left_semi")
    _, versions = scd2_versions(None, collapse_customer_extracts(rows), "customer_id", "extract_date", CUSTOMER_TRACKED,
                                carried=["customer_zip_code_prefix", *CUSTOMER_TRACKED])
    before = existing.join(touched, "customer_id", "left_semi")
    # Stored, since both the kept keys and the new ones are taken from it.
    carried = carry_keys(before, with_customer_coordinates(versions, geolocation), "customer_id", "customer_key", CUSTOMER_TRACKED).checkpoint()
    added = assign_sequence(carried.where("customer_key IS NULL").drop("customer_key"), None, max_key(existing, "customer_key"), "customer_key")
    parts = [existing.join(touched, "customer_id", "left_anti"), carried.where("customer_key IS NOT NULL"), added]
    first, *others = [conform(part, "dim_customer") for part in parts]
    return first.unionByName(others[0]).unionByName(others[1])


def apply_late_extract(store: TableStore, extracts: DataFrame, late: DataFrame, geolocation: DataFrame, run: str) -> DataFrame:
    """Correct the stored dimension; readers see the new history once no customer has overlapping versions."""
    staged = TableStore(store.spark, store.root, run=run)
    schema = STAR_SCHEMAS["dim_customer"]
    staged.replace("dim_customer", correct_history(store.read("dim_customer", schema), extracts, late, geolocation))
    overlaps = overlapping_versions(staged.read("dim_customer", schema), "customer_id").limit(5).collect()
    if overlaps:
        raise ValueError(f"customers with overlapping versions, such as {[r.customer_id for r in overlaps]}; the dimension is left as it was")
    store.publish(run)
    return store.read("dim_customer", schema)


def load_with_late_extract(spark: SparkSession, shop_customers: DataFrame, geolocation: DataFrame, root: str) -> DataFrame:
    """Load the customer dimension from extracts of which the second oldest arrives last.

    With fewer than two extracts nothing is late.
    """
    dates = [r[0] for r in shop_customers.select("extract_date").where("extract_date IS NOT NULL").distinct().orderBy("extract_date").limit(2).collect()]
    is_late = F.coalesce(F.col("extract_date") == F.lit(dates[1]), F.lit(False)) if len(dates) == 2 else F.lit(False)
    in_time, late = shop_customers.where(~is_late), shop_customers.where(is_late)
    store = TableStore(spark, root)
    store.replace("dim_customer", load_dim_customer(None, in_time, geolocation).snapshot)
    return apply_late_extract(store, in_time, late, geolocation, run="late-extract")


def load_late_customer_extract_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_with_late_extract(spark, read_table(spark, source_dir, "shop_customers"), read_table(spark, source_dir, "geolocation"),
                                  work_path(spark, "late_extract", unique=True))
