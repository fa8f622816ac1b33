"""The smallest line per (order, item) as Structured Streaming state.

A streaming aggregation of ``min(struct(...))`` keeps, in Spark's state store, the
smallest line seen so far for every key (nulls last, the order of the batch load). In
update mode each micro-batch emits the current smallest line of every key it touched,
plus when the key and that line were first seen and the key was last seen, so a sink can
tell new, replaced and unchanged lines apart without rereading history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.plans.warehouse import LINE_ORDER

LINE_KEYS = ["order_id", "order_item_id"]


def smallest_line_state(lines: DataFrame, carried: list[str] | None = None) -> DataFrame:
    """Per key: the smallest line so far and the first and last batch times it was seen.

    ``carried`` columns depend on the key alone (such as the order's purchase date) and
    are carried through the aggregate.
    """
    fields = []
    for i, c in enumerate(LINE_ORDER):
        fields += [F.col(c).isNull().alias(f"_n{i}"), F.col(c).alias(c)]
    fields.append(F.col("_seen"))
    stamped = lines.withColumn("_seen", F.current_timestamp())
    return stamped.groupBy(*LINE_KEYS, *(carried or [])).agg(
        F.min(F.struct(*fields)).alias("_line"),
        F.min("_seen").alias("first_seen"),
        F.max("_seen").alias("last_seen"))


def unpack_lines(state_rows: DataFrame, carried: list[str] | None = None) -> DataFrame:
    """Flatten emitted state rows to line columns plus ``is_new``; lines that the batch left as they were are dropped."""
    changed = state_rows.where(F.col("_line._seen") == F.col("last_seen"))
    return changed.select(*LINE_KEYS, *(carried or []), *[F.col(f"_line.{c}").alias(c) for c in LINE_ORDER],
                             (F.col("first_seen") == F.col("last_seen")).alias("is_new"))
