"""Keys: keep-first deduplication, surrogate keys, new-row detection and guarded broadcasts.

All of these avoid single-task steps. Deduplication is an aggregate, so copies of a
hot key collapse on the map side before the shuffle; surrogate keys come from a
range-partitioned, checkpointed ordering plus per-partition offsets, so no global
window ever runs in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir



def smallest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                     extra_aggs: dict[str, Column] | None = None) -> DataFrame:
    """One row per key: the row smallest by ``order_by`` with nulls last.

    Remaining columns break ties, so the choice is deterministic. Strings compare by
    code point. ``extra_aggs`` adds aggregates over all of the key's rows (for example a
    row count) in the same pass.
    """
    keys = list(keys)
    order_by = list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    fields = []
    for i, c in enumerate(order_by + rest):
        fields.append(F.col(c).isNull().alias(f"n{i}"))
        fields.append(F.col(c).alias(f"v{i}"))
    aggs = [F.min(F.struct(*fields)).alias("_first")]
    for name, expr in (extra_aggs or {}).items():
        aggs.append(expr.alias(name))
    grouped = df.groupBy(*keys).agg(*aggs)
    picked = [F.col("_first")[f"v{i}"].alias(c) for i, c in enumerate(order_by + rest)]
    out = grouped.select(*keys, *picked, *list((extra_aggs or {}).keys()))
    return out.select(*df.columns, *list((extra_aggs or {}).keys()))


def new_rows(df: DataFrame, existing: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key is absent from ``existing`` (anti join; null keys never match)."""
    if existing is None:
        return df
    return df.join(existing.select(*keys), list(keys), "left_anti")


def max_key(existing: DataFrame | None, key: str) -> int:
    """Largest surrogate key already used (0 for an empty or missing table)."""
    if existing is None:
        return 0
    row = existing.agg(F.max(key).alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def assign_sequence(df: DataFrame, order_by: Sequence[Column | str] | None, start: int,
                    name: str, stable: bool = False) -> DataFrame:
    """Add ``name`` = start + 1-based position of the row in ``order_by`` order.

    ``order_by`` must be a total order. The rows are range-partitioned and sorted, then
    checkpointed so that partition boundaries cannot change if a task is recomputed;
    only one count per partition reaches the driver. With ``order_by=None`` the rows
    keep their partitioning (no sort): numbers are unique and contiguous but follow no
    particular order, which is all a fact table's surrogate key needs. Rows that are only
    picked from a persisted frame keep their partitions anyway: ``stable`` spares them the checkpoint.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    ordered = df if stable and not order_by else (df.orderBy(*order_by) if order_by else df).checkpoint(eager=True)
    tagged = (ordered.withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)))
    counts = {r["_pid"]: r["n"] for r in tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = [], 0
    for pid in range(max(counts.keys(), default=-1) + 1):
        offsets.append(running)
        running += counts.get(pid, 0)
    if not offsets:
        return ordered.withColumn(name, F.lit(None).cast("long")).select(name, *df.columns)
    offset_array = F.array(*[F.lit(o).cast("long") for o in offsets])
    keyed = tagged.withColumn(
        name, F.lit(start).cast("long") + F.element_at(offset_array, F.col("_pid") + 1)
        + F.col("_local") + F.lit(1))
    return keyed.select(name, *df.columns)


def rank_within_groups(df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str],
                       name: str = "rank", with_size: bool = False) -> DataFrame:
    """1-based position of each row within its group in ``order_by`` order.

    Built on ``assign_sequence`` over (group, order) so that even a group holding most
    rows is spread over many range partitions; the group's first position comes from
    a small aggregate. ``with_size`` adds ``group_size``.
    """
    by = list(by)
    seq = assign_sequence(df, [*by, *order_by], 0, "_seq")
    starts = seq.groupBy(*by).agg(F.min("_seq").alias("_start"), F.count(F.lit(1)).alias("group_size"))
    joined = seq.join(starts, by, "inner") if by else seq.crossJoin(F.broadcast(starts))
    out = joined.withColumn(name, F.col("_seq") - F.col("_start") + 1).drop("_seq", "_start")
    return out if with_size else out.drop("group_size")


def value_positions(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Per group and distinct value: its count and the 1-based positions it spans.

    Values are counted first, so a value repeated in a third of all rows becomes one
    row before anything is sorted. The distinct (group, value) rows are range-sorted and
    checkpointed; cumulative counts come from per-partition totals (collected, one per
    partition) plus a running sum inside each partition. Returns ``by``, ``value``,
    ``n`` (copies), ``first_pos`` and ``last_pos`` (positions within the group) and
    ``group_size``.
    """
    from pyspark.sql import Window

    by = list(by)
    checkpoint_dir(df.sparkSession)
    counts = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("n"))
    ordered = counts.orderBy(*by, value).checkpoint(eager=True).withColumn("_pid", F.spark_partition_id())
    totals = {r["_pid"]: r["t"] for r in ordered.groupBy("_pid").agg(F.sum("n").alias("t")).collect()}
    offsets, running = [], 0
    for pid in range(max(totals.keys(), default=-1) + 1):
        offsets.append(running)
        running += totals.get(pid, 0)
    if not offsets:
        empty = ordered.drop("_pid")
        return empty.select(*by, value, "n", *[F.lit(None).cast("long").alias(c)
                                               for c in ("first_pos", "last_pos", "group_size")])
    offset_array = F.array(*[F.lit(o).cast("long") for o in offsets])
    within = Window.partitionBy("_pid").orderBy(*by, value).rowsBetween(Window.unboundedPreceding, 0)
    placed = ordered.withColumn(
        "_end", F.element_at(offset_array, F.col("_pid") + 1) + F.sum("n").over(within))
    placed = placed.withColumn("_start", F.col("_end") - F.col("n") + 1)
    groups = placed.groupBy(*by).agg(F.min("_start").alias("_g0"), F.sum("n").alias("group_size"))
    joined = placed.join(groups, by, "inner") if by else placed.crossJoin(F.broadcast(groups))
    return joined.select(*by, value, "n", (F.col("_start") - F.col("_g0") + 1).alias("first_pos"),
                         (F.col("_end") - F.col("_g0") + 1).alias("last_pos"), "group_size")
