"""Slowly changing dimensions: change detection, type-2 history and type-1 overwrite.

Extracts are applied in date order, but the work is expressed in closed form: the
current versions and the incoming rows are put on one timeline per entity and a
``lag`` over it tells new, changed and unchanged rows apart. Per entity the timeline
holds at most one row per extract, so the window never gathers a large group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def classify_changes(baseline: DataFrame | None, incoming: DataFrame, key: str, at: str,
                     tracked: Sequence[str], carried: Sequence[str] = ()) -> DataFrame:
    """Label each incoming row 'new', 'changed' or 'unchanged'; other ``carried`` columns of it stay.

    ``baseline`` holds the current values (``key``, ``at``, tracked columns) before the
    incoming rows; ``incoming`` has one row per (key, at), all later than the baseline.
    A row is 'new' when nothing came before it, 'changed' when a tracked column differs
    from the previous row (two nulls being equal), else 'unchanged'.
    """
    cols = [key, at, *tracked]
    rows = incoming.select(*cols, *[c for c in carried if c not in cols]).withColumn("_from_base", F.lit(False))
    if baseline is not None:
        rows = rows.unionByName(baseline.select(*cols).withColumn("_from_base", F.lit(True)), allowMissingColumns=True)
    w = Window.partitionBy(key).orderBy(at)
    had_prev = F.lag(F.col(at)).over(w).isNotNull()
    same = F.lit(True)
    for c in tracked:
        same = same & _same(F.col(c), F.lag(F.col(c)).over(w))
    labelled = rows.withColumn(
        "change_type",
        F.when(~had_prev, F.lit("new")).when(~same, F.lit("changed")).otherwise(F.lit("unchanged")))
    return labelled.where(~F.col("_from_base")).drop("_from_base")


def scd2_versions(existing: DataFrame | None, incoming: DataFrame, key: str, at: str,
                  tracked: Sequence[str], carried: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Type-2 merge: returns (kept and closed existing rows, new versions without keys).

    ``existing`` has ``start_date``, ``end_date`` and ``is_current``; ``incoming`` has one
    row per (key, at) later than every applied extract. A new or changed row opens a
    version with ``start_date = at`` carrying ``carried`` columns; the version it
    replaces gets ``end_date = at`` and ``is_current = 0``. Unchanged and absent keys are
    left alone, and untracked columns never open a version.
    """
    baseline = None
    if existing is not None:
        baseline = existing.where(F.col("is_current") == 1).select(
            key, F.col("start_date").alias(at), *tracked)
    opened = classify_changes(baseline, incoming, key, at, tracked, carried).where(F.col("change_type") != "unchanged")
    w = Window.partitionBy(key).orderBy("start_date")
    new_versions = (opened.select(key, *carried, F.col(at).alias("start_date"))
                    .withColumn("end_date", F.lead("start_date").over(w))
                    .withColumn("is_current", F.when(F.col("end_date").isNull(), 1).otherwise(0)))
    if existing is None:
        return None, new_versions
    first_new = new_versions.groupBy(key).agg(F.min("start_date").alias("_closed_at"))
    current = existing.where(F.col("is_current") == 1).join(first_new, key, "left")
    closed = (current.withColumn("end_date", F.coalesce(F.col("_closed_at"), F.col("end_date")))
              .withColumn("is_current", F.when(F.col("_closed_at").isNull(), F.col("is_current"))
                          .otherwise(F.lit(0)))
              .drop("_closed_at"))
    kept = existing.where(F.col("is_current") != 1).unionByName(closed.select(*existing.columns))
    return kept, new_versions


def carry_keys(existing: DataFrame, corrected: DataFrame, key: str, surrogate: str, tracked: Sequence[str]) -> DataFrame:
    """Corrected versions with the ``surrogate`` keys of the versions they continue; new versions have none.

    A late extract can only lengthen, cut or split versions. So each old version overlaps a
    corrected one of equal tracked values, and no corrected version overlaps two. Where a
    version was split, its last part keeps the key: sales that refer to a customer's current
    version go on doing so.
    """
    old = existing.select(F.col(surrogate), F.col(key).alias("_key"), F.col("start_date").alias("_from"), F.col("end_date").alias("_to"),
                          *[F.col(c).alias(f"_{c}") for c in tracked])
    meets = ((F.col(key) == F.col("_key")) & F.coalesce(F.col("start_date") < F.col("_to"), F.lit(True))
             & F.coalesce(F.col("end_date") > F.col("_from"), F.lit(True)))
    for c in tracked:
        meets = meets & _same(F.col(c), F.col(f"_{c}"))
    # A customer has at most one version an extract, so no group is large.
    kept = (corrected.join(old, meets).groupBy(surrogate).agg(F.max(F.struct("start_date", key)).alias("_at"))
            .select(surrogate, F.col("_at.start_date").alias("start_date"), F.col(f"_at.{key}").alias(key)))
    return corrected.join(kept, [key, "start_date"], "left")


def overlapping_versions(versions: DataFrame, key: str) -> DataFrame:
    """Versions that end after the next one of their key starts, or never although one follows."""
    following = F.lead("start_date").over(Window.partitionBy(key).orderBy("start_date"))
    return versions.withColumn("next_start", following).where("next_start IS NOT NULL AND (end_date IS NULL OR end_date > next_start)")


def latest_per_key(rows: DataFrame, key: str, at: str, values: Sequence[str]) -> DataFrame:
    """Per key: the values of the row with the largest ``at``, plus first and last ``at``."""
    packed = F.struct(F.col(at).alias("at"), *[F.col(c).alias(c) for c in values])
    agg = rows.groupBy(key).agg(F.max(packed).alias("_last"), F.min(at).alias("first_seen"))
    return agg.select(key, *[F.col("_last")[c].alias(c) for c in values],
                      F.col("_last.at").alias(f"last_{at}"), "first_seen")


def scd1_merge(existing: DataFrame | None, incoming: DataFrame, key: str,
               values: Sequence[str], stamp: str) -> tuple[DataFrame, DataFrame]:
    """Type-1 upsert: returns (existing rows, overwritten where incoming has the key; new keys).

    The surrogate key of an existing row is kept; rows of new keys are returned
    separately so the caller can number them.
    """
    inc = incoming.select(key, *[F.col(c).alias(f"_in_{c}") for c in values],
                          F.col(stamp).alias("_in_stamp"))
    if existing is None:
        return None, incoming
    joined = existing.join(inc, key, "left")
    updated = joined.select(
        *[F.when(F.col("_in_stamp").isNotNull(), F.col(f"_in_{c}")).otherwise(F.col(c)).alias(c)
          if c in values else
          (F.coalesce(F.col("_in_stamp"), F.col(c)).alias(c) if c == stamp else F.col(c))
          for c in existing.columns])
    fresh = incoming.join(existing.select(key), key, "left_anti")
    return updated, fresh
