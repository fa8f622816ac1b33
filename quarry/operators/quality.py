"""Data-quality checks. Each returns a report DataFrame; callers decide whether to raise."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.sources.star_schema import FOREIGN_KEYS, UNIQUE_KEYS, not_null_columns


def unique_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key occurs more than once (nulls equal), as a DataFrame with one value."""
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return grouped.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0))
                       .cast("long").alias("violations"))


def not_null_violations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Null count per column, in one pass, as (column, violations)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return counts.selectExpr(f"stack({len(cols)}, {stack}) as (columns, violations)")


def orphan_keys(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str) -> DataFrame:
    """Child rows whose key is absent from the parent (a null key is absent)."""
    return child.join(parent.select(F.col(parent_col).alias("_pk")).distinct(),
                      F.col(child_col) == F.col("_pk"), "left_anti")


def star_constraint_report(star) -> DataFrame:
    """Violations of every unique, not-null and foreign-key constraint of the star."""
    parts = []
    for table, keysets in UNIQUE_KEYS.items():
        df = star.table(table)
        for keys in keysets:
            parts.append(unique_violations(df, keys).select(
                F.lit(table).alias("table_name"), F.lit("unique").alias("check_name"),
                F.lit(",".join(keys)).alias("columns"), "violations"))
    for table in UNIQUE_KEYS:
        cols = not_null_columns(table)
        parts.append(not_null_violations(star.table(table), cols).select(
            F.lit(table).alias("table_name"), F.lit("not_null").alias("check_name"), "columns",
            F.col("violations").cast("long").alias("violations")))
    for child, col, parent, pcol in FOREIGN_KEYS:
        orphans = orphan_keys(star.table(child).select(col), star.table(parent), col, pcol)
        parts.append(orphans.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(child).alias("table_name"), F.lit("foreign_key").alias("check_name"),
            F.lit(col).alias("columns"), F.col("violations").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def enrichment_coverage(tables: Mapping[str, DataFrame], probe_col: str) -> DataFrame:
    """Per entity: total rows and rows lacking the looked-up value."""
    parts = [df.agg(F.count(F.lit(1)).alias("total_rows"),
                    F.count_if(F.col(probe_col).isNull()).alias("missing_coordinates"))
             .select(F.lit(name).alias("entity"), "total_rows", "missing_coordinates")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_shape(before: DataFrame, after: DataFrame, expect: str) -> None:
    """Raise unless the row counts relate as expected: 'same', 'fewer' or 'not_more'."""
    nb, na = before.count(), after.count()
    ok = {"same": na == nb, "fewer": na < nb, "not_more": na <= nb}[expect]
    if not ok:
        raise AssertionError(f"row count check '{expect}' failed: {nb} before, {na} after")


def domain_violations(df: DataFrame, rules: Sequence[tuple[str, int, int, bool]],
                      id_col: str | None = None) -> DataFrame:
    """Exploded rule failures: one row per (row, column, value, rule) broken.

    ``rules`` holds (column, low, high, zero_forbidden); bounds are inclusive and nulls
    pass. A value outside [low, high] breaks 'range'; a zero where zero is forbidden
    breaks 'zero'.
    """
    failures = []
    for col, lo, hi, no_zero in rules:
        c = F.col(col)
        failures.append(F.when(c.isNotNull() & ((c < lo) | (c > hi)),
                               F.struct(F.lit(col).alias("column_name"), c.cast("int").alias("value"),
                                        F.lit("range").alias("rule"))))
        if no_zero:
            failures.append(F.when(c == 0, F.struct(F.lit(col).alias("column_name"),
                                                    c.cast("int").alias("value"),
                                                    F.lit("zero").alias("rule"))))
    keep = [id_col] if id_col else []
    exploded = df.select(*keep, F.explode(F.filter(F.array(*failures), lambda x: x.isNotNull())).alias("f"))
    return exploded.select(*keep, "f.column_name", "f.value", "f.rule")


def rule_predicate(rules: Sequence[tuple[str, int, int, bool]]) -> Column:
    """True when a row breaks no rule (nulls pass)."""
    ok = F.lit(True)
    for col, lo, hi, no_zero in rules:
        c = F.col(col)
        good = c.isNull() | (c.between(lo, hi) & (~(c == 0) if no_zero else F.lit(True)))
        ok = ok & good
    return ok


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def added_unique_violations(previous: DataFrame, added: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows in duplicate key groups that involve an added row (nulls equal).

    Earlier rows are assumed valid, so only groups touched by the added rows can break a
    key: those groups are the added keys plus the earlier rows sharing them (a semi join
    that scans the earlier key columns without shuffling them against each other).
    """
    new, old = added.select(*keys), previous.select(*keys)
    touched = old.join(new, _null_safe_on(old, new, keys), "left_semi")
    return unique_violations(touched.unionByName(new), keys)


def added_rows_constraint_report(star, previous: dict, added: dict, full: Sequence[str] = ()) -> DataFrame:
    """Constraint report for one load: added rows of append-only tables, whole ``full`` tables.

    ``previous`` and ``added`` map table names to DataFrames of the rows before the load
    and the rows it appended. Foreign keys of added child rows are checked against the
    whole parent tables.
    """
    parts = []
    for table, keysets in UNIQUE_KEYS.items():
        whole = table in full
        if not whole and table not in added:
            continue
        for keys in keysets:
            report = (unique_violations(star.table(table), keys) if whole
                      else added_unique_violations(previous[table], added[table], keys))
            parts.append(report.select(
                F.lit(table).alias("table_name"), F.lit("unique").alias("check_name"),
                F.lit(",".join(keys)).alias("columns"), "violations"))
        rows = star.table(table) if whole else added[table]
        parts.append(not_null_violations(rows, not_null_columns(table)).select(
            F.lit(table).alias("table_name"), F.lit("not_null").alias("check_name"), "columns",
            F.col("violations").cast("long").alias("violations")))
    for child, col, parent, pcol in FOREIGN_KEYS:
        if child not in added and child not in full:
            continue
        rows = star.table(child) if child in full else added[child]
        orphans = orphan_keys(rows.select(col), star.table(parent), col, pcol)
        parts.append(orphans.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(child).alias("table_name"), F.lit("foreign_key").alias("check_name"),
            F.lit(col).alias("columns"), F.col("violations").cast("long")))
    if not parts:
        return star.dim_date.sparkSession.createDataFrame(
            [], "table_name string, check_name string, columns string, violations bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
