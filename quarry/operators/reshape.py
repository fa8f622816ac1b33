"""Reshaping, previews and ordered limits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def melt(df: DataFrame, ids: Sequence[str], values: Sequence[str], var_name: str = "variable",
         value_name: str = "value") -> DataFrame:
    """Wide to long, keeping nulls (no shuffle)."""
    return df.unpivot(list(ids), list(values), var_name, value_name)


class DuplicateCells(ValueError):
    pass


def pivot_values(df: DataFrame, index: Sequence[str], column: str, value: str, keys: Sequence) -> DataFrame:
    """One row per index with one column per key, no aggregation; a repeated cell is an error."""
    dup = df.groupBy(*index, column).count().where("count > 1").limit(1).collect()
    if dup:
        raise DuplicateCells(f"more than one value for cell {dup[0].asDict()}")
    return df.groupBy(*index).pivot(column, list(keys)).agg(F.first(value))


def pivot_counts(df: DataFrame, index: str, column: str, keys: Sequence) -> DataFrame:
    """Counts per (index, key) as columns, zero where no row."""
    return df.groupBy(index).pivot(column, list(keys)).count().na.fill(0, [str(k) for k in keys])


def preview(df: DataFrame, n: int, order_by: Sequence[Column | str], end: str = "head") -> DataFrame:
    """First or last n rows in a total order (a top-k, not a full sort)."""
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    if end == "tail":
        cols = [c.desc() for c in cols]
    return df.orderBy(*cols).limit(n)


def top_k(df: DataFrame, col: str, k: int, tie_break: Sequence[str] = ()) -> DataFrame:
    """k largest values, nulls last, ties by ``tie_break`` ascending."""
    return df.orderBy(F.col(col).desc_nulls_last(), *[F.col(c).asc() for c in tie_break]).limit(k)


def bottom_k(df: DataFrame, col: str, k: int, tie_break: Sequence[str] = ()) -> DataFrame:
    """k smallest values, nulls last, ties by ``tie_break`` ascending."""
    return df.orderBy(F.col(col).asc_nulls_last(), *[F.col(c).asc() for c in tie_break]).limit(k)
