"""Joins: deduplicated enrichment, semi and anti joins, alignment and as-of lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.keys import new_rows, smallest_per_key


def enrich(df: DataFrame, lookup: DataFrame, left_on: str, right_on: str,
           order_by: Sequence[str] = ()) -> DataFrame:
    """Left join to a lookup reduced to one row per key first, so rows never multiply."""
    one = smallest_per_key(lookup, [right_on], list(order_by))
    one = one.withColumnRenamed(right_on, left_on) if right_on != left_on else one
    return df.join(one, left_on, "left")


def covered_by(df: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Rows whose key is in the dimension; adds no columns (left semi join)."""
    return df.join(dim.select(key), key, "left_semi")


def missing_from(df: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose (composite) key is not in ``existing`` (left anti join)."""
    return new_rows(df, existing, keys)


def align_by_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Full outer join on a key, keeping rows present on either side."""
    return left.join(right, key, "full")


def as_of(dim: DataFrame, at: Column | str, start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Versions valid on a date: start <= at < end, an open end being current."""
    a = F.lit(at).cast("date") if isinstance(at, str) else at
    return dim.where((F.col(start) <= a) & (F.col(end).isNull() | (a < F.col(end))))


def as_of_join(df: DataFrame, dim: DataFrame, key: str, at: str, start: str = "start_date",
               end: str = "end_date", prefix: str = "v_") -> DataFrame:
    """Each row with the dimension version valid at ``df[at]`` (left join; equi-join on key
    with the half-open interval as residual, so versions of one key never fan out)."""
    versions = dim.select(*[F.col(c).alias(prefix + c) for c in dim.columns])
    cond = ((F.col(key) == F.col(prefix + key)) & (F.col(prefix + start) <= F.col(at))
            & (F.col(prefix + end).isNull() | (F.col(at) < F.col(prefix + end))))
    return df.join(versions, cond, "left").drop(prefix + key)
