"""Gap filling from column statistics; statistics are one small row, broadcast back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.profile import exact_quantiles, long_values


def impute_mean(df: DataFrame, cols: Sequence[str], stats_from: DataFrame | None = None) -> DataFrame:
    """Numeric nulls take the column mean (cast back to the column's type).

    ``stats_from`` supplies the rows the means are computed on (default: ``df``).
    """
    means = (stats_from if stats_from is not None else df).agg(*[F.avg(c).alias(f"_m_{c}") for c in cols])
    joined = df.crossJoin(F.broadcast(means))
    out = joined.withColumns({c: F.coalesce(F.col(c), F.col(f"_m_{c}").cast(df.schema[c].dataType))
                              for c in cols})
    return out.select(*df.columns)


def column_modes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Most frequent non-null value per column, ties to the smallest (long form)."""
    long = long_values(df, cols, "string").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("column_name").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("value"))).alias("_b"))
    return best.select("column_name", F.col("_b.value").alias("mode"))


def impute_mode(df: DataFrame, cols: Sequence[str], stats_from: DataFrame | None = None) -> DataFrame:
    """Text nulls take the column's own most frequent value (from ``stats_from`` if given)."""
    source = stats_from if stats_from is not None else df
    modes = column_modes(source, cols).groupBy().pivot("column_name", list(cols)).agg(F.first("mode"))
    modes = modes.select(*[F.col(c).alias(f"_mode_{c}") for c in cols])
    joined = df.crossJoin(F.broadcast(modes))
    out = joined.withColumns({c: F.coalesce(F.col(c), F.col(f"_mode_{c}").cast(df.schema[c].dataType))
                              for c in cols})
    return out.select(*df.columns)


def impute_median(df: DataFrame, col: str, flag: str | None = None) -> DataFrame:
    """Nulls take the exact median of the column; ``flag`` marks filled rows."""
    med = exact_quantiles(df, col, [0.5], names=["_med"])
    joined = df.crossJoin(F.broadcast(med))
    if flag:
        joined = joined.withColumn(flag, F.col(col).isNull())
    out = joined.withColumn(col, F.coalesce(F.col(col), F.col("_med").cast(df.schema[col].dataType)))
    return out.drop("_med")


def impute_group_median(df: DataFrame, col: str, by: Sequence[str], flag: str | None = None) -> DataFrame:
    """Nulls take their group's exact median; a group without values stays null."""
    med = exact_quantiles(df, col, [0.5], by, ["_med"])
    joined = df.join(med, list(by), "left")
    if flag:
        joined = joined.withColumn(flag, F.col(col).isNull() & F.col("_med").isNotNull())
    out = joined.withColumn(col, F.coalesce(F.col(col), F.col("_med")))
    return out.select(*df.columns, *([flag] if flag else []))
