"""Profiling and descriptive statistics, each in as few passes as possible."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.keys import value_positions


def profile(df: DataFrame, with_nulls: bool = False) -> DataFrame:
    """Type, position and non-null count of every column, plus the row total, in one pass."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(cols)])
    stack = ", ".join(f"'{c}', {i + 1}, '{df.schema[c].dataType.simpleString()}', c{i}"
                      for i, c in enumerate(cols))
    out = counts.selectExpr(
        f"stack({len(cols)}, {stack}) as (column_name, position, data_type, non_null)", "_rows as row_count")
    out = out.select("column_name", F.col("position").cast("int"), "data_type",
                     F.col("non_null").cast("long"), F.col("row_count").cast("long"))
    if with_nulls:
        out = out.withColumn("null_count", F.col("row_count") - F.col("non_null")).select(
            "column_name", "position", "data_type", "non_null", "null_count", "row_count")
    return out


def null_counts(df: DataFrame, columns: Sequence[str] | None = None, total_label: str | None = "total",
                pattern: str | None = None) -> DataFrame:
    """Null cells per column (one pass) and, optionally, a total row.

    ``pattern`` keeps only columns whose name matches the regular expression (for example
    ``r"^\\d"`` or ``r"^y\\d{4}$"`` for the year columns of a panel).
    """
    cols = list(columns) if columns is not None else df.columns
    if pattern is not None:
        cols = [c for c in cols if re.search(pattern, c)]
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"c{i}") for i, c in enumerate(cols)])
    stack = ", ".join(f"'{c}', c{i}" for i, c in enumerate(cols))
    per_col = counts.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, null_count)")
    per_col = per_col.select("column_name", F.col("null_count").cast("long"))
    if total_label is None:
        return per_col
    total = per_col.agg(F.sum("null_count").cast("long").alias("null_count")).select(
        F.lit(total_label).alias("column_name"), "null_count")
    return per_col.unionByName(total)


def long_values(df: DataFrame, columns: Sequence[str], value_type: str,
                name: str = "column_name", value: str = "value", ids: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` to (ids..., name, value) after casting to a common type."""
    casted = df.select(*ids, *[F.col(c).cast(value_type).alias(c) for c in columns])
    return casted.unpivot(list(ids), list(columns), name, value)


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                    names: Sequence[str] | None = None) -> DataFrame:
    """Quantiles by linear interpolation at position p·(n−1) of the ascending values.

    Exact, and safe for huge groups and hot values: distinct values are counted and
    placed by cumulative counts (``value_positions``), and only the values covering the
    two order statistics around each position are kept. Nulls are ignored. Returns
    ``by`` columns plus one column per prob.
    """
    by = list(by)
    names = list(names) if names else [f"q{i}" for i in range(len(probs))]
    vals = df.select(*by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    placed = value_positions(vals, by, "_v")
    pos = [(F.lit(float(p)) * (F.col("group_size") - 1)) for p in probs]

    def covers(k):  # k is a 0-based position; the row spans first_pos..last_pos (1-based)
        return (F.col("first_pos") - 1 <= k) & (k <= F.col("last_pos") - 1)

    needed = F.lit(False)
    for p in pos:
        needed = needed | covers(F.floor(p)) | covers(F.ceil(p))
    picked = placed.where(needed)
    aggs = []
    for i, p in enumerate(pos):
        lo = F.max(F.when(covers(F.floor(p)), F.col("_v")))
        hi = F.max(F.when(covers(F.ceil(p)), F.col("_v")))
        frac = F.first(p - F.floor(p))
        aggs.append((lo + (hi - lo) * frac).alias(names[i]))
    return picked.groupBy(*by).agg(*aggs) if by else picked.agg(*aggs)


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per column (long form)."""
    long = long_values(df, columns, "double")
    basic = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    quart = exact_quantiles(long, "value", [0.25, 0.5, 0.75], ["column_name"], ["q25", "median", "q75"])
    out = basic.join(quart, "column_name", "left")
    return out.select("column_name", F.col("count").cast("long"), "mean",
                      F.when(F.col("count") >= 2, F.col("std")).alias("std"),
                      "min", "q25", "median", "q75", "max")


def describe_categorical(df: DataFrame, columns: Sequence[str], value_type: str = "string") -> DataFrame:
    """count, unique, top (ties to the smallest value) and freq per column (long form)."""
    long = long_values(df, columns, value_type)
    # Nulls are counted as a value of their own, so that a column of nulls keeps its row.
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    present = F.col("value").isNotNull()
    out = per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(present, F.col("n"))), F.lit(0)).cast("long").alias("count"),
        F.count("value").cast("long").alias("unique"),
        F.min(F.when(present, F.struct((-F.col("n")).alias("neg"), F.col("value").alias("value")))).alias("_top"))
    return out.select("column_name", "count", "unique", F.col("_top.value").alias("top"),
                      (-F.col("_top.neg")).cast("long").alias("freq"))


def value_counts(df: DataFrame, col: str, distinct_of: str | None = None) -> DataFrame:
    """Frequency per non-null value, most frequent first, ties by value."""
    aggs = [F.count(F.lit(1)).alias("n")]
    if distinct_of:
        aggs.append(F.count_distinct(distinct_of).alias(f"distinct_{distinct_of.rstrip('_id')}s"))
    out = df.where(F.col(col).isNotNull()).groupBy(col).agg(*aggs)
    return out.orderBy(F.col("n").desc(), F.col(col).asc())


def count_unique(df: DataFrame, col: str) -> DataFrame:
    return df.agg(F.count_distinct(col).alias("n_unique"))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    return df.select(col).distinct()


def null_cells_by_group(df: DataFrame, by: str, null_flags: dict) -> DataFrame:
    """Sum over rows of the number of null cells, per group value."""
    per_row = sum((F.when(cond, 1).otherwise(0) for cond in null_flags.values()), F.lit(0))
    return df.groupBy(by).agg(F.sum(per_row).cast("long").alias("missing_cells"))


def histogram(df: DataFrame, value: str, bins: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Equal-width histogram from min to max; bins left-closed, the last also right-closed.

    Empty bins are kept. When min = max every value falls in bin 0.
    """
    by = list(by)
    vals = df.select(*by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    rng = vals.groupBy(*by).agg(F.min("_v").alias("lo"), F.max("_v").alias("hi")) if by else \
        vals.agg(F.min("_v").alias("lo"), F.max("_v").alias("hi"))
    return _binned(vals, rng, by, F.lit(bins))


def _binned(vals: DataFrame, rng: DataFrame, by: list, bins) -> DataFrame:
    rng = rng.withColumn("_bins", bins.cast("int")).withColumn("_w", (F.col("hi") - F.col("lo")) / F.col("_bins"))
    joined = vals.join(rng, by, "inner") if by else vals.crossJoin(F.broadcast(rng))
    near = F.when(F.col("_w") != 0, F.least(F.floor((F.col("_v") - F.col("lo")) / F.col("_w")), F.col("_bins") - 1))
    # The division may round past a bound, so the value is compared with the bounds themselves.
    above = (F.col("_v") >= F.col("lo") + (near + 1) * F.col("_w")) & (near < F.col("_bins") - 1)
    below = (F.col("_v") < F.col("lo") + near * F.col("_w")) & (near > 0)
    idx = F.coalesce(near + F.when(above, 1).when(below, -1).otherwise(0), F.lit(0)).cast("int")
    counts = joined.groupBy(*by, idx.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = rng.select(*by, "lo", "hi", "_w", F.explode(F.sequence(F.lit(0), F.col("_bins") - 1)).alias("bin"))
    out = grid.join(counts, [*by, "bin"], "left")
    return out.select(*by, F.col("bin").cast("int"),
                      (F.col("lo") + F.col("bin") * F.col("_w")).alias("lower"),
                      F.when(F.col("_w") == 0, F.col("lo")).otherwise(
                          F.col("lo") + (F.col("bin") + 1) * F.col("_w")).alias("upper"),
                      F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def histogram_auto(df: DataFrame, value: str) -> DataFrame:
    """Histogram whose width is the narrower of the Freedman-Diaconis and Sturges widths.

    h = min(2·IQR·n^(−1/3), range/(log2 n + 1)), Sturges alone when IQR = 0; the bin
    count is ceil(range / h), at least 1.
    """
    vals = df.select(F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    quart = exact_quantiles(vals, "_v", [0.25, 0.75], names=["q1", "q3"])
    stats = vals.agg(F.count(F.lit(1)).alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi"))
    s = stats.crossJoin(quart)
    rng = F.col("hi") - F.col("lo")
    sturges = rng / (F.log2(F.col("n")) + 1)
    fd = 2 * (F.col("q3") - F.col("q1")) * F.pow(F.col("n"), F.lit(-1.0 / 3.0))
    h = F.when((F.col("q3") - F.col("q1")) == 0, sturges).otherwise(F.least(fd, sturges))
    bins = F.when(rng == 0, F.lit(1)).otherwise(F.greatest(F.ceil(rng / h), F.lit(1)))
    rng_df = s.select("lo", "hi", bins.alias("_nb"))
    return _binned(vals, rng_df, [], F.col("_nb"))


def count_by(df: DataFrame, x: str, hue: str) -> DataFrame:
    """Counts per (x, hue), nulls being values: the data behind a count plot."""
    return df.groupBy(x, hue).agg(F.count(F.lit(1)).alias("n"))


def quartiles(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    q = exact_quantiles(df, col, [0.25, 0.75], by, ["q25", "q75"])
    return q.withColumn("iqr", F.col("q75") - F.col("q25"))


def center_and_range(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Mean, exact median, min and max of a column, per group."""
    basic = df.groupBy(*by).agg(F.avg(col).alias("mean"), F.min(col).alias("min"), F.max(col).alias("max"))
    med = exact_quantiles(df, col, [0.5], by, ["median"])
    return basic.join(med, list(by), "left") if by else basic.crossJoin(med)


def dispersion(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Population standard deviation and the standard error from the sample deviation."""
    return df.groupBy(*by).agg(
        F.stddev_pop(col).alias("std_pop"),
        (F.stddev_samp(col) / F.sqrt(F.count(col))).alias("sem"))


def multi_response_counts(df: DataFrame, flags: Sequence[str], by: Sequence[str], yes=1) -> DataFrame:
    """Per group and flag column, rows whose flag equals ``yes`` (a row may count for many flags)."""
    chosen = F.filter(F.array(*[F.when(F.col(f) == yes, F.lit(f)) for f in flags]), lambda x: x.isNotNull())
    rows = df.select(*by, F.explode(chosen).alias("response"))
    return rows.groupBy(*by, "response").agg(F.count(F.lit(1)).alias("n"))
