"""Column selection, renaming, type and text clean-up, binning and outlier fences."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quarry.operators.profile import exact_quantiles


def select_columns(df: DataFrame, keep: Sequence[str] | None = None,
                   drop: Sequence[str] | None = None) -> DataFrame:
    out = df.select(*keep) if keep is not None else df
    return out.drop(*drop) if drop else out


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))


def clean_headers(df: DataFrame, remove: Sequence[str]) -> DataFrame:
    """Remove literal fragments from every header; colliding results are an error."""
    names = []
    for c in df.columns:
        for frag in remove:
            c = c.replace(frag, "")
        names.append(c.strip())
    if len(set(names)) != len(names):
        raise ValueError("cleaned headers collide")
    return df.toDF(*names)


def cast_columns(df: DataFrame, types: Mapping[str, str], safe: bool = False) -> DataFrame:
    """Cast named columns; ``safe`` turns unparsable values into null instead of failing."""
    return df.withColumns({c: (F.col(c).try_cast(t) if safe else F.col(c).cast(t)) for c, t in types.items()})


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def sentinel_to_null(df: DataFrame, token: str = "?", columns: Sequence[str] | None = None) -> DataFrame:
    """Whole-cell ``token`` becomes null in text columns; other text is untouched."""
    cols = list(columns) if columns is not None else string_columns(df)
    return df.withColumns({c: F.nullif(F.col(c), F.lit(token)) for c in cols})


def is_blank(col: Column) -> Column:
    """True for empty or white-space-only text."""
    return col.rlike(r"^\s*$")


def blank_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    cols = list(columns) if columns is not None else string_columns(df)
    return df.withColumns({c: F.when(~is_blank(F.col(c)), F.col(c)) for c in cols})


def recode(col: Column, mapping: Mapping, default_passthrough: bool = True) -> Column:
    """Codes to labels through a literal map; unmapped values pass through as text."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    mapped = F.try_element_at(m, col)
    return F.coalesce(mapped, col.cast("string")) if default_passthrough else mapped


def canonicalize_text(col: Column, replacements: Mapping[str, str]) -> Column:
    """Substring replacements applied in order (exact, case-sensitive)."""
    out = col
    for old, new in replacements.items():
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def drop_value(df: DataFrame, col: str, value) -> DataFrame:
    """Remove rows equal to a known bad value; nulls are kept."""
    return df.where(~F.col(col).eqNullSafe(F.lit(value)))


def flag_rows(condition: Column, yes: str, no: str) -> Column:
    """``yes`` where the condition is true, ``no`` where false or null."""
    return F.when(condition, F.lit(yes)).otherwise(F.lit(no))


def bin_column(col: Column, edges: Sequence[float]) -> Column:
    """Right-closed bins ``(a, b]`` labelled as text; out of range (or null) gives null."""
    out = None
    for a, b in zip(edges[:-1], edges[1:]):
        label = f"({a}, {b}]"
        cond = (col > a) & (col <= b)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def column_null_report(df: DataFrame, dedupe: bool = False) -> DataFrame:
    """Per column: non-null cells and whether it is entirely or partly empty (one pass)."""
    rows = df.distinct() if dedupe else df
    cols = rows.columns
    counts = rows.agg(F.count(F.lit(1)).alias("_rows"),
                      *[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(cols)])
    stack = ", ".join(f"'{c}', c{i}" for i, c in enumerate(cols))
    out = counts.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, non_null)", "_rows")
    return out.select("column_name", F.col("non_null").cast("long"),
                      (F.col("non_null") == 0).alias("all_null"),
                      (F.col("non_null") < F.col("_rows")).alias("any_null"))


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop columns that are null in every row (one aggregate decides the schema)."""
    report = column_null_report(df).where("all_null").select("column_name").collect()
    return df.drop(*[r["column_name"] for r in report])


def drop_incomplete_columns(df: DataFrame) -> DataFrame:
    """Drop columns with any null."""
    report = column_null_report(df).where("any_null").select("column_name").collect()
    return df.drop(*[r["column_name"] for r in report])


def log_finite(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Natural log, keeping rows whose value is positive and finite."""
    c = F.col(col)
    kept = df.where(c.isNotNull() & (c > 0) & (c < F.lit(float("inf"))))
    return kept.withColumn(out or col, F.log(c))


def iqr_fences(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """One row with ``<col>_lo`` and ``<col>_hi`` fences from exact quartiles.

    All columns go through one grouped quantile pass over their long form.
    """
    long = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [], list(cols), "_column", "_value")
    q = exact_quantiles(long, "_value", [0.25, 0.75], ["_column"], ["q1", "q3"])
    fences = []
    iqr = F.col("q3") - F.col("q1")
    for c in cols:
        mine = F.col("_column") == c
        fences.append(F.max(F.when(mine, F.col("q1") - k * iqr)).alias(f"{c}_lo"))
        fences.append(F.max(F.when(mine, F.col("q3") + k * iqr)).alias(f"{c}_hi"))
    return q.agg(*fences)


def flag_iqr_outliers(df: DataFrame, cols: Sequence[str], flags: Sequence[str], k: float = 1.5,
                      fences: DataFrame | None = None) -> DataFrame:
    """Per-cell flag: strictly outside the fences; a value on a fence or null is not."""
    fences = fences if fences is not None else iqr_fences(df, cols, k)
    joined = df.crossJoin(F.broadcast(fences))
    for c, name in zip(cols, flags):
        v = F.col(c)
        joined = joined.withColumn(name, F.coalesce((v < F.col(f"{c}_lo")) | (v > F.col(f"{c}_hi")),
                                                    F.lit(False)))
    return joined.drop(*fences.columns)


def drop_iqr_outliers(flagged: DataFrame, flags: Sequence[str]) -> DataFrame:
    any_flag = F.lit(False)
    for f in flags:
        any_flag = any_flag | F.col(f)
    return flagged.where(~F.coalesce(any_flag, F.lit(False))).drop(*flags)


def filter_rows(df: DataFrame, predicate: Column | None = None, **equals) -> DataFrame:
    """Keep rows matching a predicate and/or column = value (a list value means any of them)."""
    cond = predicate if predicate is not None else F.lit(True)
    for col, value in equals.items():
        cond = cond & (F.col(col).isin(list(value)) if isinstance(value, (list, tuple, set))
                       else F.col(col) == F.lit(value))
    return df.where(cond)
