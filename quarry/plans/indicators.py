"""Country indicator study: normalise the wide panel, reshape to long readings, impute
per-series medians, rank, summarise, chart data and correlate forest with protected area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import clean, impute, profile, stats
from quarry.session import checkpoint_dir, work_path
from quarry.sources.store import TableStore
from quarry.sources.tables import read_table

YEARS = list(range(1990, 2012))
YEAR_COLUMNS = [f"y{y}" for y in YEARS]
IDS = ["countrycode", "country", "seriescode", "mdg", "series"]
CO2, FOREST, PROTECTED = 749, 567, 616


def long_clean(wide: DataFrame) -> DataFrame:
    """A row per input row and year, blank cells as null and readings as doubles.

    All columns but the five that identify a series and the years are dropped.
    """
    years = clean.blank_to_null(wide.select(*IDS, *YEAR_COLUMNS), YEAR_COLUMNS)
    readings = years.select(*IDS, *[F.col(c).cast("double").alias(c) for c in YEAR_COLUMNS])
    return readings.unpivot(IDS, YEAR_COLUMNS, "_year_col", "value").select(
        *IDS, F.substring("_year_col", 2, 4).cast("int").alias("year"), "value")


def empty_columns(wide: DataFrame) -> DataFrame:
    """The names of all columns of the panel without any reading or text."""
    return clean.column_null_report(clean.blank_to_null(wide)).where("all_null").select("column_name")


def median_imputed(long: DataFrame) -> DataFrame:
    """Nulls take their series' median over all countries and years, flagged ``imputed``."""
    return impute.impute_group_median(long, "value", ["seriescode"], flag="imputed").select(
        *IDS, "year", "value", F.coalesce("imputed", F.lit(False)).alias("imputed"))


def plausible(imputed: DataFrame) -> DataFrame:
    """Non-null readings without the impossible negative CO2 values."""
    return imputed.where(F.col("value").isNotNull() & ~((F.col("seriescode") == CO2) & (F.col("value") < 0)))


def rank_extremes(imputed: DataFrame, years=(1990, 2011), k: int = 5) -> DataFrame:
    """Top and bottom k CO2 readings per year (ties by country, then countrycode).

    Each (year, direction) is an ordered limit over the stored readings of those years, so
    only k rows per list are kept and numbered; no window runs over the whole series.
    """
    checkpoint_dir(imputed.sparkSession)
    base = imputed.where((F.col("seriescode") == CO2) & F.col("year").isin(*years)
                         & F.col("value").isNotNull() & (F.col("value") >= 0)).checkpoint(eager=True)
    out = None
    for direction, by_value in (("top", F.col("value").desc()), ("bottom", F.col("value").asc())):
        order = [by_value, F.col("country").asc(), F.col("countrycode").asc()]
        for y in years:
            top = base.where(F.col("year") == y).orderBy(*order).limit(k)
            part = top.select(F.lit(y).cast("int").alias("year"), F.lit(direction).alias("direction"),
                              F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                              "country", "countrycode", "value", "imputed")
            out = part if out is None else out.unionByName(part)
    return out


def summary_stats(imputed: DataFrame) -> DataFrame:
    """Centre, spread and quartiles per (series, year)."""
    rows = plausible(imputed)
    basic = rows.groupBy("seriescode", "year").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.min("value").alias("min"),
        F.max("value").alias("max"), F.stddev_pop("value").alias("std_pop"),
        (F.stddev_samp("value") / F.sqrt(F.count(F.lit(1)))).alias("sem"))
    q = profile.exact_quantiles(rows, "value", [0.25, 0.5, 0.75], ["seriescode", "year"],
                                ["q25", "median", "q75"])
    out = basic.join(q, ["seriescode", "year"], "left")
    return out.select("seriescode", "year", F.col("n").cast("long"), "mean", "median", "min", "max",
                      "q25", "q75", (F.col("q75") - F.col("q25")).alias("iqr"), "std_pop",
                      F.when(F.col("n") >= 2, F.col("sem")).alias("sem"))


def histogram_2011(imputed: DataFrame, bins: int = 10) -> DataFrame:
    rows = plausible(imputed).where(F.col("year") == 2011)
    return profile.histogram(rows, "value", bins, ["seriescode"])


def trend(imputed: DataFrame, members=None, n_members: int = 6) -> DataFrame:
    """Mean CO2 per member country and year; members default to the smallest codes."""
    rows = imputed.where((F.col("seriescode") == CO2) & F.col("value").isNotNull() & (F.col("value") >= 0))
    if members is None:
        members_df = (imputed.where(F.col("seriescode") == CO2).select("countrycode").distinct()
                      .orderBy("countrycode").limit(n_members))
    else:
        members_df = imputed.sparkSession.createDataFrame([(int(m),) for m in members], "countrycode int")
    picked = rows.join(F.broadcast(members_df), "countrycode", "inner")
    return picked.groupBy("countrycode", "year").agg(
        F.min("country").alias("country"), F.avg("value").alias("mean_value")).select(
        "countrycode", "country", "year", "mean_value")


def country_year_matrix(imputed: DataFrame, series: int = CO2) -> tuple[DataFrame, DataFrame]:
    """(matrix without ambiguous countries, duplicated (countrycode, year) cells)."""
    rows = imputed.where(F.col("seriescode") == series)
    cells = rows.groupBy("countrycode", "year").agg(F.count(F.lit(1)).alias("n"))
    dups = cells.where(F.col("n") > 1)
    clean_rows = rows.join(dups.select("countrycode").distinct(), "countrycode", "left_anti")
    matrix = clean_rows.groupBy("countrycode", "country").pivot("year", YEARS).agg(F.first("value"))
    matrix = matrix.select("countrycode", "country",
                           *[F.col(str(y)).cast("double").alias(f"y{y}") for y in YEARS])
    return matrix, dups.select("countrycode", "year", F.col("n").alias("rows"))


def forest_protected_correlation(imputed: DataFrame, year: int = 1990) -> DataFrame:
    """Pearson and Spearman correlation of log forest share and log protected share."""
    base = imputed.where(F.col("year") == year)
    forest = base.where(F.col("seriescode") == FOREST).select("countrycode", F.col("value").alias("f"))
    prot = base.where(F.col("seriescode") == PROTECTED).select("countrycode", F.col("value").alias("p"))
    pairs = forest.join(prot, "countrycode", "inner").where(
        F.col("f").isNotNull() & F.col("p").isNotNull() & (F.col("f") > 0) & (F.col("p") > 0)).select(
        F.log("f").alias("x"), F.log("p").alias("y"))
    pearson = stats.correlation_test(pairs, "x", "y", "pearson")
    spearman = stats.spearman_test(pairs, "x", "y")
    return pearson.unionByName(spearman)


def missing_by_group(wide: DataFrame) -> DataFrame:
    """Null cells (blank text counts as null) summed per country and per series."""
    flags = {}
    for f in wide.schema.fields:
        c = F.col(f"`{f.name}`")
        flags[f.name] = (c.isNull() | clean.is_blank(c)) if f.dataType.simpleString() == "string" else c.isNull()
    per_row = sum((F.when(cond, 1).otherwise(0) for cond in flags.values()), F.lit(0))
    rows = wide.select(F.col("country"), F.col("series"), per_row.alias("_m"))
    by_country = rows.groupBy(F.col("country").alias("group_value")).agg(F.sum("_m").alias("missing_cells"))
    by_series = rows.groupBy(F.col("series").alias("group_value")).agg(F.sum("_m").alias("missing_cells"))
    return (by_country.select(F.lit("country").alias("grouping"), "group_value", "missing_cells")
            .unionByName(by_series.select(F.lit("series").alias("grouping"), "group_value", "missing_cells"))
            .withColumn("missing_cells", F.col("missing_cells").cast("long")))


# ---------------------------------------------------------------- jobs

def _wide(spark, source_dir):
    return read_table(spark, source_dir, "indicators")


def _imputed(spark, source_dir):
    return median_imputed(long_clean(_wide(spark, source_dir)))


def long_clean_job(spark, source_dir):
    """The long readings; the panel's empty columns are reported beside them."""
    wide = _wide(spark, source_dir)
    TableStore(spark, work_path(spark, "indicators")).replace("report_empty_columns", empty_columns(wide))
    return long_clean(wide)


def median_impute_job(spark, source_dir):
    return _imputed(spark, source_dir)


def rank_extremes_job(spark, source_dir):
    return rank_extremes(_imputed(spark, source_dir))


def summary_stats_job(spark, source_dir):
    return summary_stats(_imputed(spark, source_dir))


def histogram_job(spark, source_dir):
    return histogram_2011(_imputed(spark, source_dir))


def trend_job(spark, source_dir):
    return trend(_imputed(spark, source_dir))


def country_year_matrix_job(spark, source_dir):
    """The matrix; countries left out for ambiguous cells are listed in a table of the shared folder."""
    matrix, duplicates = country_year_matrix(_imputed(spark, source_dir))
    TableStore(spark, work_path(spark, "indicator_reports")).replace("duplicate_cells", duplicates)
    return matrix


def forest_protected_correlation_job(spark, source_dir):
    return forest_protected_correlation(_imputed(spark, source_dir))


def missing_by_group_job(spark, source_dir):
    return missing_by_group(_wide(spark, source_dir))


def indicator_study(spark: SparkSession, wide: DataFrame) -> DataFrame:
    """Whole job in one report: row counts of each stage and the headline results.

    Returns (section, item, value) rows: long size, imputed cells, the extremes, the number
    of series summaries, the bars of every series' 2011 histogram (series:bin), the lines of
    the CO2 trend (country:year), the ambiguous CO2 cells with their number of readings
    (countrycode:year) and both correlations.
    """
    named = lambda *parts: F.concat_ws(":", *[F.col(p).cast("string") for p in parts])
    imputed = median_imputed(long_clean(wide)).checkpoint(eager=True)
    parts = [
        imputed.agg(F.count(F.lit(1)).cast("double").alias("value")).select(
            F.lit("reshape").alias("section"), F.lit("long_rows").alias("item"), "value"),
        imputed.agg(F.count_if("imputed").cast("double").alias("value")).select(
            F.lit("impute").alias("section"), F.lit("imputed_cells").alias("item"), "value"),
        rank_extremes(imputed).select(
            F.lit("rank").alias("section"),
            F.concat_ws(":", F.col("year").cast("string"), "direction", F.col("rank").cast("string"),
                        "country").alias("item"), "value"),
        summary_stats(imputed).agg(F.count(F.lit(1)).cast("double").alias("value")).select(
            F.lit("summary").alias("section"), F.lit("series_years").alias("item"), "value"),
        histogram_2011(imputed).select(
            F.lit("histogram").alias("section"), named("seriescode", "bin").alias("item"), F.col("n").cast("double").alias("value")),
        trend(imputed).select(
            F.lit("trend").alias("section"), named("country", "year").alias("item"), F.col("mean_value").alias("value")),
        country_year_matrix(imputed)[1].select(
            F.lit("duplicate_cells").alias("section"), named("countrycode", "year").alias("item"), F.col("rows").cast("double").alias("value")),
        forest_protected_correlation(imputed).select(
            F.lit("correlation").alias("section"), "method", "coefficient").withColumnsRenamed(
            {"method": "item", "coefficient": "value"}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def indicator_study_job(spark, source_dir):
    return indicator_study(spark, _wide(spark, source_dir))


# ---------------------------------------------------------------- the same results as DuckDB SQL

_YEARS_LIST = ", ".join(str(y) for y in YEARS)
_CELLS_LIST = ", ".join(YEAR_COLUMNS)

LONG_CLEAN_SQL = f"""
WITH v AS (
  SELECT countrycode, country, seriescode, mdg, series, UNNEST([{_YEARS_LIST}]) AS year,
         UNNEST([{_CELLS_LIST}]) AS cell FROM indicators)
SELECT countrycode, country, seriescode, mdg, series, CAST(year AS INT) AS year,
       CASE WHEN cell IS NULL OR regexp_full_match(cell, '\\s*') THEN NULL ELSE CAST(trim(cell) AS DOUBLE) END AS value
FROM v"""

_IMPUTED_SQL = f"""
WITH long AS ({LONG_CLEAN_SQL}),
m AS (SELECT seriescode, median(value) AS m FROM long GROUP BY seriescode),
imputed AS (
  SELECT l.countrycode, l.country, l.seriescode, l.mdg, l.series, l.year, coalesce(l.value, m.m) AS value,
         l.value IS NULL AND m.m IS NOT NULL AS imputed
  FROM long l LEFT JOIN m ON m.seriescode = l.seriescode),
plausible AS (SELECT * FROM imputed WHERE value IS NOT NULL AND NOT (seriescode = {CO2} AND value < 0))"""

MEDIAN_IMPUTE_SQL = _IMPUTED_SQL + "\nSELECT * FROM imputed"

SUMMARY_STATS_SQL = _IMPUTED_SQL + """
SELECT seriescode, year, count(*) AS n, avg(value) AS mean, quantile_cont(value, 0.5) AS median,
       min(value) AS min, max(value) AS max, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.75) AS q75,
       quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr, stddev_pop(value) AS std_pop,
       CASE WHEN count(*) >= 2 THEN stddev_samp(value) / sqrt(count(*)) END AS sem
FROM plausible GROUP BY seriescode, year"""

RANK_EXTREMES_SQL = _IMPUTED_SQL + f"""
, base AS (SELECT * FROM imputed WHERE seriescode = {CO2} AND year IN (1990, 2011) AND value IS NOT NULL
           AND value >= 0),
ranked AS (
  SELECT year, 'top' AS direction, row_number() OVER (PARTITION BY year ORDER BY value DESC, country, countrycode)
         AS rank, country, countrycode, value, imputed FROM base
  UNION ALL
  SELECT year, 'bottom', row_number() OVER (PARTITION BY year ORDER BY value ASC, country, countrycode),
         country, countrycode, value, imputed FROM base)
SELECT year, direction, CAST(rank AS INT) AS rank, country, countrycode, value, imputed FROM ranked WHERE rank <= 5"""

HISTOGRAM_SQL = _IMPUTED_SQL + """
, v AS (SELECT seriescode, value FROM plausible WHERE year = 2011),
r AS (SELECT seriescode, min(value) AS lo, max(value) AS hi, (max(value) - min(value)) / 10 AS w FROM v GROUP BY 1),
c AS (SELECT v.seriescode, CAST(CASE WHEN r.w = 0 THEN 0 ELSE least(floor((v.value - r.lo) / r.w), 9) END AS INT) AS bin,
             count(*) AS n FROM v JOIN r USING (seriescode) GROUP BY 1, 2),
g AS (SELECT r.*, CAST(b AS INT) AS bin FROM r, range(10) t(b))
SELECT g.seriescode, g.bin, g.lo + g.bin * g.w AS lower,
       CASE WHEN g.w = 0 THEN g.lo ELSE g.lo + (g.bin + 1) * g.w END AS upper, coalesce(c.n, 0) AS n
FROM g LEFT JOIN c ON c.seriescode = g.seriescode AND c.bin = g.bin"""

TREND_SQL = _IMPUTED_SQL + f"""
, members AS (SELECT DISTINCT countrycode FROM imputed WHERE seriescode = {CO2} ORDER BY countrycode LIMIT 6)
SELECT countrycode, min(country) AS country, year, avg(value) AS mean_value
FROM imputed WHERE seriescode = {CO2} AND value IS NOT NULL AND value >= 0
  AND countrycode IN (SELECT countrycode FROM members)
GROUP BY countrycode, year"""

COUNTRY_YEAR_MATRIX_SQL = _IMPUTED_SQL + f"""
, rows AS (SELECT * FROM imputed WHERE seriescode = {CO2}),
dups AS (SELECT DISTINCT countrycode FROM rows GROUP BY countrycode, year HAVING count(*) > 1)
SELECT countrycode, country, """ + ", ".join(
    f"max(CASE WHEN year = {y} THEN value END) AS y{y}" for y in YEARS) + """
FROM rows WHERE countrycode NOT IN (SELECT countrycode FROM dups) GROUP BY countrycode, country"""

# Columns of the raw indicator panel, in table order.
RAW_COLUMNS = IDS + [f"y{y}" for y in range(1990, 2014)] + ["footnotes", "type"]
_TEXT_RAW = set(RAW_COLUMNS) - {"countrycode", "seriescode"}

MISSING_BY_GROUP_SQL = "WITH m AS (SELECT country, series, " + " + ".join(
    (f"CASE WHEN {c} IS NULL OR regexp_full_match({c}, '\\s*') THEN 1 ELSE 0 END" if c in _TEXT_RAW
     else f"CASE WHEN {c} IS NULL THEN 1 ELSE 0 END") for c in RAW_COLUMNS) + """ AS missing FROM indicators)
SELECT 'country' AS grouping, country AS group_value, sum(missing) AS missing_cells FROM m GROUP BY country
UNION ALL
SELECT 'series', series, sum(missing) FROM m GROUP BY series"""
