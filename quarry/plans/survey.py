"""Household finance survey: validate coded answers against the data dictionary,
describe, cross-tabulate service access and map reported income sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import profile, quality
from quarry.operators.clean import bin_column, recode
from quarry.session import work_path
from quarry.sources.tables import read_table

INCOME_FLAGS = [f"q8_{i}" for i in range(1, 12)]
SERVICE_FLAGS = ["mobile_money", "savings", "borrowing", "insurance"]
CODED = (["q2", "q3", "q4", "q5", "q6", "q7", *INCOME_FLAGS] + [f"q{i}" for i in range(9, 20)]
         + SERVICE_FLAGS + ["mobile_money_classification"])

# Data dictionary: (column, lowest valid code, highest valid code, zero forbidden).
RULES = ([(c, 0, 1, False) for c in INCOME_FLAGS + SERVICE_FLAGS]
         + [("mobile_money_classification", 0, 3, False)]
         + [(c, 1, 2, False) for c in ["q2", "q6", "q7", "q12", "q14"]]
         + [("q3", 1, 4, False), ("q4", 1, 7, False), ("q5", 1, 6, False), ("q18", 1, 5, False),
            ("q19", 1, 5, False)]
         + [("q9", -1, 7, True), ("q10", -1, 10, True), ("q11", -1, 12, True), ("q13", -1, 6, True),
            ("q15", -1, 6, True), ("q16", -1, 5, True), ("q17", -1, 5, True)])

# Labels of the financial-service class and of mobile-money usage frequency (q16).
SERVICE_CLASS = {0: "none", 1: "other_services_only", 2: "mobile_money_only", 3: "both"}
USAGE = {-1: "not_applicable", 1: "never", 2: "daily", 3: "weekly", 4: "monthly", 5: "less_than_monthly"}
AGE_EDGES = [0, 20, 40, 60, 80, 100]

# Readable names of the question codes.
READABLE = {"q1": "age", "q2": "gender", "q3": "marital_status", "q4": "education", "q5": "land_ownership",
            "q16": "mobile_money_usage"}


def domain_violations(responses: DataFrame) -> DataFrame:
    failures = quality.domain_violations(responses, RULES)
    return failures.groupBy("column_name", "value", "rule").agg(F.count(F.lit(1)).alias("rows"))


def valid_and_rejected(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid responses with all columns, rejected responses with the rules they break)."""
    ok = quality.rule_predicate(RULES)
    valid = responses.where(ok)
    failures = quality.domain_violations(responses.where(~ok), RULES, id_col="respondent_id")
    reasons = failures.groupBy("respondent_id").agg(
        F.array_sort(F.collect_set(F.concat_ws(":", "column_name", F.col("value").cast("string"),
                                               "rule"))).alias("broken_rules"))
    rejected = responses.where(~ok).join(reasons, "respondent_id", "left")
    return valid, rejected


def age_band(col: Column) -> Column:
    return bin_column(col, AGE_EDGES)


def service_class(col: Column) -> Column:
    return recode(col, SERVICE_CLASS, default_passthrough=False)


def usage(col: Column) -> Column:
    return recode(col, USAGE, default_passthrough=False)


def age_band_counts(valid: DataFrame) -> DataFrame:
    return valid.groupBy(age_band(F.col("q1")).alias("age_band"),
                         service_class(F.col("mobile_money_classification")).alias("service_class")).agg(
        F.count(F.lit(1)).alias("n"))


def service_counts(valid: DataFrame) -> DataFrame:
    """Every (group variable, hue variable) cross-tab from one scan and one aggregate."""
    groups = {"gender": F.col("q2").cast("string"), "marital_status": F.col("q3").cast("string"),
              "land_ownership": F.col("q5").cast("string"), "age_band": age_band(F.col("q1"))}
    hues = {"service_class": service_class(F.col("mobile_money_classification")),
            "usage": usage(F.col("q16"))}
    pairs = [(g, "service_class") for g in groups] + [(g, "usage") for g in ["age_band", "gender", "marital_status"]]
    cells = F.array(*[F.struct(F.lit(g).alias("group_variable"), groups[g].alias("group_value"),
                               F.lit(h).alias("hue_variable"), hues[h].alias("hue_value")) for g, h in pairs])
    exploded = valid.select(F.explode(cells).alias("c")).select("c.*")
    return exploded.groupBy("group_variable", "group_value", "hue_variable", "hue_value").agg(
        F.count(F.lit(1)).alias("n"))


def _reported_sources(valid: DataFrame, *keep: Column) -> DataFrame:
    sources = F.filter(F.array(*[F.when(F.col(f) == 1, F.lit(f)) for f in INCOME_FLAGS]), lambda x: x.isNotNull())
    return valid.select(*keep, F.explode(sources).alias("income_source"))


def income_source_counts(valid: DataFrame) -> DataFrame:
    hues = F.array(
        F.struct(F.lit("service_class").alias("hue_variable"),
                 service_class(F.col("mobile_money_classification")).alias("hue_value")),
        F.struct(F.lit("usage").alias("hue_variable"), usage(F.col("q16")).alias("hue_value")))
    rows = _reported_sources(valid, hues.alias("_hues")).select(F.explode("_hues").alias("h"), "income_source")
    return rows.groupBy("h.hue_variable", "h.hue_value", "income_source").agg(F.count(F.lit(1)).alias("n"))


def income_points(valid: DataFrame) -> DataFrame:
    """A point for every located respondent and income source that they report."""
    located = make_points(valid).where(F.col("point").isNotNull())
    return _reported_sources(located, F.col("respondent_id"), F.col("point")).select(
        "respondent_id", "income_source", F.col("point.lon").alias("x"), F.col("point.lat").alias("y"))


def income_map_cells(valid: DataFrame, cell: float = 0.5) -> DataFrame:
    located = valid.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    rows = _reported_sources(located, F.floor(F.col("longitude") / cell).cast("long").alias("cell_x"),
                             F.floor(F.col("latitude") / cell).cast("long").alias("cell_y"))
    return rows.groupBy("cell_x", "cell_y", "income_source").agg(F.count(F.lit(1)).alias("n"))


def coverage_map(valid: DataFrame, most: int = 100, side: float = 8.0, deepest: int = 10) -> DataFrame:
    """Mobile-money coverage by income source, in map cells that are smaller where more respondents live.

    A cell of more than ``most`` respondents is split into four, down to level ``deepest``;
    ``side`` is the length of a level-0 cell in degrees. Respondents are first counted in the
    smallest cells. A cell's number at any level is that of its smallest cells without their last
    bits, so all levels are counted in one pass, and a respondent's cell lies as deep as the
    number of overfull cells around them.
    """
    smallest = side / 2 ** deepest
    fine = ["fine_x", "fine_y"]
    place = [F.floor(F.col(c) / smallest).cast("long").alias(f) for c, f in zip(("longitude", "latitude"), fine)]
    located = valid.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select("*", *place)
    above = lambda level: [F.expr(f"shiftright({f}, {deepest} - {level})").alias(c) for f, c in zip(fine, ("cell_x", "cell_y"))]
    cell = ["level", "cell_x", "cell_y"]
    around = (located.groupBy(*fine).agg(F.count(F.lit(1)).alias("n"))
              .withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(deepest - 1)))).select("*", *above("level")))
    overfull = around.groupBy(*cell).agg(F.sum("n").alias("held")).where(F.col("held") > most).drop("held")
    depth = around.join(overfull, cell, "left_semi").groupBy(*fine).agg(F.count(F.lit(1)).cast("int").alias("level"))
    reported = _reported_sources(located, *[F.col(f) for f in fine], F.col("mobile_money")).groupBy(*fine, "income_source").agg(
        F.count(F.lit(1)).alias("respondents"), F.count_if(F.col("mobile_money") == 1).alias("users"), F.count("mobile_money").alias("known"))
    placed = reported.join(depth, fine, "left").fillna(0, ["level"]).select("*", *above("level"))
    return placed.groupBy(*cell, "income_source").agg(
        F.sum("respondents").alias("respondents"), F.sum("users").alias("users"),
        (F.sum("users") / F.nullif(F.sum("known"), F.lit(0))).alias("coverage"))


def derived_class(responses: DataFrame) -> Column:
    """2·mobile_money + the largest other service flag; null if any flag is null."""
    flags = [F.col(c) for c in SERVICE_FLAGS]
    any_null = F.lit(False)
    for f in flags:
        any_null = any_null | f.isNull()
    return F.when(~any_null, 2 * F.col("mobile_money") + F.greatest(*flags[1:]))


def classification_check(responses: DataFrame) -> DataFrame:
    rows = responses.select("respondent_id", F.col("mobile_money_classification").alias("stored"),
                            derived_class(responses).cast("int").alias("derived"))
    return rows.where(~F.col("stored").eqNullSafe(F.col("derived")))


def describe_age(valid: DataFrame) -> DataFrame:
    d = profile.describe_numeric(valid, ["q1"])
    return d.select("count", "mean", "std", "min", "q25", "median", "q75", "max")


def describe_codes(valid: DataFrame) -> DataFrame:
    d = profile.describe_categorical(valid, CODED, value_type="int")
    return d.select("column_name", "count", "unique", F.col("top").cast("int"), "freq")


def readable(responses: DataFrame) -> DataFrame:
    """Question codes renamed to readable names (the rest unchanged)."""
    return responses.withColumnsRenamed(READABLE)


# ---------------------------------------------------------------- jobs

def _responses(spark, source_dir):
    return read_table(spark, source_dir, "survey_responses")


def _valid(spark, source_dir):
    return valid_and_rejected(_responses(spark, source_dir))[0]


def write_validation(valid: DataFrame, rejected: DataFrame, root: str) -> None:
    valid.write.mode("errorifexists").parquet(f"{root}/valid")
    rejected.write.mode("errorifexists").parquet(f"{root}/rejected")


def domain_violations_job(spark, source_dir):
    return domain_violations(_responses(spark, source_dir))


def valid_rows_job(spark, source_dir):
    valid, rejected = valid_and_rejected(_responses(spark, source_dir))
    root = work_path(spark, "survey_validation", unique=True)
    write_validation(valid, rejected, root)
    return spark.read.parquet(f"{root}/valid").select("respondent_id", "q1", "mobile_money_classification")


def describe_age_job(spark, source_dir):
    return describe_age(_valid(spark, source_dir))


def describe_codes_job(spark, source_dir):
    return describe_codes(_valid(spark, source_dir))


def age_band_counts_job(spark, source_dir):
    return age_band_counts(_valid(spark, source_dir))


def service_counts_job(spark, source_dir):
    return service_counts(_valid(spark, source_dir))


def income_source_counts_job(spark, source_dir):
    return income_source_counts(_valid(spark, source_dir))


def income_points_job(spark, source_dir):
    return income_points(_valid(spark, source_dir))


def income_map_cells_job(spark, source_dir):
    return income_map_cells(_valid(spark, source_dir))


def coverage_map_job(spark, source_dir):
    return coverage_map(_valid(spark, source_dir))


def classification_check_job(spark, source_dir):
    return classification_check(_responses(spark, source_dir))


def survey_study(spark: SparkSession, responses: DataFrame, root: str) -> DataFrame:
    """Whole job: validate, write valid and rejected rows, describe, cross-tabulate, map.

    Returns (section, item, value) rows summarising each stage, the most frequent answer of
    every coded question among them, under the questions' readable names; the full tables
    are written under ``root``.
    """
    valid, rejected = valid_and_rejected(responses)
    write_validation(valid, rejected, root)
    valid = spark.read.parquet(f"{root}/valid")
    service_counts(valid).write.mode("errorifexists").parquet(f"{root}/service_counts")
    income_source_counts(valid).write.mode("errorifexists").parquet(f"{root}/income_source_counts")
    income_map_cells(valid).write.mode("errorifexists").parquet(f"{root}/income_map_cells")
    named = readable(valid)
    age = profile.describe_numeric(named, ["age"])
    profile.describe_categorical(named, [READABLE.get(c, c) for c in CODED], value_type="int").write.mode(
        "errorifexists").parquet(f"{root}/answers")
    answers = spark.read.parquet(f"{root}/answers").where("top IS NOT NULL")
    parts = [
        responses.agg(F.count(F.lit(1)).cast("double").alias("value")).select(
            F.lit("validate").alias("section"), F.lit("responses").alias("item"), "value"),
        valid.agg(F.count(F.lit(1)).cast("double").alias("value")).select(
            F.lit("validate").alias("section"), F.lit("valid").alias("item"), "value"),
        age.select(F.lit("describe").alias("section"), F.lit("mean_age").alias("item"),
                   F.col("mean").alias("value")),
        answers.select(F.lit("describe").alias("section"), F.concat_ws("=", "column_name", F.col("top").cast("string")).alias("item"),
                       F.col("freq").cast("double").alias("value")),
        age_band_counts(valid).select(
            F.lit("age_band_counts").alias("section"),
            F.concat_ws("|", F.coalesce("age_band", F.lit("null")),
                        F.coalesce("service_class", F.lit("null"))).alias("item"),
            F.col("n").cast("double").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def survey_study_job(spark, source_dir):
    return survey_study(spark, _responses(spark, source_dir), work_path(spark, "survey_study", unique=True))


# ---------------------------------------------------------------- the same results as DuckDB SQL

_VALID_PREDICATE = " AND ".join(
    f"({c} IS NULL OR ({c} BETWEEN {lo} AND {hi}" + (f" AND {c} <> 0" if no_zero else "") + "))"
    for c, lo, hi, no_zero in RULES)

DOMAIN_VIOLATIONS_SQL = ("WITH f AS ("
                         + " UNION ALL ".join(
                             [f"SELECT '{c}' AS column_name, {c} AS value, 'range' AS rule FROM survey_responses "
                              f"WHERE {c} < {lo} OR {c} > {hi}" for c, lo, hi, _ in RULES]
                             + [f"SELECT '{c}', {c}, 'zero' FROM survey_responses WHERE {c} = 0"
                                for c, _, _, no_zero in RULES if no_zero])
                         + ") SELECT column_name, value, rule, count(*) AS rows FROM f GROUP BY 1, 2, 3")

VALID_ROWS_SQL = (f"SELECT respondent_id, q1, mobile_money_classification FROM survey_responses "
                  f"WHERE {_VALID_PREDICATE}")

_VALID_SQL = f"SELECT * FROM survey_responses WHERE {_VALID_PREDICATE}"

AGE_BAND_COUNTS_SQL = f"""
SELECT CASE WHEN q1 > 0 AND q1 <= 20 THEN '(0, 20]' WHEN q1 > 20 AND q1 <= 40 THEN '(20, 40]'
            WHEN q1 > 40 AND q1 <= 60 THEN '(40, 60]' WHEN q1 > 60 AND q1 <= 80 THEN '(60, 80]'
            WHEN q1 > 80 AND q1 <= 100 THEN '(80, 100]' END AS age_band,
       CASE mobile_money_classification WHEN 0 THEN 'none' WHEN 1 THEN 'other_services_only'
            WHEN 2 THEN 'mobile_money_only' WHEN 3 THEN 'both' END AS service_class,
       count(*) AS n
FROM ({_VALID_SQL}) GROUP BY 1, 2
"""

DESCRIBE_AGE_SQL = f"""
SELECT count(q1) AS count, avg(q1) AS mean, stddev_samp(q1) AS std, CAST(min(q1) AS DOUBLE) AS min,
       quantile_cont(q1, 0.25) AS q25, quantile_cont(q1, 0.5) AS median, quantile_cont(q1, 0.75) AS q75,
       CAST(max(q1) AS DOUBLE) AS max
FROM ({_VALID_SQL})
"""

CLASSIFICATION_CHECK_SQL = """
WITH d AS (SELECT respondent_id, mobile_money_classification AS stored,
  CASE WHEN mobile_money IS NULL OR savings IS NULL OR borrowing IS NULL OR insurance IS NULL THEN NULL
       ELSE 2 * mobile_money + greatest(savings, borrowing, insurance) END AS derived FROM survey_responses)
SELECT respondent_id, stored, CAST(derived AS INT) AS derived FROM d WHERE stored IS DISTINCT FROM derived
"""

INCOME_MAP_CELLS_SQL = (
    f"WITH v AS ({_VALID_SQL}), s AS ("
    + " UNION ALL ".join(
        f"SELECT CAST(floor(longitude / 0.5) AS BIGINT) AS cell_x, CAST(floor(latitude / 0.5) AS BIGINT) AS cell_y, "
        f"'{f}' AS income_source FROM v WHERE {f} = 1 AND latitude IS NOT NULL AND longitude IS NOT NULL"
        for f in INCOME_FLAGS)
    + ") SELECT cell_x, cell_y, income_source, count(*) AS n FROM s GROUP BY 1, 2, 3")

COVERAGE_MAP_SQL = (
    f"WITH v AS (SELECT * FROM ({_VALID_SQL}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL), "
    "c AS (SELECT v.*, CAST(l AS INT) AS level, CAST(floor(longitude / (8 / 2 ** l)) AS BIGINT) AS cell_x, "
    "CAST(floor(latitude / (8 / 2 ** l)) AS BIGINT) AS cell_y FROM v, range(11) AS t(l)), "
    "h AS (SELECT *, count(*) OVER (PARTITION BY level, cell_x, cell_y) AS held FROM c), "
    "m AS (SELECT * FROM h WHERE held <= 100 OR level = 10 QUALIFY row_number() OVER (PARTITION BY respondent_id ORDER BY level) = 1), "
    "s AS (" + " UNION ALL ".join(f"SELECT level, cell_x, cell_y, '{f}' AS income_source, mobile_money FROM m WHERE {f} = 1" for f in INCOME_FLAGS)
    + ") SELECT level, cell_x, cell_y, income_source, count(*) AS respondents, count(*) FILTER (WHERE mobile_money = 1) AS users, "
    "count(*) FILTER (WHERE mobile_money = 1) / nullif(count(mobile_money), 0) AS coverage FROM s GROUP BY 1, 2, 3, 4")

DESCRIBE_CODES_SQL = (
    f"WITH v AS ({_VALID_SQL}), l AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM v WHERE {c} IS NOT NULL" for c in CODED)
    + "), f AS (SELECT column_name, value, count(*) AS n FROM l GROUP BY 1, 2), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rn FROM f) "
    "SELECT column_name, sum(n) AS count, count(*) AS unique, CAST(max(CASE WHEN rn = 1 THEN value END) AS INT) AS top, "
    "max(CASE WHEN rn = 1 THEN n END) AS freq FROM r GROUP BY column_name")

_LABELS_SQL = f"""
SELECT *,
  CASE WHEN q1 > 0 AND q1 <= 20 THEN '(0, 20]' WHEN q1 > 20 AND q1 <= 40 THEN '(20, 40]'
       WHEN q1 > 40 AND q1 <= 60 THEN '(40, 60]' WHEN q1 > 60 AND q1 <= 80 THEN '(60, 80]'
       WHEN q1 > 80 AND q1 <= 100 THEN '(80, 100]' END AS age_band,
  CASE mobile_money_classification WHEN 0 THEN 'none' WHEN 1 THEN 'other_services_only'
       WHEN 2 THEN 'mobile_money_only' WHEN 3 THEN 'both' END AS service_class,
  CASE q16 WHEN -1 THEN 'not_applicable' WHEN 1 THEN 'never' WHEN 2 THEN 'daily' WHEN 3 THEN 'weekly'
       WHEN 4 THEN 'monthly' WHEN 5 THEN 'less_than_monthly' END AS usage
FROM ({_VALID_SQL})"""

_GROUPS = {"gender": "CAST(q2 AS VARCHAR)", "marital_status": "CAST(q3 AS VARCHAR)",
           "land_ownership": "CAST(q5 AS VARCHAR)", "age_band": "age_band"}
_PAIRS = [(g, "service_class") for g in _GROUPS] + [(g, "usage") for g in ["age_band", "gender", "marital_status"]]

SERVICE_COUNTS_SQL = f"WITH v AS ({_LABELS_SQL}) " + " UNION ALL ".join(
    f"SELECT '{g}' AS group_variable, {_GROUPS[g]} AS group_value, '{h}' AS hue_variable, {h} AS hue_value, "
    f"count(*) AS n FROM v GROUP BY 2, 4" for g, h in _PAIRS)

INCOME_SOURCE_COUNTS_SQL = f"WITH v AS ({_LABELS_SQL}) " + " UNION ALL ".join(
    f"SELECT '{h}' AS hue_variable, {h} AS hue_value, '{f}' AS income_source, count(*) AS n "
    f"FROM v WHERE {f} = 1 GROUP BY 2" for h in ["service_class", "usage"] for f in INCOME_FLAGS)


def make_points(df: DataFrame, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """A point per respondent, x = longitude and y = latitude (null when either is missing)."""
    point = F.when(F.col(lon).isNotNull() & F.col(lat).isNotNull(),
                   F.struct(F.col(lon).alias("lon"), F.col(lat).alias("lat")))
    return df.withColumn("point", point)
