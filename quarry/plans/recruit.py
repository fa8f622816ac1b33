"""Recruit personality screening: parse questionnaire answers, score five subscales,
tag high-risk recruits and count risk per department."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.clean import canonicalize_text, clean_headers, column_null_report, flag_rows
from quarry.operators.joins import align_by_key
from quarry.operators.profile import distinct_values
from quarry.operators.quality import unique_violations
from quarry.operators.reshape import pivot_counts
from quarry.session import work_path
from quarry.sources.store import TableStore
from quarry.sources.tables import read_delimited, read_table

ITEMS = [f"item_{i:02d}" for i in range(1, 51)]
# Subscale numbers of the questionnaire and their names.
SUBSCALES = {1: "extraversion", 2: "agreeableness", 3: "conscientiousness", 4: "emotional_stability",
             5: "intellect"}
RISK_SCALES = ["emotional_stability", "conscientiousness", "agreeableness"]
RISK_THRESHOLD = 30
# Spelling variants of a department merged into one name.
DEPARTMENT_FIXES = {"Web dev": "Web Dev"}


def subscale_scores(answers: DataFrame, *carried: str) -> DataFrame:
    """Sum of scores per subscale from '(subscale, score)' cells, with any ``carried`` columns.

    Each cell, with all spaces removed, must read '(' digits ',' digits ')'; other cells
    and unknown subscales are ignored, and a subscale without items scores 0. Every cell
    is parsed once in one projection; the five sums read the parsed columns. Repeated rows
    are removed last, so that only ids and sums are shuffled, not the answers' text.
    A score too large for an int makes its cell unreadable; a total too large for one is null.
    """
    pattern = r"^\((\d+),(\d+)\)$"
    parsed = []
    for i, c in enumerate(ITEMS):
        text = F.replace(F.col(c), F.lit(" "), F.lit(""))
        # regexp_extract gives '' when the cell does not match, so no separate test is needed.
        parsed.append(F.nullif(F.regexp_extract(text, pattern, 1), F.lit("")).try_cast("long").alias(f"_s{i}"))
        parsed.append(F.nullif(F.regexp_extract(text, pattern, 2), F.lit("")).try_cast("int").cast("long").alias(f"_v{i}"))
    cells = answers.select("id", *carried, *parsed)

    def total(k: int):
        terms = [F.coalesce(F.when(F.col(f"_s{i}") == k, F.col(f"_v{i}")), F.lit(0)) for i in range(len(ITEMS))]
        return sum(terms[1:], terms[0]).try_cast("int")

    return cells.select("id", *carried, *[total(k).alias(name) for k, name in SUBSCALES.items()]).distinct()


def parse_scored_items(answers: DataFrame, id_col: str = "id", items=ITEMS) -> DataFrame:
    """Long form of the answers: (id, item, subscale, score) for every parsable cell.

    Spaces are removed and the cell must read '(' digits ',' digits ')'; both numbers are
    whole integers. Unparsable or null cells, and those with over-long numbers, are dropped.
    """
    long = answers.select(id_col, *items).unpivot([id_col], list(items), "item", "_cell")
    text = F.regexp_replace(F.col("_cell"), " ", "")
    pattern = r"^\((\d+),(\d+)\)$"
    return long.where(text.rlike(pattern)).select(
        id_col, "item", F.regexp_extract(text, pattern, 1).try_cast("long").alias("subscale"),
        F.regexp_extract(text, pattern, 2).try_cast("long").alias("score")).where("subscale IS NOT NULL AND score IS NOT NULL")


def risk_flags(scores: DataFrame) -> DataFrame:
    high = F.lit(True)
    for c in RISK_SCALES:
        high = high & (F.col(c) < RISK_THRESHOLD)
    return scores.withColumn("risk", flag_rows(high, "high_risk", "low_risk"))


def department_scores(answers: DataFrame) -> DataFrame:
    """Subscale scores of every recruit with the cleaned department name."""
    named = answers.withColumn("department", canonicalize_text(F.col("department"), DEPARTMENT_FIXES))
    return subscale_scores(named, "department")


def risk_by_department(flags: DataFrame) -> DataFrame:
    return flags.groupBy("department").agg(
        F.count_if(F.col("risk") == "high_risk").alias("high_risk"),
        F.count_if(F.col("risk") == "low_risk").alias("low_risk"))


def risk_screen(spark: SparkSession, answers: DataFrame, root: str | None = None) -> DataFrame:
    """High-risk recruits with department and the three risk scores.

    Checks that ids are unique after removing repeated rows and that every id of the
    answers has its scores and department; writes the risk-by-department table under ``root``.
    """
    flags = risk_flags(department_scores(answers)).checkpoint(eager=True)
    stats = flags.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("id").alias("ids")).first()
    if stats["n"] != stats["ids"]:
        raise AssertionError("ids repeat with different answers after removing exact repeats")
    if answers.agg(F.count_distinct("id")).first()[0] != stats["ids"]:
        raise AssertionError("ids were lost when scores met departments")
    if root:
        risk_by_department(flags).write.mode("errorifexists").parquet(f"{root}/risk_by_department")
    return flags.where(F.col("risk") == "high_risk").select(
        "id", "department", "agreeableness", "conscientiousness", "emotional_stability")


#: What the survey form puts around every question's name.
HEADER_CLUTTER = ["Section 5 of 6 [", "]"]


def screen_from_files(spark: SparkSession, answers_path: str, departments_path: str, root: str) -> DataFrame:
    """Scores, risk and department of every recruit from the two files as delivered.

    Both files are separated by semicolons. Departments are matched by id, never by position;
    a recruit without one keeps a null. Ids that repeat with different answers, or in the
    department file, are an error. Reports on empty columns and departments and the risk
    counts, with a column for each department, are written under ``root``.
    """
    reports = TableStore(spark, root)
    answers = clean_headers(read_delimited(spark, answers_path), HEADER_CLUTTER).withColumnRenamed("ID", "id")
    reports.replace("report_empty_columns", column_null_report(answers).where("all_null").select("column_name"))
    empty = [r[0] for r in reports.read("report_empty_columns").collect() if r[0] not in ITEMS]
    scores = risk_flags(subscale_scores(answers.drop(*empty))).checkpoint(eager=True)
    named = read_delimited(spark, departments_path).toDF("id", "department").withColumn("department", canonicalize_text(F.col("department"), DEPARTMENT_FIXES))
    reports.replace("report_departments", distinct_values(named, "department"))
    for rows, what in ((scores, "answers"), (named, "departments")):
        if unique_violations(rows, ["id"]).first()["violations"]:
            raise AssertionError(f"ids repeat with different {what}")
    matched = align_by_key(scores, named, "id").where(F.col("risk").isNotNull()).checkpoint(eager=True)
    if matched.count() != scores.count():
        raise AssertionError("ids were lost when departments joined")
    departments = sorted(r[0] for r in reports.read("report_departments").collect() if r[0] is not None)
    if departments:
        reports.replace("report_risk_counts", pivot_counts(matched, "risk", "department", departments))
    return matched.select(F.col("id").cast("long").alias("id"), "department", *SUBSCALES.values(), "risk")


# ---------------------------------------------------------------- jobs

def _answers(spark, source_dir):
    return read_table(spark, source_dir, "recruit_answers")


def column_pruning_job(spark, source_dir):
    return column_null_report(_answers(spark, source_dir), dedupe=True)


def subscale_scores_job(spark, source_dir):
    return subscale_scores(_answers(spark, source_dir))


def risk_flags_job(spark, source_dir):
    return risk_flags(subscale_scores(_answers(spark, source_dir))).select("id", "risk")


def risk_by_department_job(spark, source_dir):
    return risk_by_department(risk_flags(department_scores(_answers(spark, source_dir))))


def risk_screen_job(spark, source_dir):
    return risk_screen(spark, _answers(spark, source_dir), work_path(spark, "recruit", unique=True))


# ---------------------------------------------------------------- the same results as DuckDB SQL

def _scale_sum(k: int) -> str:
    terms = []
    for c in ITEMS:
        text = f"replace({c}, ' ', '')"
        terms.append(f"CASE WHEN regexp_full_match({text}, '\\(([0-9]+),([0-9]+)\\)') "
                     f"AND CAST(regexp_extract({text}, '\\(([0-9]+),', 1) AS BIGINT) = {k} "
                     f"THEN CAST(regexp_extract({text}, ',([0-9]+)\\)', 1) AS BIGINT) ELSE 0 END")
    return " + ".join(terms)


SUBSCALE_SCORES_SQL = ("SELECT id, " + ", ".join(f"CAST({_scale_sum(k)} AS INT) AS {name}"
                                                  for k, name in SUBSCALES.items())
                       + " FROM (SELECT DISTINCT * FROM recruit_answers)")

RISK_FLAGS_SQL = (f"SELECT id, CASE WHEN emotional_stability < 30 AND conscientiousness < 30 AND agreeableness < 30 "
                  f"THEN 'high_risk' ELSE 'low_risk' END AS risk FROM ({SUBSCALE_SCORES_SQL})")

RISK_BY_DEPARTMENT_SQL = (f"WITH f AS ({RISK_FLAGS_SQL}), d AS (SELECT DISTINCT id, replace(department, 'Web dev', 'Web Dev') "
                          f"AS department FROM recruit_answers) SELECT department, "
                          f"count(*) FILTER (WHERE risk = 'high_risk') AS high_risk, "
                          f"count(*) FILTER (WHERE risk = 'low_risk') AS low_risk FROM f JOIN d USING (id) "
                          f"GROUP BY department")

# Columns of the questionnaire table, in table order.
ANSWER_COLUMNS = ["id", "department", *ITEMS, "section_6_comment", "referral_code"]

COLUMN_PRUNING_SQL = "WITH d AS (SELECT DISTINCT * FROM recruit_answers) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null, count({c}) = 0 AS all_null, "
    f"count({c}) < count(*) AS any_null FROM d" for c in ANSWER_COLUMNS)

RISK_SCREEN_SQL = (f"WITH s AS ({SUBSCALE_SCORES_SQL}), d AS (SELECT DISTINCT id, replace(department, 'Web dev', "
                   f"'Web Dev') AS department FROM recruit_answers) SELECT s.id, d.department, s.agreeableness, "
                   f"s.conscientiousness, s.emotional_stability FROM s JOIN d USING (id) WHERE "
                   f"s.emotional_stability < 30 AND s.conscientiousness < 30 AND s.agreeableness < 30")
