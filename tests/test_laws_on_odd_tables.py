"""Laws that hold on any input, checked on the small tables with nulls and repeated keys."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.plans import credit, indicators, order_totals, survey
from quarry.plans import star_queries as q
from quarry.plans import warehouse as wh
from quarry.plans import warehouse_jobs as wj
from quarry.operators.profile import histogram
from quarry.operators.quality import star_constraint_report


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def test_quarantine_outcomes_cover_every_line(spark, odd, scratch):
    out = {r["outcome"]: r["row_count"] for r in wj.ingest_order_lines(spark, odd, f"{scratch}/in").collect()}
    assert sum(out.values()) == spark.read.parquet(f"{odd}/order_lines.parquet").count()


def test_valid_plus_rejected_survey_rows_equal_input(spark, odd):
    responses = spark.read.parquet(f"{odd}/survey_responses.parquet")
    valid, rejected = survey.valid_and_rejected(responses)
    assert valid.count() + rejected.count() == responses.count()
    assert rejected.where(F.size("broken_rules") == 0).count() == 0


def test_credit_nulls_equal_question_marks(spark, odd):
    raw = spark.read.parquet(f"{odd}/credit_applications.parquet")
    cleaned = credit.clean_types(raw)
    for c in credit.TEXT + ["age"]:
        assert cleaned.where(F.col(c).isNull()).count() == raw.where(F.col(c) == "?").count(), c
    imputed = credit.impute_applications(cleaned)
    assert imputed.count() == raw.count()
    assert imputed.where(" OR ".join(f"{c} IS NULL" for c in credit.COLUMNS)).count() == 0


def test_trimmed_plus_flagged_equal_input(spark, odd):
    imputed = order_totals.median_imputed(spark.read.parquet(f"{odd}/order_lines.parquet"))
    flagged = order_totals.iqr_flags(imputed)
    n_flagged = flagged.where("price_outlier OR freight_outlier").count()
    assert order_totals.trimmed(imputed).count() + n_flagged == imputed.count()


def test_indicator_histogram_counts_sum_to_values(spark, odd):
    imputed = indicators.median_imputed(indicators.long_clean(spark.read.parquet(f"{odd}/indicators.parquet")))
    rows = indicators.plausible(imputed).where("year = 2011")
    hist = histogram(rows, "value", 10, ["seriescode"])
    per_series = {r["seriescode"]: r["n"] for r in hist.groupBy("seriescode").agg(F.sum("n").alias("n")).collect()}
    expect = {r["seriescode"]: r["n"] for r in rows.groupBy("seriescode").agg(F.count("*").alias("n")).collect()}
    assert per_series == expect
    assert all(n == 10 for n in hist.groupBy("seriescode").count().select("count").toPandas()["count"])


def test_star_laws_on_odd_tables(spark, odd, scratch):
    src = wh.read_marketplace(spark, odd)
    wh.warehouse_full_load(spark, src, f"{scratch}/wh")
    star = wh.read_star(wh.TableStore(spark, f"{scratch}/wh"))
    dim = star.dim_customer
    assert dim.where("is_current = 1").groupBy("customer_id").count().where("count > 1").count() == 0
    w = Window.partitionBy("customer_id").orderBy("start_date")
    gaps = dim.withColumn("next_start", F.lead("start_date").over(w)).where(
        "next_start IS NOT NULL AND (end_date IS NULL OR end_date <> next_start)")
    assert gaps.count() == 0
    daily = q.daily_sales(star)
    assert daily.agg(F.sum("items")).first()[0] == star.fact_order_items.count()
    total = star.fact_order_items.agg(F.sum(q.payment_value())).first()[0]
    assert q.revenue_by_city_historical(star).agg(F.sum("revenue")).first()[0] == total
    assert star_constraint_report(star).where("violations > 0").count() == 0
