"""Each query with a DuckDB SQL statement of its result gives the same rows as that SQL."""

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import pytest

from quarry.plans import buying_patterns, credit, indicators, order_buckets, order_totals, recruit, survey
from quarry.plans import star_queries as q
from quarry.plans import warehouse_jobs as wj
from quarry.streaming import customer_extracts, daily_revenue

CASES = {
    "credit_clean_types": (credit.clean_types_job, credit.CLEAN_TYPES_SQL),
    "credit_null_counts": (credit.null_counts_job, credit.NULL_COUNTS_SQL),
    "credit_describe_numeric": (credit.describe_numeric_job, credit.DESCRIBE_NUMERIC_SQL),
    "credit_describe_categorical": (credit.describe_categorical_job, credit.DESCRIBE_CATEGORICAL_SQL),
    "credit_label_encode": (credit.label_encode_job, credit.LABEL_ENCODE_SQL),
    "credit_train_test_split": (credit.train_test_split_job, credit.TRAIN_TEST_SPLIT_SQL),
    "order_totals_median_impute": (order_totals.median_impute_job, order_totals.MEDIAN_IMPUTE_SQL),
    "order_totals_iqr_flags": (order_totals.iqr_flags_job, order_totals.IQR_FLAGS_SQL),
    "order_totals_iqr_trim": (order_totals.iqr_trim_job, order_totals.IQR_TRIM_SQL),
    "order_status_value_counts": (order_totals.order_status_value_counts_job,
                                  order_totals.ORDER_STATUS_VALUE_COUNTS_SQL),
    "survey_domain_violations": (survey.domain_violations_job, survey.DOMAIN_VIOLATIONS_SQL),
    "survey_valid_rows": (survey.valid_rows_job, survey.VALID_ROWS_SQL),
    "survey_age_band_counts": (survey.age_band_counts_job, survey.AGE_BAND_COUNTS_SQL),
    "survey_describe_age": (survey.describe_age_job, survey.DESCRIBE_AGE_SQL),
    "survey_classification_check": (survey.classification_check_job, survey.CLASSIFICATION_CHECK_SQL),
    "survey_income_map_cells": (survey.income_map_cells_job, survey.INCOME_MAP_CELLS_SQL),
    "recruit_subscale_scores": (recruit.subscale_scores_job, recruit.SUBSCALE_SCORES_SQL),
    "recruit_risk_flags": (recruit.risk_flags_job, recruit.RISK_FLAGS_SQL),
    "recruit_risk_by_department": (recruit.risk_by_department_job, recruit.RISK_BY_DEPARTMENT_SQL),
    "zip_coordinates": (wj.zip_coordinates_job, wj.ZIP_COORDINATES_SQL),
    "customer_change_detection": (wj.customer_change_detection_job, wj.CUSTOMER_CHANGE_DETECTION_SQL),
    "load_dim_orders": (wj.load_dim_orders_job, wj.LOAD_DIM_ORDERS_SQL),
    "load_dim_products": (wj.load_dim_products_job, wj.LOAD_DIM_PRODUCTS_SQL),
    "load_dim_customer": (wj.load_dim_customer_job, wj.LOAD_DIM_CUSTOMER_SQL),
    "load_dim_sellers": (wj.load_dim_sellers_job, wj.LOAD_DIM_SELLERS_SQL),
    "customer_scd1_latest": (wj.customer_scd1_latest_job, wj.CUSTOMER_SCD1_LATEST_SQL),
    "geolocation_coverage": (wj.geolocation_coverage_job, wj.GEOLOCATION_COVERAGE_SQL),
    "fact_join_funnel": (wj.fact_join_funnel_job, wj.FACT_JOIN_FUNNEL_SQL),
    "warehouse_full_load": (wj.warehouse_full_load_job, wj.WAREHOUSE_FULL_LOAD_SQL),
    "warehouse_restart_after_stop": (wj.warehouse_restart_after_stop_job, wj.WAREHOUSE_RESTART_AFTER_STOP_SQL),
    "revenue_by_city": (wj.revenue_by_city_job, q.REVENUE_BY_CITY_SQL),
    "revenue_by_city_historical": (wj.revenue_by_city_historical_job, q.REVENUE_BY_CITY_HISTORICAL_SQL),
    "customer_version_as_of": (wj.customer_version_as_of_job, q.CUSTOMER_VERSION_AS_OF_SQL),
    "top_cities_recent": (wj.top_cities_recent_job, q.TOP_CITIES_RECENT_SQL),
    "category_by_quarter": (wj.category_by_quarter_job, q.CATEGORY_BY_QUARTER_SQL),
    "satisfaction_summary": (wj.satisfaction_summary_job, q.SATISFACTION_SUMMARY_SQL),
    "order_spend_and_rating": (wj.order_spend_and_rating_job, q.ORDER_SPEND_AND_RATING_SQL),
    "drill_across": (wj.drill_across_job, q.DRILL_ACROSS_SQL),
    "order_value_from_buckets": (order_buckets.order_value_from_buckets_job, q.DRILL_ACROSS_SQL),
    "daily_sales": (wj.daily_sales_job, q.DAILY_SALES_SQL),
    "category_ratings": (wj.category_ratings_job, q.CATEGORY_RATINGS_SQL),
    "customer_cohort_retention": (wj.customer_cohort_retention_job, q.CUSTOMER_COHORT_RETENTION_SQL),
    "active_customers_by_day": (buying_patterns.active_customers_by_day_job, buying_patterns.ACTIVE_CUSTOMERS_BY_DAY_SQL),
    "categories_bought_together": (buying_patterns.categories_bought_together_job, buying_patterns.CATEGORIES_BOUGHT_TOGETHER_SQL),
    "mobile_money_coverage_map": (survey.coverage_map_job, survey.COVERAGE_MAP_SQL),
    "weekly_sales": (wj.weekly_sales_job, q.WEEKLY_SALES_SQL),
    "indicator_long_clean": (indicators.long_clean_job, indicators.LONG_CLEAN_SQL),
    "indicator_median_impute": (indicators.median_impute_job, indicators.MEDIAN_IMPUTE_SQL),
    "indicator_summary_stats": (indicators.summary_stats_job, indicators.SUMMARY_STATS_SQL),
    "indicator_rank_extremes": (indicators.rank_extremes_job, indicators.RANK_EXTREMES_SQL),
    "indicator_histogram": (indicators.histogram_job, indicators.HISTOGRAM_SQL),
    "indicator_trend": (indicators.trend_job, indicators.TREND_SQL),
    "indicator_country_year_matrix": (indicators.country_year_matrix_job, indicators.COUNTRY_YEAR_MATRIX_SQL),
    "indicator_missing_by_group": (indicators.missing_by_group_job, indicators.MISSING_BY_GROUP_SQL),
    "survey_describe_codes": (survey.describe_codes_job, survey.DESCRIBE_CODES_SQL),
    "survey_service_counts": (survey.service_counts_job, survey.SERVICE_COUNTS_SQL),
    "survey_income_source_counts": (survey.income_source_counts_job, survey.INCOME_SOURCE_COUNTS_SQL),
    "recruit_column_pruning": (recruit.column_pruning_job, recruit.COLUMN_PRUNING_SQL),
    "recruit_risk_screen": (recruit.risk_screen_job, recruit.RISK_SCREEN_SQL),
    "order_totals_correlation_matrix": (order_totals.correlation_matrix_job, order_totals.CORRELATION_MATRIX_SQL),
    "order_totals_ols_predict": (order_totals.ols_predict_job, order_totals.OLS_PREDICT_SQL),
    "order_totals_rmse_gap": (order_totals.rmse_gap_job, order_totals.RMSE_GAP_SQL),
    "credit_impute": (credit.impute_job, credit.IMPUTE_SQL),
    "credit_profile": (credit.profile_job, credit.PROFILE_SQL),
    "credit_minmax_scale": (credit.minmax_scale_job, credit.MINMAX_SCALE_SQL),
    "order_totals_regression_study": (order_totals.regression_study_job, order_totals.REGRESSION_STUDY_SQL),
    "order_lines_profile": (order_totals.order_lines_profile_job, wj.ORDER_LINES_PROFILE_SQL),
    "order_totals_histogram_auto": (order_totals.histogram_auto_job, order_totals.HISTOGRAM_AUTO_SQL),
    "ingest_order_lines_quarantine": (wj.ingest_order_lines_quarantine_job, wj.INGEST_ORDER_LINES_QUARANTINE_SQL),
    "write_fact_partitions": (wj.write_fact_partitions_job, wj.WRITE_FACT_PARTITIONS_SQL),
    "stream_daily_revenue": (daily_revenue.stream_daily_revenue_job, wj.STREAM_DAILY_REVENUE_SQL),
    "stream_customer_extracts_scd2": (customer_extracts.stream_customer_extracts_job, wj.LOAD_DIM_CUSTOMER_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "sf0.01", "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_its_sql(spark, data_dir, duck, name):
    job, sql = CASES[name]
    got = job(spark, os.path.join(data_dir, "sf0.01"))
    expect = duck.execute(sql).fetchall()
    cols = got.columns
    assert len(cols) == len(duck.execute(sql).description)
    assert _rows(got.collect()) == _rows(expect)
