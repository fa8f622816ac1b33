"""Order-total regression study: per-order totals, median imputation, IQR trimming,
seeded split, OLS of total price on total freight, diagnostics and error comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import clean, impute, profile, stats
from quarry.operators.ml import hash_split
from quarry.plans.warehouse import collapse_order_lines
from quarry.session import checkpoint_dir, work_path
from quarry.sources.tables import read_table

MEASURES = ["n_items", "n_sellers", "total_price", "total_freight"]
SPLIT_SEED = 101
TEST_SHARE = 0.3
Y, X = "total_price", "total_freight"


def order_totals(order_lines: DataFrame) -> DataFrame:
    """One row per order from its collapsed lines: counts and money totals as doubles."""
    lines = collapse_order_lines(order_lines)
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("double").alias("n_items"),
        F.count_distinct("seller_id").cast("double").alias("n_sellers"),
        F.sum("price").cast("double").alias("total_price"),
        F.sum("freight_value").cast("double").alias("total_freight"))


def median_imputed(order_lines: DataFrame) -> DataFrame:
    checkpoint_dir(order_lines.sparkSession)
    totals = order_totals(order_lines).checkpoint(eager=True)  # read for the median and again to fill gaps
    out = impute.impute_median(totals, Y, flag="imputed")
    return out.select("order_id", *MEASURES, "imputed")


def iqr_flags(imputed: DataFrame) -> DataFrame:
    """Outlier flags for price and freight, fences from the full imputed data."""
    return clean.flag_iqr_outliers(imputed, [Y, X], ["price_outlier", "freight_outlier"])


def trimmed(imputed: DataFrame, check: bool = True) -> DataFrame:
    """Rows with neither flag; optionally checks trimmed + flagged = input."""
    flagged = iqr_flags(imputed).checkpoint(eager=True)
    kept = clean.drop_iqr_outliers(flagged, ["price_outlier", "freight_outlier"])
    if check:
        row = flagged.agg(F.count(F.lit(1)).alias("n"),
                          F.count_if(F.col("price_outlier") | F.col("freight_outlier")).alias("f")).first()
        if kept.count() + row["f"] != row["n"]:
            raise AssertionError("trimmed plus flagged rows do not equal the input rows")
    return kept


def split_rows(trim: DataFrame) -> DataFrame:
    splits = hash_split(trim, "order_id", SPLIT_SEED, TEST_SHARE)
    return trim.join(splits, "order_id", "inner")


def fit_table(split: DataFrame) -> DataFrame:
    return stats.ols_from_sums(stats.ols_sufficient(split.where(F.col("split") == "train"), Y, X), X)


def coefficients(fit: DataFrame) -> tuple[float, float]:
    rows = {r["term"]: r["estimate"] for r in fit.select("term", "estimate").collect()}
    return rows["const"], rows[X]


def predictions(split: DataFrame, const: float, slope: float) -> DataFrame:
    spark = split.sparkSession
    rows = split.select(F.col("order_id").alias("row_id"), "split", X, F.col(Y).alias("actual"))
    new = spark.createDataFrame([("new_12", "new", 12.0, None), ("new_80", "new", 80.0, None)],
                                f"row_id string, split string, {X} double, actual double")
    both = rows.unionByName(new)
    return both.withColumn("predicted", F.lit(const) + F.lit(slope) * F.col(X))


# ---------------------------------------------------------------- jobs

def _lines(spark, source_dir):
    return read_table(spark, source_dir, "order_lines")


def _trimmed(spark, source_dir):
    return trimmed(median_imputed(_lines(spark, source_dir)))


def _split(spark, source_dir):
    return split_rows(_trimmed(spark, source_dir)).checkpoint(eager=True)


def median_impute_job(spark, source_dir):
    return median_imputed(_lines(spark, source_dir))


def iqr_flags_job(spark, source_dir):
    return iqr_flags(median_imputed(_lines(spark, source_dir))).select(
        "order_id", "price_outlier", "freight_outlier")


def iqr_trim_job(spark, source_dir):
    return _trimmed(spark, source_dir)


def correlation_matrix_job(spark, source_dir):
    return stats.correlation_matrix(_trimmed(spark, source_dir), MEASURES)


def pearson_screen_job(spark, source_dir):
    return stats.pearson_test(_trimmed(spark, source_dir), Y, ["n_items", "n_sellers", X])


def histogram_auto_job(spark, source_dir):
    return profile.histogram_auto(_trimmed(spark, source_dir), Y)


def ols_fit_job(spark, source_dir):
    return fit_table(_split(spark, source_dir))


def ols_predict_job(spark, source_dir):
    split = _split(spark, source_dir)
    const, slope = coefficients(fit_table(split))
    return predictions(split, const, slope)


def rmse_gap_job(spark, source_dir):
    split = _split(spark, source_dir)
    const, slope = coefficients(fit_table(split))
    return stats.rmse_by_split(predictions(split, const, slope), "actual", "predicted", "split")


def regression_band_job(spark, source_dir):
    split = _split(spark, source_dir)
    return stats.regression_band(stats.ols_sufficient(split.where(F.col("split") == "train"), Y, X))


def ols_diagnostics_job(spark, source_dir):
    split = _split(spark, source_dir)
    train = split.where(F.col("split") == "train").where(F.col(X).isNotNull())
    const, slope = coefficients(fit_table(split))
    resid = train.withColumn("resid", F.col(Y) - (F.lit(const) + F.lit(slope) * F.col(X)))
    return stats.ols_diagnostics(resid, "resid", "order_id", stats.ols_sufficient(train, Y, X))


def regression_study(spark: SparkSession, order_lines: DataFrame, model_root: str | None = None) -> DataFrame:
    """Whole regression job; writes the fitted coefficients under ``model_root``."""
    imputed = median_imputed(order_lines).checkpoint(eager=True)
    trim = trimmed(imputed)
    n_orders, n_trimmed = imputed.count(), trim.count()
    if not n_trimmed < n_orders:
        raise AssertionError("trimming removed no rows")
    split = split_rows(trim).checkpoint(eager=True)
    fit = fit_table(split).checkpoint(eager=True)
    if model_root:
        fit.coalesce(1).write.mode("errorifexists").parquet(model_root)
    const, slope = coefficients(fit)
    gap = stats.rmse_by_split(predictions(split, const, slope), "actual", "predicted", "split")
    sizes = split.agg(F.count_if(F.col("split") == "train").alias("n_train"),
                      F.count_if(F.col("split") == "test").alias("n_test"))
    r2 = fit.where(F.col("term") == "const").select("r_squared")
    return (sizes.crossJoin(r2).crossJoin(gap).select(
        F.lit(n_orders).cast("long").alias("n_orders"), F.lit(n_trimmed).cast("long").alias("n_trimmed"),
        F.col("n_train").cast("long"), F.col("n_test").cast("long"),
        F.lit(const).alias("intercept"), F.lit(slope).alias("slope"), "r_squared",
        "train_rmse", "test_rmse", "gap_pct"))


def regression_study_job(spark, source_dir):
    return regression_study(spark, _lines(spark, source_dir), work_path(spark, "order_totals_model", unique=True))


def order_lines_profile_job(spark, source_dir):
    return profile.profile(_lines(spark, source_dir), with_nulls=True)


def order_status_value_counts_job(spark, source_dir):
    orders = read_table(spark, source_dir, "shop_orders")
    out = orders.where(F.col("order_status").isNotNull()).groupBy("order_status").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("order_id").alias("distinct_orders"))
    return out.orderBy(F.col("n").desc(), F.col("order_status").asc())


# ---------------------------------------------------------------- the same results as DuckDB SQL

_TOTALS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY
    product_id NULLS LAST, seller_id NULLS LAST, shipping_limit_date NULLS LAST,
    price NULLS LAST, freight_value NULLS LAST) AS rn
  FROM order_lines),
totals AS (
  SELECT order_id, CAST(count(*) AS DOUBLE) AS n_items, CAST(count(DISTINCT seller_id) AS DOUBLE) AS n_sellers,
         CAST(sum(price) AS DOUBLE) AS total_price, CAST(sum(freight_value) AS DOUBLE) AS total_freight
  FROM ranked WHERE rn = 1 GROUP BY order_id),
imputed AS (
  SELECT order_id, n_items, n_sellers,
         coalesce(total_price, (SELECT median(total_price) FROM totals)) AS total_price,
         total_freight, total_price IS NULL AS imputed
  FROM totals)"""

MEDIAN_IMPUTE_SQL = _TOTALS_SQL + "\nSELECT * FROM imputed"

_FENCES_SQL = _TOTALS_SQL + """,
q AS (SELECT quantile_cont(total_price, 0.25) AS p1, quantile_cont(total_price, 0.75) AS p3,
             quantile_cont(total_freight, 0.25) AS f1, quantile_cont(total_freight, 0.75) AS f3 FROM imputed),
flags AS (
  SELECT imputed.*,
    coalesce(total_price < p1 - 1.5 * (p3 - p1) OR total_price > p3 + 1.5 * (p3 - p1), false) AS price_outlier,
    coalesce(total_freight < f1 - 1.5 * (f3 - f1) OR total_freight > f3 + 1.5 * (f3 - f1), false) AS freight_outlier
  FROM imputed, q)"""

IQR_FLAGS_SQL = _FENCES_SQL + "\nSELECT order_id, price_outlier, freight_outlier FROM flags"

IQR_TRIM_SQL = _FENCES_SQL + """
SELECT order_id, n_items, n_sellers, total_price, total_freight, imputed
FROM flags WHERE NOT price_outlier AND NOT freight_outlier"""

ORDER_STATUS_VALUE_COUNTS_SQL = """
SELECT order_status, count(*) AS n, count(DISTINCT order_id) AS distinct_orders
FROM shop_orders WHERE order_status IS NOT NULL GROUP BY order_status ORDER BY n DESC, order_status
"""

_TRIMMED_SQL = _FENCES_SQL + """,
trimmed AS (SELECT order_id, n_items, n_sellers, total_price, total_freight, imputed
            FROM flags WHERE NOT price_outlier AND NOT freight_outlier)"""

CORRELATION_MATRIX_SQL = _TRIMMED_SQL + "\n" + " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
    + (f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL) >= 2 AND var_pop({a}) > 0 THEN 1.0 END"
       if a == b else
       f"CASE WHEN regr_count({a}, {b}) >= 2 AND regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0 "
       f"THEN corr({a}, {b}) END")
    + f" AS r, regr_count({a}, {b}) AS n_pairs FROM trimmed"
    for a in MEASURES for b in MEASURES)

_SPLIT_SQL = _TRIMMED_SQL + """,
by_hash AS (SELECT *, row_number() OVER (ORDER BY md5('101:' || order_id), order_id) AS pos,
                   count(*) OVER () AS m FROM trimmed),
split AS (SELECT *, CASE WHEN pos <= ceil(0.3 * m) THEN 'test' ELSE 'train' END AS split FROM by_hash),
line AS (SELECT regr_intercept(total_price, total_freight) AS b0, regr_slope(total_price, total_freight) AS b1
         FROM split WHERE split = 'train'),
predicted AS (
  SELECT order_id AS row_id, split, total_freight, total_price AS actual, b0 + b1 * total_freight AS predicted
  FROM split, line
  UNION ALL
  SELECT 'new_12', 'new', 12.0, NULL, b0 + b1 * 12.0 FROM line
  UNION ALL
  SELECT 'new_80', 'new', 80.0, NULL, b0 + b1 * 80.0 FROM line)"""

OLS_PREDICT_SQL = _SPLIT_SQL + "\nSELECT * FROM predicted"

RMSE_GAP_SQL = _SPLIT_SQL + """,
e AS (SELECT sqrt(avg(power(actual - predicted, 2)) FILTER (WHERE split = 'train')) AS train_rmse,
             sqrt(avg(power(actual - predicted, 2)) FILTER (WHERE split = 'test')) AS test_rmse
      FROM predicted WHERE predicted IS NOT NULL)
SELECT train_rmse, test_rmse, test_rmse - train_rmse AS gap,
       round(abs((test_rmse - train_rmse) / test_rmse * 100), 1) AS gap_pct FROM e"""

HISTOGRAM_AUTO_SQL = _TRIMMED_SQL + """,
v AS (SELECT total_price AS x FROM trimmed WHERE total_price IS NOT NULL),
s AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi, quantile_cont(x, 0.25) AS q1,
             quantile_cont(x, 0.75) AS q3 FROM v),
h AS (SELECT *, CASE WHEN q3 - q1 = 0 THEN (hi - lo) / (log2(n) + 1)
                     ELSE least(2 * (q3 - q1) * pow(n, -1.0 / 3.0), (hi - lo) / (log2(n) + 1)) END AS width FROM s),
b AS (SELECT *, CAST(CASE WHEN hi = lo THEN 1 ELSE greatest(ceil((hi - lo) / width), 1) END AS INT) AS bins FROM h),
w AS (SELECT *, (hi - lo) / bins AS bw FROM b),
c AS (SELECT CAST(CASE WHEN w.bw = 0 THEN 0 ELSE least(floor((v.x - w.lo) / w.bw), w.bins - 1) END AS INT) AS bin,
             count(*) AS n FROM v, w GROUP BY 1),
g AS (SELECT CAST(t.b AS INT) AS bin, w.lo, w.bw FROM w, range(0, (SELECT bins FROM w)) t(b))
SELECT g.bin, g.lo + g.bin * g.bw AS lower, CASE WHEN g.bw = 0 THEN g.lo ELSE g.lo + (g.bin + 1) * g.bw END AS upper,
       coalesce(c.n, 0) AS n
FROM g LEFT JOIN c ON c.bin = g.bin
"""

REGRESSION_STUDY_SQL = _SPLIT_SQL + """,
fit AS (SELECT regr_intercept(total_price, total_freight) AS intercept, regr_slope(total_price, total_freight) AS slope,
               regr_r2(total_price, total_freight) AS r_squared FROM split WHERE split = 'train'),
e AS (SELECT sqrt(avg(power(actual - predicted, 2)) FILTER (WHERE split = 'train')) AS train_rmse,
             sqrt(avg(power(actual - predicted, 2)) FILTER (WHERE split = 'test')) AS test_rmse
      FROM predicted WHERE predicted IS NOT NULL)
SELECT (SELECT count(*) FROM totals) AS n_orders, (SELECT count(*) FROM trimmed) AS n_trimmed,
       (SELECT count(*) FROM split WHERE split = 'train') AS n_train,
       (SELECT count(*) FROM split WHERE split = 'test') AS n_test,
       fit.intercept, fit.slope, fit.r_squared, e.train_rmse, e.test_rmse,
       round(abs((e.test_rmse - e.train_rmse) / e.test_rmse * 100), 1) AS gap_pct
FROM fit, e
"""
