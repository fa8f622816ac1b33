"""Credit approval study: clean, profile, impute, encode, split, scale, fit and evaluate.

Every step is a DataFrame function; the ``*_job`` functions run it on the
``credit_applications`` table of a source folder.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import clean, impute, ml, profile
from quarry.session import work_path
from quarry.sources.tables import read_headerless, read_table

COLUMNS = ["application_id", "gender", "age", "debt", "married", "bank_customer", "education_level",
           "ethnicity", "years_employed", "prior_default", "employed", "credit_score",
           "drivers_license", "citizen", "zip_code", "income", "approval_status"]
TEXT = ["gender", "married", "bank_customer", "education_level", "ethnicity", "prior_default",
        "employed", "drivers_license", "citizen", "zip_code", "approval_status"]
NUMERIC = ["age", "debt", "years_employed", "credit_score", "income"]
FEATURES = ["gender", "age", "debt", "married", "bank_customer", "education_level", "ethnicity",
            "years_employed", "prior_default", "employed", "credit_score", "citizen", "income"]
LABEL = "approval_status"
APPROVED = "+"
SPLIT_SEED = 42
TEST_SHARE = 0.33


def clean_types(raw: DataFrame) -> DataFrame:
    """'?' cells become null in text columns, then age is read as a double."""
    text_cols = [c for c in clean.string_columns(raw)]
    nulled = clean.sentinel_to_null(raw, "?", text_cols)
    return nulled.withColumn("age", F.col("age").cast("double")).select(*COLUMNS)


#: Fields of an applications file that are not text.
FIELD_TYPES = {"debt": "double", "years_employed": "double", "credit_score": "int", "income": "bigint"}


def read_applications(spark: SparkSession, path: str) -> DataFrame:
    """Applications from the headerless file as delivered, named by position, with missing values as nulls."""
    fields = [c for c in COLUMNS if c != "application_id"]
    raw = clean.cast_columns(read_headerless(spark, path, fields), FIELD_TYPES)
    return clean_types(raw.withColumn("application_id", F.lit(None).cast("long"))).drop("application_id")


def impute_applications(cleaned: DataFrame) -> DataFrame:
    """Numeric gaps take the column mean, text gaps the column's own mode."""
    return impute.impute_mode(impute.impute_mean(cleaned, NUMERIC), TEXT)


def encoded_features(imputed: DataFrame, mapping: DataFrame) -> DataFrame:
    """Imputed rows with text replaced by codes; label = 1 when approved."""
    labelled = imputed.withColumn("_label", (F.col(LABEL) == APPROVED).cast("int"))
    return ml.apply_encoding(labelled, mapping, [c for c in TEXT if c in FEATURES])


def prepared(raw: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(encoded rows with split, label mapping, split table)."""
    imputed = impute_applications(clean_types(raw))
    mapping = ml.label_encoding(imputed, TEXT)
    splits = ml.hash_split(imputed, "application_id", SPLIT_SEED, TEST_SHARE)
    encoded = encoded_features(imputed, mapping).join(splits, "application_id", "inner")
    return encoded, mapping, splits


def scaled_rows(encoded: DataFrame) -> DataFrame:
    """Features scaled to the training range (wide form, repeats kept)."""
    ranges = ml.minmax_ranges(encoded.where(F.col("split") == "train"), FEATURES)
    return ml.minmax_apply(encoded, ranges, FEATURES)


def fit(scaled: DataFrame, C: float = 1.0) -> tuple[float, list[float]]:
    return ml.logistic_fit(scaled.where(F.col("split") == "train"), FEATURES, "_label", C=C)


def coefficient_table(spark: SparkSession, intercept: float, coefs: list[float]) -> DataFrame:
    rows = [("intercept", intercept)] + list(zip(FEATURES, coefs))
    return spark.createDataFrame(rows, "term string, coefficient double")


def score_test(scaled: DataFrame, intercept: float, coefs: list[float]) -> DataFrame:
    test = scaled.where(F.col("split") == "test")
    s = ml.linear_score(FEATURES, intercept, coefs)
    return test.select(F.col(LABEL).alias("actual"),
                       F.when(s > 0, F.lit("+")).otherwise(F.lit("-")).alias("predicted"))


# ---------------------------------------------------------------- jobs

def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "credit_applications")


def clean_types_job(spark, source_dir):
    return clean_types(_raw(spark, source_dir))


def profile_job(spark, source_dir):
    return profile.profile(clean_types(_raw(spark, source_dir)))


def null_counts_job(spark, source_dir):
    return profile.null_counts(clean_types(_raw(spark, source_dir)))


def describe_numeric_job(spark, source_dir):
    return profile.describe_numeric(clean_types(_raw(spark, source_dir)), NUMERIC)


def describe_categorical_job(spark, source_dir):
    return profile.describe_categorical(clean_types(_raw(spark, source_dir)), TEXT)


def impute_job(spark, source_dir):
    return impute_applications(clean_types(_raw(spark, source_dir)))


def label_encode_job(spark, source_dir):
    return ml.label_encoding(impute_applications(clean_types(_raw(spark, source_dir))), TEXT)


def train_test_split_job(spark, source_dir):
    return ml.hash_split(_raw(spark, source_dir), "application_id", SPLIT_SEED, TEST_SHARE)


def minmax_scale_job(spark, source_dir):
    encoded, _, _ = prepared(_raw(spark, source_dir))
    scaled = scaled_rows(encoded).select("application_id", "split", *FEATURES)
    return scaled.unpivot(["application_id", "split"], FEATURES, "feature", "scaled")


def logistic_fit_job(spark, source_dir):
    encoded, _, _ = prepared(_raw(spark, source_dir))
    scaled = scaled_rows(encoded).cache()
    try:
        b, w = fit(scaled)
    finally:
        scaled.unpersist()
    return coefficient_table(spark, b, w)


def accuracy_confusion_job(spark, source_dir):
    encoded, _, _ = prepared(_raw(spark, source_dir))
    scaled = scaled_rows(encoded).checkpoint(eager=True)
    b, w = fit(scaled)
    return ml.confusion_matrix(score_test(scaled, b, w), "actual", "predicted", ["+", "-"])


def train_only_features(raw: DataFrame) -> DataFrame:
    """Encoded, scaled rows of the holdout split, prepared as its training rows tell."""
    cleaned = clean_types(raw)
    splits = ml.hash_split(cleaned, "application_id", SPLIT_SEED, TEST_SHARE)
    return features_learnt_in_training(cleaned.join(splits, "application_id", "inner").checkpoint(eager=True))


def features_learnt_in_training(rows: DataFrame) -> DataFrame:
    """Cleaned rows with a ``split`` encoded and scaled as learnt from the split 'train' only.

    Means, modes, codes and ranges all come from the training split; a test value never
    seen in training takes the code of the training mode, so no test row shapes the
    features the model is fitted on.
    """
    train = rows.where(F.col("split") == "train")
    filled_train = impute.impute_mode(impute.impute_mean(train, NUMERIC), TEXT).checkpoint(eager=True)
    imputed = impute.impute_mode(impute.impute_mean(rows, NUMERIC, stats_from=train), TEXT,
                                 stats_from=filled_train).checkpoint(eager=True)
    text_features = [c for c in TEXT if c in FEATURES]
    mapping = ml.label_encoding(imputed.where(F.col("split") == "train"), text_features)
    modes = impute.column_modes(filled_train, text_features).join(
        mapping.withColumnRenamed("value", "mode"), ["column_name", "mode"], "inner")
    mode_codes = modes.groupBy().pivot("column_name", text_features).agg(F.first("code"))
    mode_codes = mode_codes.select(*[F.col(c).alias(f"_mc_{c}") for c in text_features])
    encoded = encoded_features(imputed, mapping).crossJoin(F.broadcast(mode_codes))
    encoded = encoded.withColumns({c: F.coalesce(F.col(c), F.col(f"_mc_{c}")) for c in text_features})
    return scaled_rows(encoded.drop(*mode_codes.columns))


def approval_model(spark: SparkSession, raw: DataFrame, model_root: str | None = None) -> DataFrame:
    """Whole job: one row with split sizes, test accuracy and the majority-class baseline.

    Imputation, encoding, scaling and the model are all fitted on training rows. The
    fitted coefficients are written under ``model_root``.
    """
    scaled = train_only_features(raw).checkpoint(eager=True)
    b, w = fit(scaled)
    if model_root:
        coefficient_table(spark, b, w).coalesce(1).write.mode("errorifexists").parquet(model_root)
    scored = score_test(scaled, b, w)
    majority = (scaled.where(F.col("split") == "train").groupBy(LABEL).count()
                .orderBy(F.col("count").desc(), F.col(LABEL)).limit(1)
                .select(F.col(LABEL).alias("_major")))
    counts = scaled.agg(F.count_if(F.col("split") == "train").alias("n_train"),
                        F.count_if(F.col("split") == "test").alias("n_test"))
    acc = scored.crossJoin(F.broadcast(majority)).agg(
        F.avg((F.col("actual") == F.col("predicted")).cast("double")).alias("test_accuracy"),
        F.avg((F.col("actual") == F.col("_major")).cast("double")).alias("baseline_accuracy"))
    return counts.crossJoin(acc).select(F.col("n_train").cast("long"), F.col("n_test").cast("long"),
                                        "test_accuracy", "baseline_accuracy")


def approval_model_job(spark, source_dir):
    return approval_model(spark, _raw(spark, source_dir), work_path(spark, "credit_model", unique=True))


def _accuracy(scaled: DataFrame, intercept: float, coefs: list[float]) -> float | None:
    approved = (ml.linear_score(FEATURES, intercept, coefs) > 0).cast("int")
    return scaled.agg(F.avg((approved == F.col("_label")).cast("double"))).first()[0]


def fold_features(rows: DataFrame, fold: int) -> DataFrame:
    """All rows with one fold held out as the test split."""
    return features_learnt_in_training(rows.withColumn("split", F.when(F.col("fold") == fold, "test").otherwise("train")))


def grid_search(spark: SparkSession, raw: DataFrame, folds: int = 5,
                tols=(0.01, 0.001, 0.0001), max_iters=(100, 150, 200), C: float = 1.0,
                parallelism: int = 4) -> DataFrame:
    """Stratified k-fold cross-validated accuracy for each (tol, max_iter), then a refit.

    All copies of an application are in one fold, and each fold's means, modes, codes and
    ranges come from its training part, so no held-out row shapes the model that it tests.
    Returns one row per grid point with the mean fold accuracy, whether it is the best,
    and for the best point the training accuracy of the refit on all rows.
    """
    rows = ml.stratified_folds(clean_types(raw), LABEL, "application_id", folds, SPLIT_SEED).checkpoint(eager=True)
    results = []
    for k in range(folds):
        scaled = fold_features(rows, k).cache()

        def score(point, scaled=scaled, k=k):
            tol, it = point
            b, w = ml.logistic_fit(scaled.where(F.col("split") == "train"), FEATURES, "_label", C=C, tol=tol, max_iter=it)
            return float(tol), int(it), k, _accuracy(scaled.where(F.col("split") == "test"), b, w)

        # The grid points of a fold are independent Spark jobs, submitted concurrently.
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            results.extend(pool.map(score, [(t, i) for t in tols for i in max_iters]))
        scaled.unpersist()
    folds_df = spark.createDataFrame(results, "tol double, max_iter int, fold int, accuracy double")
    summary = folds_df.groupBy("tol", "max_iter").agg(F.avg("accuracy").alias("mean_cv_accuracy"))
    best = summary.orderBy(F.col("mean_cv_accuracy").desc(), F.col("tol").desc(), "max_iter").first()
    full = features_learnt_in_training(rows.withColumn("split", F.lit("train"))).cache()
    b, w = ml.logistic_fit(full, FEATURES, "_label", C=C, tol=best["tol"], max_iter=best["max_iter"])
    refit_acc = _accuracy(full, b, w)
    full.unpersist()
    return summary.select(
        "tol", "max_iter", "mean_cv_accuracy",
        ((F.col("tol") == best["tol"]) & (F.col("max_iter") == best["max_iter"])).alias("is_best"),
        F.when((F.col("tol") == best["tol"]) & (F.col("max_iter") == best["max_iter"]),
               F.lit(refit_acc)).alias("refit_train_accuracy"))


def grid_search_job(spark, source_dir):
    return grid_search(spark, _raw(spark, source_dir))


# ---------------------------------------------------------------- the same results as DuckDB SQL

_CLEANED_SQL = "SELECT " + ", ".join(
    "CAST(NULLIF(age, '?') AS DOUBLE) AS age" if c == "age"
    else (f"NULLIF({c}, '?') AS {c}" if c in TEXT else c) for c in COLUMNS) + " FROM credit_applications"

CLEAN_TYPES_SQL = _CLEANED_SQL

NULL_COUNTS_SQL = (f"WITH t AS ({_CLEANED_SQL}), c AS ("
                   + " UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST(count(*) - count({c}) AS BIGINT) "
                                        f"AS null_count FROM t" for c in COLUMNS)
                   + ") SELECT * FROM c UNION ALL SELECT 'total', CAST(sum(null_count) AS BIGINT) FROM c")

DESCRIBE_NUMERIC_SQL = (f"WITH t AS ({_CLEANED_SQL}) "
                        + " UNION ALL ".join(
                            f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, "
                            f"stddev_samp({c}) AS std, CAST(min({c}) AS DOUBLE) AS min, "
                            f"quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS median, "
                            f"quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM t"
                            for c in NUMERIC))

DESCRIBE_CATEGORICAL_SQL = (
    f"WITH t AS ({_CLEANED_SQL}), l AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM t WHERE {c} IS NOT NULL" for c in TEXT)
    + "), f AS (SELECT column_name, value, count(*) AS n FROM l GROUP BY 1, 2), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rn FROM f) "
    "SELECT column_name, sum(n) AS count, count(*) AS unique, max(CASE WHEN rn = 1 THEN value END) AS top, "
    "max(CASE WHEN rn = 1 THEN n END) AS freq FROM r GROUP BY column_name")

LABEL_ENCODE_SQL = (
    f"WITH t AS ({_CLEANED_SQL}), l AS ("
    + " UNION ALL ".join(f"SELECT DISTINCT '{c}' AS column_name, {c} AS value FROM t WHERE {c} IS NOT NULL"
                         for c in TEXT)
    + ") SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INT)"
    " AS code FROM l")

TRAIN_TEST_SPLIT_SQL = """
WITH ids AS (SELECT DISTINCT application_id FROM credit_applications),
h AS (SELECT application_id, md5('42:' || CAST(application_id AS VARCHAR)) AS h FROM ids),
r AS (SELECT application_id, row_number() OVER (ORDER BY h, application_id) AS rn, count(*) OVER () AS m FROM h)
SELECT application_id, CASE WHEN rn <= ceil(0.33 * m) THEN 'test' ELSE 'train' END AS split FROM r
"""

IMPUTE_SQL = (
    f"WITH t AS ({_CLEANED_SQL}), l AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM t WHERE {c} IS NOT NULL" for c in TEXT)
    + "), f AS (SELECT column_name, value, count(*) AS n FROM l GROUP BY 1, 2), "
    "modes AS (SELECT column_name, value FROM (SELECT *, row_number() OVER (PARTITION BY column_name "
    "ORDER BY n DESC, value) AS rn FROM f) WHERE rn = 1) SELECT "
    + ", ".join(
        (f"coalesce({c}, (SELECT value FROM modes WHERE column_name = '{c}')) AS {c}" if c in TEXT
         else (f"coalesce({c}, (SELECT avg({c}) FROM t)) AS {c}" if c in ("age", "debt", "years_employed") else c))
        for c in COLUMNS)
    + " FROM t")

# Spark type names of the cleaned columns, in table order.
CLEAN_TYPES = ["bigint", "string", "double", "double", "string", "string", "string", "string", "double",
               "string", "string", "int", "string", "string", "string", "bigint", "string"]

PROFILE_SQL = f"WITH t AS ({_CLEANED_SQL}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, '{t}' AS data_type, count({c}) AS non_null, "
    f"count(*) AS row_count FROM t" for i, (c, t) in enumerate(zip(COLUMNS, CLEAN_TYPES)))

MINMAX_SCALE_SQL = (
    f"WITH imputed AS ({IMPUTE_SQL}), "
    + "codes AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, value, CAST(row_number() OVER (ORDER BY value) - 1 AS DOUBLE) AS code "
        f"FROM (SELECT DISTINCT {c} AS value FROM imputed WHERE {c} IS NOT NULL)" for c in TEXT if c in FEATURES)
    + "), encoded AS (SELECT application_id, "
    + ", ".join(
        (f"(SELECT code FROM codes WHERE column_name = '{c}' AND value = imputed.{c}) AS {c}" if c in TEXT
         else f"CAST({c} AS DOUBLE) AS {c}") for c in FEATURES)
    + " FROM imputed), ids AS (SELECT DISTINCT application_id FROM credit_applications), "
    "h AS (SELECT application_id, row_number() OVER (ORDER BY md5('42:' || CAST(application_id AS VARCHAR)), "
    "application_id) AS rn, count(*) OVER () AS m FROM ids), "
    "splits AS (SELECT application_id, CASE WHEN rn <= ceil(0.33 * m) THEN 'test' ELSE 'train' END AS split FROM h), "
    "rows AS (SELECT * FROM encoded JOIN splits USING (application_id)), "
    "long AS (UNPIVOT rows ON " + ", ".join(FEATURES) + " INTO NAME feature VALUE x), "
    "r AS (SELECT feature, min(x) AS lo, max(x) AS hi FROM long WHERE split = 'train' GROUP BY feature) "
    "SELECT application_id, split, feature, CASE WHEN hi = lo THEN 0.0 ELSE (x - lo) / (hi - lo) END AS scaled "
    "FROM long JOIN r USING (feature)")
