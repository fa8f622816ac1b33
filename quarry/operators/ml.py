"""Features and classification: label encoding, seeded exact splits, min-max scaling,
penalised logistic regression (MLlib) and its evaluation."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.keys import rank_within_groups
from quarry.operators.profile import long_values

#: Leading hex digits by which keys are counted for a split: 65,536 ranges of equal width.
HEAD_DIGITS = 4


def hash_split(df: DataFrame, key: str, seed: int, test_share: float) -> DataFrame:
    """One row per distinct key with split 'test' or 'train'.

    h = lower-case hex MD5 of '<seed>:<key>'; the ceil(share·m) keys with the smallest
    h are 'test'. Independent of row order and partitioning. Keys are counted by the first
    digits of h, and only those that share them with the last test key are sorted.
    """
    keys = df.select(key).distinct().withColumn(
        "_h", F.coalesce(F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string"))), F.lit("")))  # a null key comes first
    head = F.substring("_h", 1, HEAD_DIGITS)
    counts = sorted(tuple(r) for r in keys.groupBy(head).count().collect())
    n_test = math.ceil(round(test_share * sum(n for _, n in counts), 9))
    last, before = None, 0
    for digits, n in counts:
        if before + n >= n_test:
            last = digits
            break
        before += n
    if last is None or n_test == 0:
        return keys.select(key, F.lit("train").alias("split"))
    cut = keys.where(head == last).orderBy("_h").offset(n_test - before - 1).limit(1).first()["_h"]
    return keys.select(key, F.when(F.col("_h") <= cut, "test").otherwise("train").alias("split"))


def label_encoding(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value, code): distinct values numbered 0..k−1 in code-point order."""
    values = long_values(df, cols, "string").where(F.col("value").isNotNull()).select(
        "column_name", "value").distinct()
    ranked = rank_within_groups(values, ["column_name"], ["value"], "_r")
    return ranked.select("column_name", "value", (F.col("_r") - 1).cast("int").alias("code"))


def apply_encoding(df: DataFrame, mapping: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace each text column by its code, one lookup join per column."""
    out = df
    for c in cols:
        m = mapping.where(F.col("column_name") == c).select(
            F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_c_{c}"))
        out = out.join(m, F.col(c) == F.col(f"_v_{c}"), "left")
        out = out.withColumn(c, F.col(f"_c_{c}")).drop(f"_v_{c}", f"_c_{c}")
    return out


def minmax_ranges(train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row of ``lo_<c>`` and ``hi_<c>`` per feature, from the training rows."""
    return train.agg(*[F.min(F.col(c).cast("double")).alias(f"lo_{c}") for c in cols],
                     *[F.max(F.col(c).cast("double")).alias(f"hi_{c}") for c in cols])


def minmax_apply(df: DataFrame, ranges: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(x − lo)/(hi − lo), 0 when hi = lo; no clipping."""
    joined = df.crossJoin(F.broadcast(ranges))
    scaled = {c: F.when(F.col(f"hi_{c}") == F.col(f"lo_{c}"), F.lit(0.0)).otherwise(
        (F.col(c).cast("double") - F.col(f"lo_{c}")) / (F.col(f"hi_{c}") - F.col(f"lo_{c}")))
        for c in cols}
    return joined.withColumns(scaled).drop(*ranges.columns)


def logistic_fit(train: DataFrame, features: Sequence[str], label: str, C: float = 1.0,
                 tol: float = 1e-8, max_iter: int = 1000) -> tuple[float, list[float]]:
    """L2-penalised logistic regression minimising Σ log-loss + ½‖w‖²/C (intercept free).

    MLlib averages the loss over the n training rows, so its regParam is 1/(C·n).
    Returns (intercept, coefficients).
    """
    n = train.count()
    assembled = VectorAssembler(inputCols=list(features), outputCol="_features").transform(
        train.select(*features, F.col(label).cast("double").alias("_label")))
    lr = LogisticRegression(featuresCol="_features", labelCol="_label", regParam=1.0 / (C * n),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            tol=tol, maxIter=max_iter, family="binomial")
    model = lr.fit(assembled)
    return float(model.intercept), [float(v) for v in model.coefficients.toArray()]


def linear_score(features: Sequence[str], intercept: float, coefficients: Sequence[float]):
    expr = F.lit(float(intercept))
    for c, w in zip(features, coefficients):
        expr = expr + F.lit(float(w)) * F.col(c)
    return expr


def confusion_matrix(scored: DataFrame, actual: str, predicted: str, labels: Sequence[str]) -> DataFrame:
    """Counts per (actual, predicted) over the full label grid, zeros kept, plus accuracy."""
    spark = scored.sparkSession
    grid = spark.createDataFrame([(a, p) for a in labels for p in labels], "actual string, predicted string")
    counts = scored.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n"))
    acc = scored.agg(F.avg((F.col(actual) == F.col(predicted)).cast("double")).alias("accuracy"))
    out = grid.join(counts, ["actual", "predicted"], "left").crossJoin(acc)
    return out.select("actual", "predicted", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "accuracy")


def stratified_folds(df: DataFrame, label: str, key: str, folds: int, seed: int) -> DataFrame:
    """Adds ``fold``: distinct keys ranked by a seeded hash within their class, dealt round-robin.

    All rows of a key share a fold; a key of several classes counts for the smallest.
    """
    keys = df.groupBy(F.col(key).alias("_key")).agg(F.min(label).alias("_class")).withColumn(
        "_h", F.md5(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("_key").cast("string"), F.lit("")))))
    # Hashes and keys are ranked over both classes at once; null classes form their own.
    ranked = rank_within_groups(keys.fillna("", ["_class"]), ["_class"], ["_h", "_key"], "_r")
    dealt = ranked.select("_key", F.pmod(F.col("_r") - 1, F.lit(folds)).cast("int").alias("fold"))
    return df.join(dealt, F.col(key).eqNullSafe(F.col("_key"))).drop("_key")
