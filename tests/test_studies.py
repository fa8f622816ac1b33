import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from quarry.operators import ml
from quarry.plans import credit, recruit, survey


def test_age_bands_are_right_closed(spark):
    df = spark.createDataFrame([(0,), (20,), (21,), (100,), (101,), (None,)], "q1 int")
    got = [r["b"] for r in df.select(survey.age_band(F.col("q1")).alias("b")).collect()]
    assert got == [None, "(0, 20]", "(20, 40]", "(80, 100]", None, None]


def test_domain_rules_flag_range_and_forbidden_zero(spark):
    cols = [c for c, *_ in survey.RULES]
    base = {c: 1 for c in cols}
    bad = dict(base, q9=0, q2=3, q4=None)
    rows = [dict(base, respondent_id=1), dict(bad, respondent_id=2)]
    schema = "respondent_id long, " + ", ".join(f"{c} int" for c in cols)
    df = spark.createDataFrame([tuple(r[c] for c in ["respondent_id", *cols]) for r in rows], schema)
    v = {(r["column_name"], r["value"], r["rule"]) for r in survey.domain_violations(df).collect()}
    assert v == {("q9", 0, "zero"), ("q2", 3, "range")}
    valid, rejected = survey.valid_and_rejected(df)
    assert [r["respondent_id"] for r in valid.collect()] == [1]
    assert rejected.first()["broken_rules"] == ["q2:3:range", "q9:0:zero"]


def test_subscale_parsing_handles_spacing_and_unknown_scales(spark):
    # Invented questionnaire answers for the test.
    cells = {f"item_{i:02d}": f"({(i - 1) % 5 + 1},5)" for i in range(1, 51)}
    cells["item_01"] = " ( 1 , 3 ) "
    cells["item_02"] = "(7,5)"
    cells["item_03"] = None
    cells["item_04"] = "(4,10)"
    row = (1, "Web dev", *[cells[c] for c in recruit.ITEMS])
    schema = "id long, department string, " + ", ".join(f"{c} string" for c in recruit.ITEMS)
    df = spark.createDataFrame([row, row], schema)
    s = recruit.subscale_scores(df).collect()
    assert len(s) == 1
    r = s[0]
    assert (r["extraversion"], r["agreeableness"], r["conscientiousness"], r["emotional_stability"],
            r["intellect"]) == (48, 45, 45, 55, 50)
    flags = recruit.risk_flags(recruit.subscale_scores(df)).first()
    assert flags["risk"] == "low_risk"
    assert [r["department"] for r in recruit.department_scores(df).collect()] == ["Web Dev"]


def test_hash_split_takes_the_smallest_hashes(spark):
    ids = list(range(1, 101)) + [5, 5]
    df = spark.createDataFrame([(i,) for i in ids], "application_id long")
    got = {r["application_id"]: r["split"] for r in ml.hash_split(df, "application_id", 42, 0.33).collect()}
    ranked = sorted(set(ids), key=lambda i: hashlib.md5(f"42:{i}".encode()).hexdigest())
    expect_test = set(ranked[: math.ceil(0.33 * 100)])
    assert {i for i, s in got.items() if s == "test"} == expect_test


def test_label_encoding_uses_code_point_order(spark):
    df = spark.createDataFrame([("+", "b"), ("-", "a"), ("+", "B")], "s string, t string")
    got = {(r["column_name"], r["value"]): r["code"] for r in ml.label_encoding(df, ["s", "t"]).collect()}
    assert got == {("s", "+"): 0, ("s", "-"): 1, ("t", "B"): 0, ("t", "a"): 1, ("t", "b"): 2}


def _newton_logistic(X, y, C=1.0, iters=50):
    n, p = X.shape
    Xb = np.column_stack([np.ones(n), X])
    beta = np.zeros(p + 1)
    pen = np.eye(p + 1) / C
    pen[0, 0] = 0.0
    for _ in range(iters):
        mu = 1 / (1 + np.exp(-Xb @ beta))
        grad = Xb.T @ (mu - y) + pen @ beta
        hess = Xb.T @ (Xb * (mu * (1 - mu))[:, None]) + pen
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_logistic_fit_matches_newton_solution(spark):
    rng = np.random.default_rng(7)
    X = rng.uniform(0, 1, size=(300, 3))
    y = (rng.uniform(size=300) < 1 / (1 + np.exp(-(X @ [2.0, -1.0, 0.5] - 0.3)))).astype(int)
    rows = [tuple(float(v) for v in x) + (int(t),) for x, t in zip(X, y)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y int")
    b, w = ml.logistic_fit(df, ["a", "b", "c"], "y", C=1.0)
    exact = _newton_logistic(X, y)
    got = np.array([b, *w])
    assert np.all(np.abs(got - exact) <= 1e-3 * np.maximum(1, np.abs(exact)))


def test_credit_cleaning_turns_question_marks_into_nulls(spark):
    # Invented application rows for the test.
    row = (1, "?", "?", 1.0, "u", "g", "k1", "r1", 1.0, "t", "f", 1, "t", "g", "?", 10, "+")
    row2 = (2, "a", "30.5", 2.0, "?", "g", "k2", "r1", 1.0, "t", "f", 2, "f", "g", "00123", 20, "-")
    schema = ("application_id long, gender string, age string, debt double, married string, "
              "bank_customer string, education_level string, ethnicity string, years_employed double, "
              "prior_default string, employed string, credit_score int, drivers_license string, "
              "citizen string, zip_code string, income long, approval_status string")
    df = spark.createDataFrame([row, row2, row2], schema)
    cleaned = credit.clean_types(df)
    r = cleaned.where("application_id = 1").first()
    assert r["gender"] is None and r["age"] is None and r["zip_code"] is None
    imputed = {x["application_id"]: x for x in credit.impute_applications(cleaned).collect()}
    assert imputed[1]["age"] == 30.5 and imputed[1]["gender"] == "a" and imputed[2]["married"] == "u"


def test_parse_scored_items_reads_whole_integers(spark):
    # Invented questionnaire answers for the test.
    df = spark.createDataFrame([(1, " ( 12 , 5 ) ", "(3,1)", "x", None)], "id long, a string, b string, c string, d string")
    got = sorted((r["item"], r["subscale"], r["score"])
                 for r in recruit.parse_scored_items(df, "id", ["a", "b", "c", "d"]).collect())
    assert got == [("a", 12, 5), ("b", 3, 1)]


def test_null_counts_can_select_columns_by_pattern(spark):
    from quarry.operators.profile import null_counts
    df = spark.createDataFrame([(None, 1.0, None), ("a", None, None)], "country string, y1990 double, y1991 string")
    got = {r["column_name"]: r["null_count"] for r in null_counts(df, pattern=r"^y\d{4}$").collect()}
    assert got == {"y1990": 1, "y1991": 2, "total": 3}


def test_credit_logistic_fit_is_the_exact_minimiser_on_real_rows(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.01/credit_applications.parquet")
    encoded, _, _ = credit.prepared(raw)
    scaled = credit.scaled_rows(encoded).checkpoint(eager=True)
    b, w = credit.fit(scaled)
    pdf = scaled.where(F.col("split") == "train").select(*credit.FEATURES, "_label").toPandas()
    exact = _newton_logistic(pdf[credit.FEATURES].to_numpy(float), pdf["_label"].to_numpy(float))
    got = np.array([b, *w])
    assert np.all(np.abs(got - exact) <= 1e-3 * np.maximum(1, np.abs(exact)))


def _applications(spark, changed=None):
    """Invented applications for the test: 40 ids, every fourth twice; ``changed`` rewrites some ids' answers."""
    rows = []
    for i in range(40):
        good = i % 2
        row = [i, "ab"[i % 2], str(20 + i), float(i), "uy"[i % 2], "g", "k", "r", float(i % 7), "tf"[1 - good], "f", 3 * good, "t", "g", "1", 10 * i, "-+"[good]]
        if changed and i in changed:
            row[1], row[2], row[3], row[15] = "zz", "99", 1e6, 10**6
        rows += [tuple(row)] * (2 if i % 4 == 0 else 1)
    return spark.createDataFrame(rows, "application_id long, gender string, age string, debt double, married string, bank_customer string, "
                                 "education_level string, ethnicity string, years_employed double, prior_default string, employed string, "
                                 "credit_score int, drivers_license string, citizen string, zip_code string, income long, approval_status string")


def test_held_out_applications_do_not_shape_their_folds_model(spark):
    def folds(raw):
        return ml.stratified_folds(credit.clean_types(raw), credit.LABEL, "application_id", 5, credit.SPLIT_SEED).checkpoint()

    def training(rows):
        scaled = credit.fold_features(rows, 2).where("split = 'train'")
        return sorted(tuple(r) for r in scaled.select("application_id", *credit.FEATURES, "_label").collect())

    rows = folds(_applications(spark))
    assert rows.count() == 50
    assert rows.groupBy("application_id").agg(F.count_distinct("fold").alias("n")).where("n > 1").isEmpty()
    per_class = rows.select("application_id", "approval_status", "fold").distinct().groupBy("approval_status", "fold").count().collect()
    assert len(per_class) == 10 and all(r["count"] == 4 for r in per_class)
    held_out = {r.application_id for r in rows.where("fold = 2").collect()}
    assert training(rows) == training(folds(_applications(spark, held_out)))


def test_split_gives_a_null_key_its_place(spark):
    keys = spark.createDataFrame([(None,), (1,), (2,), (3,)], "k long")
    got = {r["k"]: r["split"] for r in ml.hash_split(keys, "k", 42, 0.25).collect()}
    assert got == {None: "test", 1: "train", 2: "train", 3: "train"}
    assert ml.hash_split(keys.limit(0), "k", 42, 0.25).count() == 0
