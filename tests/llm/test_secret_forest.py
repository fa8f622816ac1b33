"""Secret scanning; all keys and documents are made up for the test."""

import random

from quarry.llm.secret_forest import find_candidates, scan_documents


def test_candidates_are_long_runs_of_key_characters():
    text = 'é token = "' + "a1" * 20 + '" short onlyletterswordthatislong'
    assert [(c["start"], c["value"]) for c in find_candidates(text.encode())] == [(12, "a1" * 20), (60, "onlyletterswordthatislong")]
    assert find_candidates(None) == find_candidates(b"") == []


def test_forest_tells_keys_from_long_words(spark):
    rng = random.Random(9)
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))
    word = lambda: "".join(rng.choice(["tion", "ment", "the", "ver", "sch", "lich", "ing"]) for _ in range(6))
    rows = []
    for i in range(200):
        secret, other = key(), word()
        rows.append((i, f'some words token = "{secret}" and {other} follow', [secret], "src/a.py"))
    learn = spark.createDataFrame(rows[:100], "doc_id long, text string, secrets array<string>, source string")
    docs = spark.createDataFrame(rows[100:] + [(900, None, None, None), (901, "", None, "x"), (902, rows[0][1], None, None), (902, rows[0][1], None, None)], learn.schema)
    got = scan_documents(docs, learn, "source").collect()
    true = {(r[0], r[2][0]) for r in rows[100:]} | {(902, rows[0][2][0])}
    assert len(got) == 204 and {(r.doc_id, r.value) for r in got if r.is_secret} == true
    assert all(r.is_secret for r in scan_documents(docs, learn.limit(0)).collect())
    assert scan_documents(docs.limit(0), learn).count() == 0
