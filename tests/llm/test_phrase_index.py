"""Phrase and proximity search against a plain scan of small rows."""

import hashlib
import random
import re

from quarry.llm.phrase_index import contamination, near_hits, without_test_items

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    upper = {c: c + 32 for c in range(65, 91)}
    return WORD.findall((text or "").translate(upper))


def plain(text, items, window):
    doc, hit, found = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        n = min(window, len(w))
        for s in range(len(w) - n + 1 if w else 0):
            for at in range(len(doc) - n + 1):
                if doc[at:at + n] == w[s:s + n]:
                    hit.update(range(at, at + n))
                    found.add(str(item_id))
    return len(doc), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def test_hits_equal_a_plain_scan(spark):
    rng = random.Random(11)
    say = lambda n: " ".join(rng.choice(["the", "of", "And", "Éa", "éa", "x1", "zu", "K", "K", "blue"]) + rng.choice(["", "", ",", "."]) for _ in range(n))
    items = [(2, say(14)), (10, say(30)), (3, say(4)), (4, "the"), (5, None), (6, "  ,; "), (7, say(10)), (7, "other words under one id")]
    docs = [(i, say(rng.randrange(1, 60)) + rng.choice(["", " "]) + (rng.choice(items)[1] or "") + "! " + say(5), "x") for i in range(60)]
    docs += [(100, None, "x"), (101, "", "x"), (102, "...", "x"), (None, items[0][1], "x"), (103, items[1][1].upper(), "x"), (103, "no match here", "x"),
             (104, items[1][1] * 3, "x"), (104, items[1][1] * 3, "x")]
    docs_df = spark.createDataFrame(docs, "doc_id long, text string, word string")
    for window in (10, 3):
        got = sorted((str(r.doc_id), *r[1:]) for r in contamination(docs_df, spark.createDataFrame(items, "item_id long, text string"), window).collect())
        assert got == sorted((str(d), *plain(t, items, window)) for d, t, _ in docs)
    few = [x for x in items if x[0] in (2, 10)]
    kept = without_test_items(docs_df, spark.createDataFrame(few, "item_id long, text string"))
    assert kept.columns == docs_df.columns
    assert sorted(str(r) for r in kept.collect()) == sorted(str(r) for r in docs_df.collect() if not plain(r.text, few, 10)[1])


def test_without_items_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r)[:4] for r in contamination(docs, items).collect()] == [(1, 3, 0, 0)]
    assert contamination(docs.limit(0), items).count() == 0


def test_terms_near_each_other(spark):
    docs = spark.createDataFrame([(1, "red and BLUE, then red"), (2, "red one two three four blue"), (3, None)], "doc_id long, text string")
    pairs = spark.createDataFrame([("red", "blue"), (None, "red")], "first_term string, second_term string")
    got = sorted((r.doc_id, r.first_at, r.second_at) for r in near_hits(docs, pairs, 2).collect())
    assert got == [(1, 0, 2), (1, 4, 2)]
