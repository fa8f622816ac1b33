"""Held-out accuracy of the language model, and URL verdicts on small rows."""

import random

from pyspark.sql import functions as F

from quarry.llm.language_id import identify, ngram_bins
from quarry.llm import url_templates
from quarry.llm.arrow_text import stored
from quarry.llm.url_templates import judge_urls

WORDS = {"en": "the and of to in is that with for this have from", "de": "der die und das ist nicht mit ein auf für sich auch",
         "ru": "и в не на что он как это по из за от"}


def test_languages_of_held_out_texts(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices(WORDS[lang].split(), k=12)), lang) for i in range(240) for lang in [rng.choice(list(WORDS))]]
    odd = [(500, None, "en"), (501, "", "en"), (502, "12 !? 34", "en"), (503, "the and of", None), (None, "der die das nicht", "de"), (503, "the and of", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").withColumn("score", F.lit("x"))
    got = identify(docs, F.col("doc_id") % 3 != 1).collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in got)
    said = {r.doc_id: r.lang_pred for r in got}
    held = [(i, lang) for i, _, lang in rows if i % 3 == 1]
    assert sum(said[i] == lang for i, lang in held) >= 0.97 * len(held)
    assert [said[i] for i in (500, 501, 502, 503, None)] == ["und", "und", "und", "en", "de"]
    assert {r.lang_pred for r in identify(docs, F.lit(False)).collect()} == {"und"}
    assert identify(docs.limit(0), F.lit(True)).count() == 0


def test_long_texts_are_binned_in_blocks(monkeypatch):
    text = "Ein, zwei -- drei " * 50
    whole = ngram_bins(text)[0]
    monkeypatch.setattr("quarry.llm.language_id.BLOCK", 100)
    assert set(ngram_bins(text)[0]) == set(whole)


def test_urls_get_the_longest_rule_or_their_template(spark):
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow"}
    rows = [(1, "http://Example.ORG/es/1?x"), (2, "https://a.example.org/en/12"), (3, "http://badexample.org/es/1"), (4, "http://x.com/fr/"), (5, "http://org"),
            (6, None), (7, "no scheme/es/"), (8, "http://x.com#/fr/"), (8, "http://x.com#/fr/")]
    rows += [(100 + i, f"http://site.com/{part}/{i}.html") for i in range(60) for part in [("spam", "news", "blog")[i % 3]]]
    labels = [(100 + i, int(i % 3 != 0)) for i in range(60)] + [(1, None), (900, 0)]
    pages, marks = spark.createDataFrame(rows, "page_id long, url string"), spark.createDataFrame(labels, "page_id long, good int")
    got = {r.page_id: r for r in judge_urls(pages, marks, rules).collect()}
    assert judge_urls(pages, marks, rules).count() == len(rows)
    assert [(got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in range(1, 9)] == [
        ("example.org", "/es/1", "example.org/es/", "block"), ("a.example.org", "/en/12", "example.org/en/1", "block"), ("badexample.org", "/es/1", "org/", "allow"),
        ("x.com", "/fr/", "com/fr/", "allow"), ("org", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("x.com", "", None, "allow")]
    assert {(got[100 + i].template, got[100 + i].verdict) for i in range(60)} == {("/spam/*", "block"), ("/news/*", "allow"), ("/blog/*", "allow")}
    assert judge_urls(pages.limit(0), marks, rules).count() == 0


def test_copies_of_a_page_change_no_template(spark):
    rows = [(i, f"http://a.com/en/{i}") for i in range(100)] + [(1000 + i, "http://a.com/en/7") for i in range(500)] + [(2000 + i, f"http://b.com/{i}") for i in range(300)]
    labels = [(i, 0) for i in range(100)] + [(2000 + i, 1) for i in range(300)]
    pages, marks = spark.createDataFrame(rows, "page_id long, url string"), spark.createDataFrame(labels, "page_id long, good int")
    got = judge_urls(pages, marks, {}).where("host = 'a.com'").collect()
    assert len(got) == 600 and {(r.template, r.verdict) for r in got} == {("/en/*", "block")}


def test_small_branches_share_their_labels_under_their_parent(spark):
    rows = [(i, f"http://a.com/en/{i}") for i in range(9)] + [(20 + i, f"http://a.com/shop/{'abc'[i % 3]}/{i}") for i in range(9)] + [(100 + i, f"http://a.com/news/{i}") for i in range(60)]
    labels = [(i, 0) for i in range(9)] + [(20 + i, 0) for i in range(9)] + [(100 + i, 1) for i in range(60)]
    pages, marks = spark.createDataFrame(rows, "page_id long, url string"), spark.createDataFrame(labels, "page_id long, good int")
    got = {r.page_id: r.verdict for r in judge_urls(pages, marks, {}).collect()}
    assert got == {i: "allow" if good else "block" for i, good in labels}


def test_branches_that_part_deep_in_the_path_are_told_apart(spark):
    rows = [(i, f"http://a.com/1/2/3/4/5/6/7/{('good', 'bad')[i % 2]}/{i}") for i in range(80)]
    pages, marks = spark.createDataFrame(rows, "page_id long, url string"), spark.createDataFrame([(i, 1 - i % 2) for i in range(80)], "page_id long, good int")
    got = {r.page_id: (r.template, r.verdict) for r in judge_urls(pages, marks, {}).collect()}
    assert got == {i: (f"/1/2/3/4/5/6/7/{('good', 'bad')[i % 2]}/*", ("allow", "block")[i % 2]) for i in range(80)}


def plain_templates(paths, done=""):
    """(host, segments) with its template, one segment at a time."""
    out, branches = {}, {}
    if len(paths) == 1:
        return {paths[0][0]: done + "".join(f"/{s}" for s in paths[0][1])}
    for path, rest in paths:
        if rest:
            branches.setdefault(rest[0], []).append((path, rest[1:]))
        else:
            out[path] = done
    varied = len(branches) >= url_templates.VARIETY and sum(map(len, branches.values())) < url_templates.REPEATS * len(branches)
    groups = {"*": [p for b in branches.values() for p in b]} if varied and branches else branches
    for segment, inside in groups.items():
        out |= plain_templates(inside, f"{done}/{segment}")
    return out


def test_templates_equal_a_plain_tree(spark, monkeypatch):
    passes = []
    monkeypatch.setattr(url_templates, "stored", lambda frame, name: passes.append(name) or stored(frame, name))
    rng = random.Random(6)
    trap = ["next"] * 60
    paths = {("a", (*trap, end)) for end in "xyz"} | {("a", tuple(trap)), ("b", ()), ("b", ("only", "one", "page"))}
    paths |= {("c", tuple(str(rng.randrange(rng.choice([2, 3, 40]))) for _ in range(rng.randrange(5)))) for _ in range(400)}
    got = url_templates.path_templates(spark.createDataFrame([(h, list(p)) for h, p in paths], "host string, segments array<string>")).collect()
    want = {}
    for host in "abc":
        want |= plain_templates([(p, p[1]) for p in sorted(paths) if p[0] == host])
    assert {(r.host, tuple(r.segments)): "".join(r.steps) for r in got} == want and len(got) == len(paths)
    assert len(passes) < 10
