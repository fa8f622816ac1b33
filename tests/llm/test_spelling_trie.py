"""Spelling variants against a comparison of all words with each other."""

import random
import re
import zlib
from collections import Counter

from quarry.llm.spelling_trie import neighbours, spelling_forms, spelling_variants

RUN = re.compile("[A-Za-zÀ-ÿ]+")


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def plain(count):
    near = {w: sorted((v for v in count if one_edit(w, v)), key=lambda v: (-count[v], v)) for w in count}
    form = {w: v[0] if v and count[v[0]] >= 10 * count[w] else None for w, v in near.items()}

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return sorted((w, form[w] or "", root(w), n, len(near[w]), count.get(form[w], 0)) for w, n in count.items())


def rows(frame):
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in frame.select("word", "form", "root", "n", "n_near", "form_n").collect())


def test_forms_equal_a_comparison_of_all_words(spark):
    rng = random.Random(5)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(1, 7))) for _ in range(300)}
    for stem in ("internationalisation", "recommendation", "ab" * 40, "colour" * 6):
        for _ in range(30):
            w = stem
            for _ in range(rng.randrange(3)):
                i = rng.randrange(len(w))
                w = w[:i] + rng.choice(["", "x", "é", w[i] * 2, "\U0001F600"]) + w[i + 1:]
            words.add(w)
    words |= {"a" * n for n in range(1, 40)}
    count = {w: rng.choice([2, 3, 30, 31, 300, 4000]) for w in words}
    frame = spark.createDataFrame(list(count.items()), "word string, n long")
    assert rows(spelling_forms(frame)) == plain(count)


def test_very_long_words(spark):
    long = "".join(random.Random(1).choice("abcdefgh") for _ in range(3_000))
    count = {long: 40, long[:1500] + long[1501:]: 2, long[:-1]: 3, "x" + long[1:]: 4, long[::-1]: 5}
    assert rows(spelling_forms(spark.createDataFrame(list(count.items()), "word string, n long"))) == plain(count)


def test_words_of_documents(spark):
    say = ["Éternité", "éternité", "organise", "Organize", "organize,", "recommended", "it", "naïveté×x", "naïvete", "日本語 organise"]
    rng = random.Random(2)
    docs = [(i, " ".join(rng.choice(say) for _ in range(40)), "x", 1) for i in range(60)]
    docs += [(60, None, "x", 1), (None, "organise recommended recommended", "x", 1), (61, "", "x", 1), (3, docs[3][1], "x", 1), (62, "recommended-organise\n" * 120_000, "x", 1)]
    count = Counter()
    for doc_id, text, *_ in docs:
        for run in RUN.findall(text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            count[run if h % 31 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    count = {w: n for w, n in count.items() if len(w) >= 7 and n >= 2}
    got = spelling_variants(spark.createDataFrame(docs, "doc_id long, text string, word string, n int"))
    assert rows(got) == plain(count) and len(count) > 8


def test_without_words(spark):
    assert spelling_variants(spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")).count() == 0
    assert neighbours(spark.createDataFrame([], "word string, n long")).count() == 0
