"""Quality counts against a plain version, and verdicts on good and bad texts made for the test."""

import random
import re

from quarry.llm.quality_votes import COUNTS, judge, text_counts, with_counts

WORD = re.compile("[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)


def prose(rng, n):
    return " ".join("".join(rng.choice(["ba", "no", "ti", "re", "lu", "é"]) for _ in range(rng.randrange(1, 5))) + rng.choice(["", "", "", "", ",", "."]) for _ in range(n))


def test_counts_equal_a_plain_version():
    rng = random.Random(8)
    texts = [None, "", " \n \n", "a b", "x\ny\nx\n\nx \n", "日本 é|<>"]
    texts += [" ".join(rng.choice("ab") for _ in range(n)) + rng.choice(["\n", " "]) + prose(rng, 9) for n in range(1, 40)]
    texts += [(prose(rng, 9) + "\n") * k for k in range(4)]
    for text in texts:
        assert text_counts(text and text.encode())[:5] == plain_counts(text), text


def test_bad_texts_go_and_good_ones_stay(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, 60), "good") for i in range(150)]
    rows += [(1000 + i, prose(rng, 60).replace(" ", "### "), "symbols") for i in range(12)]
    rows += [(2000 + i, prose(rng, 60).upper().replace(" ", "!! "), "shouts") for i in range(12)]
    rows += [(3000 + i, " ".join([prose(rng, 1)] * 80), "repeats") for i in range(12)]
    rows += [(4000, None, "short"), (4001, "", "short"), (4002, "few words", "short"), (4002, "few words", "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string")
    got = judge(with_counts(docs)).collect()
    assert len(got) == len(rows) and all(r.kept == (r.doc_id < 1000) for r in got)
    assert all(r.base_failed for r in got if r.doc_id >= 3000)
    assert {*COUNTS[:5], "base_failed", "kept", "quality", "text"} <= set(got[0].asDict())
    assert judge(with_counts(docs.limit(0))).count() == 0
