"""Weighted document samples against counts made word by word."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from quarry.llm import importance_sample
from quarry.llm.importance_sample import resample, run_hashes

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(docs, target, percent, min_words, buckets):
    def buckets_of(text):
        w = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        return len(w), [zlib.crc32(" ".join(w[i:i + n]).encode()) % buckets for n in (1, 2, 3) for i in range(len(w) - n + 1)]

    split = [(i, *buckets_of(text)) for i, text, *_ in docs]
    s, t = Counter(b for _, _, f in split for b in f), Counter(b for _, text in target for b in buckets_of(text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    out = []
    for i, n, f in split:
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        out.append((i, n, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    enough = sorted((-r[4], r[0] is not None, r[0] or 0) for r in out if r[1] >= min_words)
    drawn = enough[:percent * len(enough) // 100]
    return out, [(i if known else None, -score) for score, known, i in drawn]


def test_draws_equal_a_plain_count(spark, monkeypatch):
    rng = random.Random(9)
    say = lambda n, words: "".join(rng.choice(words) + rng.choice([" ", ", ", "-", "\n"]) for _ in range(n))
    words = ["the", "Of", "été", "Ünder", "x1", "42", "blue", "\U0001F600", "q" * 300]
    docs = [(i, say(rng.randrange(0, 60), words), 5, "x") for i in range(200)]
    docs += [(200, None, 5, "x"), (201, "", 5, "x"), (202, " .,;", 5, "x"), (None, say(40, words), 5, "x"), (7, docs[7][1], 5, "x"), (7, docs[7][1], 5, "x"), (203, say(30_000, words), 5, "x")]
    target = [(1, say(200, words[:4])), (2, None), (3, "blue the")]
    monkeypatch.setattr(importance_sample, "BLOCK_BYTES", 100)
    docs_df = spark.createDataFrame(docs, "doc_id long, text string, rank int, features string")
    got = resample(docs_df, spark.createDataFrame(target, "item_id long, text string"), percent=20, buckets=500).collect()
    want, drawn = plain(docs, target, 20, 20, 500)
    assert sorted(map(str, (tuple(r)[:4] for r in got))) == sorted(map(str, ((i, n, w, s) for i, _, n, w, s in want)))
    assert [(r.doc_id, r.score) for r in sorted(got, key=lambda r: r["rank"] or 0) if r["rank"]] == drawn
    assert sorted(r["rank"] for r in got if r["rank"]) == list(range(1, len(drawn) + 1))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c " * 10)], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_features, r["rank"]) for r in resample(docs, none, percent=100).collect()] == [(87, 1)]
    assert resample(docs.limit(0), none).count() == 0


def test_hashes_of_runs():
    rng = random.Random(1)
    for _ in range(50):
        words = [bytes(rng.choice(b"abc\xc3\xa9") for _ in range(rng.choice([1, 2, 9, 150, 254, 255, 400]))) for _ in range(rng.randrange(1, 8))]
        known = rng.randrange(len(words))
        got = run_hashes(words, np.array([len(w) for w in words]), known)
        assert sorted(got.tolist()) == sorted(zlib.crc32(b" ".join(words[e - n + 1:e + 1])) for n in (1, 2, 3) for e in range(max(n - 1, known), len(words)))
