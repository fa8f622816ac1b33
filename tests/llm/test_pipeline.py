"""The whole pipeline over a few made-up documents, with addresses and copies planted for the test."""

import os
import random

import corpus_pipeline
from quarry.llm.byte_bpe import Vocabulary, parse_ranks


def test_every_stage_takes_effect(spark, scratch):
    rng = random.Random(3)
    say = lambda n: " ".join("".join(rng.choice(["ba", "no", "ti", "re", "lu", "ka", "so"]) for _ in range(rng.randrange(1, 5))) for _ in range(n))
    passage, copied = say(15), say(300)
    rows = [(i, say(80), "en", "a", 1) for i in range(40)] + [(50, copied, "en", "a", 1), (51, copied, "en", "b", 1), (52, copied.replace(" ", "\n"), None, None, None), (60, say(40) + " " + passage + " " + say(9), "en", "a", 1),
            (70, say(50) + " ann.1@mail.example.com", "en", "a", 1), (80, "# " * 60, "en", "a", 1), (81, None, "en", "a", 1), (None, say(70), "en", "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, scratch)
        assert left.columns == docs.columns, name
    got = corpus_pipeline.run(spark, scratch).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(r[0]) for r in rows if r[0] not in (51, 52, 60, 80, 81))
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        vocabulary = Vocabulary(parse_ranks(file.read()))
    texts = {r.doc_id: vocabulary.decode(r.ids).decode() for r in got}
    assert texts[50] == copied and "ann.1@" not in texts[70] and texts[70].endswith(".example.com")


NAMES = ["quality", "kept", "n_words", "base_failed", "_counts", "n_replaced", "_found", "_row", "doc", "f", "hash", "copies", "first", "root", "word", "n_hit", "ids", "offsets", "lang"]


def test_columns_named_like_those_of_operators_stay(spark, scratch):
    rng = random.Random(4)
    say = lambda n: " ".join("".join(rng.choice(["ba", "no", "ti", "re", "lu", "ka", "so"]) for _ in range(rng.randrange(1, 5))) for _ in range(n))
    rows = [(i, say(60) + (" ann.1@mail.example.com" if i % 2 else ""), *[f"{name} {i}" for name in NAMES]) for i in range(12)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, {', '.join(f'{name} string' for name in NAMES)}")
    spark.createDataFrame([(1, say(30))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, scratch)
        assert left.schema.names == docs.schema.names, name
        assert sorted((r[0], *r[2:]) for r in left.collect()) == [(r[0], *r[2:]) for r in rows], name


def test_an_empty_corpus_stays_empty(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, "some words")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
