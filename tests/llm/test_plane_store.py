"""Round trips of token-id files against the tokeniser library."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm import plane_store
from quarry.llm.plane_store import WordEncoder, pack, store_and_read, unpack


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_planes_return_any_slice(monkeypatch):
    monkeypatch.setattr(plane_store, "BLOCK_IDS", 100)
    ids = np.random.default_rng(0).integers(0, 1 << 32, 1234, dtype=np.uint32)
    ends, planes = pack(ids)
    for first, last in ((0, None), (0, 0), (5, 6), (99, 101), (1200, 1234), (350, 900)):
        assert np.array_equal(unpack(np.array(ends), planes, len(ids), first, last), ids[first:last])
    assert pack(np.empty(0, np.uint32)) == ([], b"")


def test_words_encode_as_the_whole_text_does(definition, monkeypatch):
    library, rng = Tokenizer.from_str(definition), random.Random(2)
    library.encode_special_tokens = True
    bits = [" ", " ", " ", "  ", "\n", "\t", " ", "it's", "'ll", "é", "日本", "12", "!?", "the", "the's,", "Über", "żółw--", "of.\nAnd", "<|endoftext|>", "\x1c", " "]
    texts = ["", " ", "a", " a", "a ", "a b"] + ["".join(rng.choice(bits) for _ in range(rng.randrange(1, 30))) for _ in range(1500)]
    monkeypatch.setattr(plane_store, "CACHE_WORDS", 50)
    own = WordEncoder(definition)
    for text in texts:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_files_hold_all_documents_in_order(spark, definition, monkeypatch):
    library = Tokenizer.from_str(definition)
    rows = [(i, f"text number {i} " * (i % 7), "x") for i in random.Random(1).sample(range(500), 200)] + [(1000, None, "y"), (1001, "", "y"), (None, "no id", "y")]
    got = sorted(store_and_read(spark.createDataFrame(rows, "doc_id long, text string, start string"), definition).collect(), key=lambda r: r.start)
    at = 0
    for row, (doc_id, text, _) in zip(got, sorted(rows, key=lambda r: -1 if r[0] is None else r[0]), strict=True):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        assert tuple(row) == (doc_id, at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    assert store_and_read(spark.createDataFrame([], "doc_id long, text string"), definition).count() == 0
