"""Encoding against the reference tokeniser library, and exact round trips."""

import os
import random

import numpy as np
import pytest
import tiktoken

from quarry.llm import byte_bpe
from quarry.llm.byte_bpe import Vocabulary, encode_documents, parse_ranks, round_trip

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def content():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def library(content):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=parse_ranks(content), special_tokens={})


def test_ids_equal_the_library(content, library, monkeypatch):
    rng = random.Random(1)
    bits = [" ", "  ", "\n", "\t", "\r\n", " ", "'", "'s", "'ll", "'re", "'r", "''s", " 's", "can't", "we've", "I'm", "é", "Straße", "日本語", "12", "½", "!", "?!", "_", "🙂", "á", "​", "<|endoftext|>", "\x1c", "\x85", "the", "of"]
    texts = ["", " ", "a" * 3000, "ab" * 700 + "!" * 500, " " * 300 + "x", "it's'll"] + ["".join(rng.choice(bits) for _ in range(rng.randrange(1, 40))) for _ in range(3000)]
    own = Vocabulary(parse_ranks(content))
    for text in texts:
        assert own.encode(text) == library.encode_ordinary(text), text
        assert own.decode(own.encode(text)).decode() == text
    monkeypatch.setattr(byte_bpe, "BLOCK", 7)
    monkeypatch.setattr(byte_bpe, "CACHE_BYTES", 300)
    assert all(own.encode(t) == library.encode_ordinary(t) for t in texts)


def test_documents_keep_their_columns_and_offsets(spark, content, library):
    docs = spark.createDataFrame([(1, "It's two words.", "x"), (1, "It's two words.", "x"), (2, None, "y"), (3, "", "z")], "doc_id long, text string, ids string")
    rows = encode_documents(docs, content).orderBy("doc_id").collect()
    assert rows[0].ids == rows[1].ids == library.encode_ordinary("It's two words.") and rows[2].ids == rows[3].ids == []
    assert rows[0].offsets == np.cumsum([0] + [len(library.decode_single_token_bytes(i)) for i in rows[0].ids])[:-1].tolist()
    digests = round_trip(docs, content).orderBy("doc_id").collect()
    assert digests[0].text == "It's two words." and digests[0].n_tokens == len(rows[0].ids) and digests[2].ids_sha256 == digests[3].ids_sha256
    assert round_trip(docs.limit(0), content).count() == 0
