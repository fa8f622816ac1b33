"""Quality filtering by weak supervision: rules vote or abstain, and their accuracies are learnt.

Every rule looks at one property of a text and votes good, bad or not at all.
Expectation-maximisation over the vote patterns of all documents estimates how each rule
votes on good and on bad documents; the posterior probability of good decides.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from quarry.llm.arrow_text import text_function

SYMBOLS = b"#*$%&|<>"
#: White space and the continuation bytes of UTF-8: what is left is one byte per code point of a word.
_NOT_WORD = b" \t\n\r\x0b\x0c" + bytes(range(0x80, 0xC0))
_UPPER = bytes(range(65, 91))
_LETTERS = _UPPER + bytes(range(97, 123))
_MARKS = bytes(set(range(33, 127)) - set(_LETTERS) - set(b"0123456789"))
REPEAT_WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_letters", "n_distinct", "n_marks"]


def _count(data: bytes, wanted: bytes) -> int:
    return len(data) - len(data.translate(None, wanted))


def _repeated(codes: np.ndarray) -> int:
    """Words that lie in a window of eight words which occurs twice or more."""
    width, n = 1, len(codes)
    while width < REPEAT_WINDOW and len(codes) > width:
        pairs = codes[:-width] * np.int64(n + 1) + codes[width:]
        distinct, codes = np.unique(pairs, return_inverse=True)
        width *= 2
        if len(distinct) == len(codes):  # no window repeats, so no longer one does
            return 0
    if width < REPEAT_WINDOW:
        return 0
    twice = np.flatnonzero(np.bincount(codes)[codes] > 1)
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, twice, 1)
    np.add.at(edges, twice + REPEAT_WINDOW, -1)
    return int((np.cumsum(edges) > 0).sum())


def text_counts(data: bytes | None) -> tuple[int, ...]:
    """The counts named in ``COUNTS`` for one text; null counts as empty."""
    data = data or b""
    words = data.split()
    seen: dict[bytes, int] = {}  # each word and the place where it stands first
    codes = np.fromiter(map(seen.setdefault, words, count()), np.int64, len(words))
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return (len(words), len(data.translate(None, _NOT_WORD)), _count(data, SYMBOLS), len(lines) - len(set(lines)),
            _repeated(codes), len(lines), _count(data, _UPPER), _count(data, _LETTERS), len(seen), _count(data, _MARKS))


def _vote(bad: Column, good: Column | None = None) -> Column:
    vote = F.when(bad, -1)
    return (vote if good is None else vote.when(good, 1)).otherwise(0)


def rule_votes(c: Column) -> list[Column]:
    """Votes (-1 bad, 0 none, 1 good) of all rules on a struct of text counts."""
    words, share = c["n_words"], lambda part, whole: c[part] / F.greatest(c[whole], F.lit(1))
    return [
        _vote(share("n_symbols", "n_words") > 0.1),
        _vote(share("n_marks", "word_chars") > 0.1, share("n_marks", "word_chars") < 0.08),
        _vote(share("n_upper", "n_letters") > 0.4),
        _vote(share("n_repeat_words", "n_words") > 0.3),
        _vote((words >= 50) & (share("n_distinct", "n_words") < 0.1), (words >= 50) & (share("n_distinct", "n_words") > 0.25)),
        _vote((c["n_lines"] >= 4) & (share("n_dup_lines", "n_lines") > 0.5)),
        _vote((share("word_chars", "n_words") < 2.5) | (share("word_chars", "n_words") > 15)),
    ]


def estimate(votes: np.ndarray, counts: np.ndarray, steps: int = 200) -> np.ndarray:
    """The probability that each vote pattern belongs to a good document.

    ``votes`` has a row for each distinct pattern and ``counts`` how many documents show
    it. Starts from the belief that a bad vote is right nine times in ten and learns each
    rule's vote shares in both classes. The start also counts as evidence, in proportion
    to the documents, so that rules which rarely fire together keep their meaning.
    """
    total, n_rules = counts.sum(), votes.shape[1]
    one_hot = np.stack([votes == v for v in (-1, 0, 1)], axis=2).astype(float)  # pattern, rule, vote
    overall = (counts[:, None, None] * one_hot).sum(axis=0) / total + 1e-6
    believed = np.stack([overall * [9, 1, 1], overall * [0.1, 1, 1.1]])  # bad, good
    believed /= believed.sum(axis=2, keepdims=True)
    tables, prior = believed.copy(), 0.8
    good = np.full(len(counts), prior)
    for _ in range(steps):
        log = np.einsum("prv,crv->pc", one_hot, np.log(tables)) + np.log([1 - prior, prior])
        now = 1 / (1 + np.exp(np.clip(log[:, 0] - log[:, 1], -700, 700)))
        if np.abs(now - good).max() < 1e-9:
            break
        good = now
        weight = np.stack([(1 - good) * counts, good * counts])
        seen = np.einsum("cp,prv->crv", weight, one_hot)
        tables = seen + 0.1 * total * believed
        tables /= tables.sum(axis=2, keepdims=True)
        prior = (weight[1].sum() + 0.08 * total) / (1.1 * total)
    assert tables.shape == (2, n_rules, 3)
    return good


def with_counts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """All documents with their text counts as the struct ``_counts``."""
    ddl = "struct<" + ",".join(f"{c}: long" for c in COUNTS) + ">"
    return docs.withColumn("_counts", text_function(text_counts, ddl, [pa.int64()] * len(COUNTS), COUNTS)(text_column))


def judge(counted: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add counts, ``base_failed``, ``quality`` (probability of good) and ``kept`` to all documents.

    ``counted`` comes from ``with_counts`` and is read twice, so it should be stored. The
    vote patterns, of which there are at most three to the power of the number of rules,
    are counted over all documents and alone reach the driver. Texts of fewer than 20
    words, null and empty ones included, and texts with over 30 % of their words in
    repeated windows always fail. Existing columns with the new names are replaced; an
    empty table gives an empty result.
    """
    c = F.col("_counts")
    votes = rule_votes(c)
    code = reduce(lambda total, vote: total * 3 + vote + 1, votes, F.lit(0))
    patterns = counted.groupBy(code.alias("pattern")).count().collect()
    codes = np.array([r["pattern"] for r in patterns], np.int64)
    shown = codes[:, None] // 3 ** np.arange(len(votes) - 1, -1, -1) % 3 - 1
    good = estimate(shown, np.array([r["count"] for r in patterns], float)) if patterns else []
    quality = F.create_map(*[F.lit(x) for pair in zip(codes.tolist(), map(float, good)) for x in pair]) if patterns else F.create_map().cast("map<int,double>")
    failed = (c["n_words"] < 20) | (100 * c["n_repeat_words"] > 30 * c["n_words"])
    judged = counted.withColumn("quality", F.element_at(quality, code.cast("int")))
    return (judged.withColumns({name: c[name] for name in COUNTS[:5]} | {"base_failed": failed, "kept": ~failed & (F.col("quality") >= threshold)})
            .drop("_counts"))
