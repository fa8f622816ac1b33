"""Language identification by a calibrated linear model of character n-grams.

N-grams of one to three letters fall into a fixed number of bins. How many documents hold
each bin is counted over all labelled documents; the model itself, a sparse multinomial
logistic regression, is fitted on a bounded sample by follow-the-regularised-leader.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from quarry.llm.arrow_text import text_function
from quarry.llm.byte_bpe import LETTER, _classes

BINS_BITS = 15
BINS = 1 << BINS_BITS
#: Labelled documents that the model is fitted on, at most, shared out evenly among languages.
SAMPLE_ROWS = 3_000
UNKNOWN = "und"
#: Code points of one text that are binned at a time.
BLOCK = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def ngram_bins(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The bins of a text's character n-grams and their counts; none if it has no letter.

    Letters are lower-cased; whatever stands between them counts as one separator.
    """
    total = np.zeros(BINS, np.int64)
    for at in range(0, len(text), BLOCK):
        points = np.frombuffer(text[max(at - 2, 0):at + BLOCK].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _classes()[points] == LETTER
        if not letter.any():
            continue
        kept = letter.copy()
        kept[1:] |= letter[:-1]
        codes = np.where(letter, points, 32)[kept].astype(np.uint64)
        grams = codes
        for n in range(3):
            if n:
                grams = grams[:-1] * np.uint64(0x110000) + codes[n:]
            total += np.bincount(((grams + np.uint64(n)) * _MIX >> np.uint64(64 - BINS_BITS)).astype(np.int64), minlength=BINS)
    bins = np.flatnonzero(total)
    return bins, total[bins]


def _weights(bins: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    values = (1 + np.log(counts)) * rarity[bins]
    return values / max(np.sqrt((values ** 2).sum()), 1e-12)


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], classes: np.ndarray, n_classes: int, passes: int = 4,
             rate: float = 1.0, ridge: float = 1e-3, lasso: float = 1e-3) -> np.ndarray:
    """Coefficients (bin, class) after some passes of follow-the-regularised-leader.

    ``lasso`` keeps the coefficients of uninformative bins at exactly zero.
    """
    lead, spread = np.zeros((BINS, n_classes)), np.zeros((BINS, n_classes))
    settle = lambda z, n: -np.sign(z) * np.maximum(np.abs(z) - lasso, 0) / ((1 + np.sqrt(n)) / rate + ridge)
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            bins, values = rows[i]
            z, n = lead[bins], spread[bins]
            now = settle(z, n)
            miss = _softmax(values @ now)
            miss[classes[i]] -= 1
            step = values[:, None] * miss
            grown = n + step ** 2
            lead[bins] = z + step - (np.sqrt(grown) - np.sqrt(n)) / rate * now
            spread[bins] = grown
    return settle(lead, spread)


def fit_temperature(scores: np.ndarray, classes: np.ndarray) -> float:
    """The divisor of the scores under which held-back labels are most likely.

    One more label counts as wrong, so that a model without a miss is not made certain.
    """
    if not len(classes):
        return 1.0
    grid = np.exp(np.linspace(-4, 3, 141))
    target = np.full(scores.shape, 1 / (len(classes) + 1) / scores.shape[1])
    target[np.arange(len(classes)), classes] += len(classes) / (len(classes) + 1)
    loss = [-(target * np.log(_softmax(scores / t) + 1e-300)).sum() for t in grid]
    return float(grid[int(np.argmin(loss))])


def _bin_frequency(labelled: DataFrame) -> np.ndarray:
    """In how many labelled documents each bin occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BINS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                seen[ngram_bins(text.as_py())[0]] += 1
        bins = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(bins), pa.array(seen[bins])], ["bin", "n"])

    frequency = np.zeros(BINS)
    for bin_, n in labelled.select("text").mapInArrow(count, "bin long, n long").groupBy("bin").agg(F.sum("n")).collect():
        frequency[bin_] = n
    return frequency


def _sample(labelled: DataFrame, per_language: dict[str, int]) -> DataFrame:
    """At most ``SAMPLE_ROWS`` labelled documents, about as many of each language."""
    share = F.create_map(*[F.lit(x) for lang, n in per_language.items() for x in (lang, min(1.0, SAMPLE_ROWS / len(per_language) / n))])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    return labelled.withColumn("draw", draw).where(F.col("draw") < F.element_at(share, F.col("lang"))).orderBy("draw").limit(SAMPLE_ROWS)


def identify(docs: DataFrame, learn: Column) -> DataFrame:
    """Predict the language of every document from its text alone.

    The model learns from ``text`` and ``lang`` of the documents for which ``learn`` holds and
    both are present; ``lang`` takes a small set of values. Returns doc_id, lang_pred and
    score (the calibrated probability). Texts that are null or have no letter, and all
    texts if nothing can be learnt, are ``und`` with score 0.
    """
    labelled = docs.where(learn & F.col("lang").isNotNull() & F.col("text").isNotNull())
    per_language = dict(labelled.groupBy("lang").count().collect())
    languages = sorted(per_language)
    model = None
    if languages:
        n_docs, frequency = sum(per_language.values()), _bin_frequency(labelled)
        rarity = np.log((1 + n_docs) / (1 + frequency)) + 1
        packed = text_function(lambda data: tuple(x.astype(np.int32).tobytes() for x in ngram_bins(data.decode("utf-8", "replace"))),
                               "struct<bins: binary, counts: binary>", [pa.binary(), pa.binary()], ["bins", "counts"])
        sample = _sample(labelled, per_language).select("lang", packed("text").alias("f")).select("lang", "f.bins", "f.counts").collect()
        rows = [(bins := np.frombuffer(r["bins"], np.int32), _weights(bins, np.frombuffer(r["counts"], np.int32), rarity)) for r in sample]
        classes = np.array([languages.index(r["lang"]) for r in sample], int)
        held = np.arange(len(rows)) % 5 == 4
        fitted = fit_ftrl([r for r, h in zip(rows, held) if not h], classes[~held], len(languages))
        scores = np.array([values @ fitted[bins] for (bins, values), h in zip(rows, held) if h]).reshape(-1, len(languages))
        model = docs.sparkSession.sparkContext.broadcast((fitted.astype(np.float32), rarity, fit_temperature(scores, classes[held])))

    def predict(data: bytes | None) -> tuple[str, float]:
        bins, counts = ngram_bins((data or b"").decode("utf-8", "replace"))
        if model is None or not len(bins):
            return UNKNOWN, 0.0
        fitted, rarity, temperature = model.value
        chances = _softmax(_weights(bins, counts, rarity) @ fitted[bins] / temperature)
        best = int(chances.argmax())
        return languages[best], float(chances[best])

    predicted = text_function(predict, "struct<lang_pred: string, score: double>", [pa.string(), pa.float64()], ["lang_pred", "score"])
    return docs.select("doc_id", predicted("text").alias("p")).select("doc_id", "p.lang_pred", "p.score")
