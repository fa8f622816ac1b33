"""Documents drawn by how much their words resemble those of a target collection.

Texts are cut into words by a regular-expression split of the ``tokenizers`` library, which
needs no training. Every run of one to three words falls into a bucket by its CRC. The
histograms of both collections give each bucket a gain, a document weighs the sum of its
gains, and Gumbel noise from its id turns the heaviest documents into a weighted sample.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F
from tokenizers import PreTokenizedString, Regex, pre_tokenizers

from quarry.llm.arrow_text import stored, text_function
from quarry.operators.keys import assign_sequence

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Longest run of words that makes a feature.
RUN_WORDS = 3
#: Bytes of one text that are split at a time; a cut waits for the end of a word.
BLOCK_BYTES = 1 << 20
#: Words of fewer bytes extend a run's CRC by tables.
TABLE_BYTES = 255
_BETWEEN = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


@cache
def _splitter() -> pre_tokenizers.Split:
    return pre_tokenizers.Split(Regex(WORD), "removed", invert=True)


@cache
def _zeros() -> np.ndarray:
    """What n further zero bytes make of each of the four bytes of a CRC, by n."""
    step = np.array([zlib.crc32(bytes([255 - i])) for i in range(256)], np.uint32) ^ np.uint32(0xFF000000)
    byte = np.arange(256, dtype=np.uint32)
    tables = [np.stack([byte << np.uint32(8 * j) for j in range(4)])]
    for _ in range(TABLE_BYTES):
        tables.append(step[tables[-1] & 255] ^ (tables[-1] >> np.uint32(8)))
    return np.stack(tables)


@cache
def _packer() -> zstandard.ZstdCompressor:
    """One compressor for all texts: a new one takes longer than a short text."""
    return zstandard.ZstdCompressor(1)


def run_hashes(words: list[bytes], lengths: np.ndarray, known: int = 0) -> np.ndarray:
    """CRCs of all runs of words, joined by one space, that end after the first ``known`` words.

    A run's CRC follows from that of the run without its last word and from that word's own:
    the tables tell what the word's bytes, were they zero, would make of the shorter run's.
    """
    crc, space = zlib.crc32, zlib.crc32(b" ")
    hashes = np.array([crc(word) for word in words], np.uint32)
    after = np.array([crc(word, space) for word in words], np.uint32)
    rows = np.minimum(lengths + 1, TABLE_BYTES)[:, None] * 1024 + np.arange(0, 1024, 256)
    long = np.flatnonzero(lengths >= TABLE_BYTES)
    found = [hashes[known:]]
    for run in range(2, RUN_WORDS + 1):
        if run > len(words):
            break
        index = rows[run - 1:] + hashes[:-1].view(np.uint8).reshape(-1, 4)
        hashes = np.bitwise_xor.reduce(_zeros().take(index), axis=1) ^ after[run - 1:]
        for last in long[long >= run - 1]:
            hashes[last - run + 1] = crc(b" ".join(words[last - run + 1:last + 1]))
        found.append(hashes[max(0, known - run + 1):])
    return np.concatenate(found)


def _blocks(data: bytes) -> Iterator[str]:
    at = 0
    while at < len(data):
        cut = _BETWEEN.search(data, at + BLOCK_BYTES)
        end = cut.start() if cut else len(data)
        yield data[at:end].decode(errors="replace")
        at = end


def features(data: bytes | None, buckets: int) -> tuple[int, int, bytes]:
    """A text's numbers of words and of features, and the features' buckets, sorted and packed."""
    n_words, kept, kept_lengths, found = 0, [], np.empty(0, np.int64), [np.empty(0, np.uint32)]
    for text in _blocks((data or b"").translate(_LOWER)):
        pieces = PreTokenizedString(text)
        _splitter().pre_tokenize(pieces)
        splits = pieces.get_splits("original", "byte")
        if not splits:
            continue
        offsets = np.fromiter(chain.from_iterable([offset for _, offset, _ in splits]), np.int64, 2 * len(splits))
        words = kept + [word.encode() for word, _, _ in splits]
        lengths = np.concatenate([kept_lengths, offsets[1::2] - offsets[::2]])
        found.append(run_hashes(words, lengths, len(kept)) % np.uint32(buckets))
        n_words += len(splits)
        kept, kept_lengths = words[1 - RUN_WORDS:], lengths[1 - RUN_WORDS:]
    placed = np.sort(np.concatenate(found))
    planes = np.diff(placed, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T
    return n_words, len(placed), _packer().compress(planes.tobytes())


def _placed(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint32).ravel(), dtype=np.int64)


def _with_features(texts: DataFrame, buckets: int, *columns: str) -> DataFrame:
    split = text_function(lambda data: features(data, buckets), "struct<n_words: long, n_features: long, features: binary>",
                          [pa.int64(), pa.int64(), pa.binary()], ["n_words", "n_features", "features"])
    return stored(texts.select(*columns, split("text").alias("split")).select(*columns, "split.*"), "word-features")


def _histogram(split: DataFrame, buckets: int) -> np.ndarray:
    """Features in each bucket; every task sends one number a bucket at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch.column(0):
                total += np.bincount(_placed(packed.as_py()), minlength=buckets)
        full = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(total[full])], ["bucket", "n"])

    counted = split.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(buckets, np.int64)
    total[counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths by which the log-probability of each bucket is higher in the target, rounded down."""
    corpus, target = corpus.astype(np.float64), target.astype(np.float64)
    size = len(corpus)
    return np.floor(1000 * np.log((target + 1) * (corpus.sum() + size) / ((corpus + 1) * (target.sum() + size)))).astype(np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42, buckets: int = 10_000) -> DataFrame:
    """Draw ``percent`` of the documents of ``min_words`` words or more, by their likeness to ``target``.

    Returns every document's doc_id, n_features, weight (the sum of its features' gains),
    score (the weight plus noise that ``seed`` and the id fix) and rank (1 for the highest
    score, equal scores by smaller doc_id; null if not drawn). A null or word-less text has
    weight 0. Repeated rows are all counted, scored and ranked; rows without an id share one
    noise value and come first among equal scores. An empty target makes rare features heavy.
    Other columns are not read.
    """
    split = _with_features(docs, buckets, "doc_id")
    gains = bucket_gains(_histogram(split, buckets), _histogram(_with_features(target, buckets), buckets))

    def weigh(packed: pa.Array) -> pa.Array:
        return pa.array([int(gains[_placed(x.as_py())].sum()) for x in packed], pa.int64())

    weigh.__annotations__ = {"packed": pa.Array, "return": pa.Array}
    drawn = F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))
    weighed = split.select("doc_id", "n_words", "n_features", F.arrow_udf(weigh, "long")("features").alias("weight"))
    scored = stored(weighed.withColumn("score", F.col("weight") + noise), "sample-scores")
    enough = F.col("n_words") >= min_words
    n_drawn = scored.where(enough).count() * percent // 100
    ranked = assign_sequence(scored.where(enough), [F.desc("score"), F.asc("doc_id")], 0, "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= n_drawn, F.col("rank")))
    rest = scored.where(~enough).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select("doc_id", "n_features", "weight", "score", "rank")
