"""Byte-level BPE: boundaries from class arrays, merges from a cache, and decoding with offsets.

A text is first cut into pieces as the pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+`` would
match them, but without a regular expression. Each code point has a class, and each class
either starts a run or keeps the run it stands in. Such transitions compose associatively,
so one running maximum over the array gives every code point the start of its run.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm.arrow_text import text_function

OTHER, LETTER, NUMBER, SPACE = range(4)
WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Code points of a text that are cut into pieces at a time.
BLOCK = 1 << 20
#: Bytes of pieces and packed ids that a worker remembers; beyond that it starts afresh.
CACHE_BYTES = 8 << 20
#: What an entry takes besides its piece and ids, roughly.
ENTRY_BYTES = 40
#: Pieces of more bytes are merged with a heap.
LONG_PIECE = 64


@cache
def _classes() -> np.ndarray:
    table = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        kind = unicodedata.category(chr(point))[0]
        if kind in "LN":
            table[point] = LETTER if kind == "L" else NUMBER
    table[WHITE_SPACE] = SPACE
    return table


def piece_starts(text: str) -> np.ndarray:
    """Where the pieces of a text start, in code points."""
    n = len(text)
    if not n:
        return np.empty(0, np.int64)
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = _classes()[points]
    change = np.empty(n, bool)
    change[0] = True
    np.not_equal(kind[1:], kind[:-1], out=change[1:])
    white = kind == SPACE
    start = change.copy()
    # The last white space before a word is a piece of its own, or part of the word if it is a blank.
    last = np.flatnonzero(white[:-1] & ~white[1:])
    start[last] = True
    start[last[points[last] == 32] + 1] = False
    # An apostrophe that starts its run, and no blank before it, may begin a contraction.
    marks = np.flatnonzero((points == 39) & start)
    if len(marks):
        run = np.maximum.accumulate(np.where(change, np.arange(n), 0))
        for at in marks[run[marks] == marks].tolist():
            tail = text[at + 1:at + 3]
            size = 1 if tail[:1] in ("s", "t", "m", "d") else 2 if tail in ("re", "ve", "ll") else 0
            if size:
                start[at + 1] = False
                if at + 1 + size < n and not white[at + 1 + size]:
                    start[at + 1 + size] = True
    return np.flatnonzero(start)


def pieces(text: str) -> Iterator[list[str]]:
    """The pieces of a text in order, in lists of bounded size.

    Very long texts are cut at a blank between two letters, which is always a boundary.
    """
    at = 0
    while at < len(text):
        end = len(text)
        if end - at > 2 * BLOCK:
            end = at + BLOCK
            while end < len(text) and not (text[end] == " " and text[end - 1].isalpha() and text[end + 1:end + 2].isalpha()):
                end += 1
        part = text[at:end]
        edges = piece_starts(part).tolist()
        yield [part[s:e] for s, e in zip(edges, [*edges[1:], len(part)])]
        at = end


class Vocabulary:
    """Ranks of byte strings, with the merges of pieces seen before."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Token ids of one piece: the pair of lowest rank, leftmost first, is merged until none is left."""
        ranks = self.ranks
        if piece in ranks:
            return (ranks[piece],)
        if len(piece) > LONG_PIECE:
            return self._merge_long(piece)
        parts = [piece[i:i + 1] for i in range(len(piece))]
        pairs = [ranks.get(a + b, 1 << 60) for a, b in zip(parts, parts[1:])]
        while pairs:
            low = min(pairs)
            if low == 1 << 60:
                break
            i = pairs.index(low)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], 1 << 60)
            if i < len(pairs):
                pairs[i] = ranks.get(parts[i] + parts[i + 1], 1 << 60)
        return tuple(ranks[p] for p in parts)

    def _merge_long(self, piece: bytes) -> tuple[int, ...]:
        """The same merges in time n log n: ends[i] is where the part that starts at i ends."""
        ranks, n = self.ranks, len(piece)
        ends, before = list(range(1, n + 1)), list(range(-1, n))
        heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        alive = [True] * n

        def offer(i: int) -> None:
            if i >= 0 and ends[i] < n:
                stop = ends[ends[i]]
                rank = ranks.get(piece[i:stop])
                if rank is not None:
                    heapq.heappush(heap, (rank, i, stop))

        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = ends[i]
            if not alive[i] or middle >= n or not alive[middle] or ends[middle] != stop or middle == stop:
                continue
            alive[middle] = False
            ends[i] = stop
            if stop < n:
                before[stop] = i
            offer(i)
            offer(before[i])
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i:ends[i]]])
            i = ends[i]
        return tuple(ids)

    def encode_packed(self, text: str) -> np.ndarray:
        """Token ids of a text as 32-bit numbers, without special tokens."""
        known, found = self.known, []
        for part in pieces(text):
            ids = []
            for piece in part:
                got = known.get(piece)
                if got is None:
                    got = np.array(self.merge(piece.encode("utf-8", "surrogatepass")), np.int32).tobytes()
                    if len(piece) <= LONG_PIECE:
                        self.known_bytes += len(piece) + len(got) + ENTRY_BYTES
                        if self.known_bytes > CACHE_BYTES:
                            known.clear()
                            self.known_bytes = 0
                        known[piece] = got
                ids.append(got)
            found.append(b"".join(ids))
        return np.frombuffer(b"".join(found), np.int32)

    def encode(self, text: str) -> list[int]:
        """Token ids of a text, without special tokens."""
        return self.encode_packed(text).tolist()

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))

    def offsets(self, ids: list[int]) -> np.ndarray:
        """Where each token starts in the decoded bytes, and their total length."""
        return np.cumsum([0, *map(len, map(self.bytes_of.__getitem__, ids))])


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """A rank file: base64 of the token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in content.splitlines() if line.strip())}


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """The content of a rank file from the driver's disk or any store that Spark reads."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])
    with open(path, "rb") as file:
        return file.read()


@cache
def _vocabulary(content: bytes) -> Vocabulary:
    return Vocabulary(parse_ranks(content))


def encode_documents(docs: DataFrame, ranks: bytes, text_column: str = "text", offsets: bool = True) -> DataFrame:
    """Add ``ids`` (token ids) and, if asked for, ``offsets`` (each token's first byte) to all documents.

    A null text counts as empty and has no tokens; repeated rows each keep their row. Existing
    columns with the new names are replaced.
    """
    content = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(texts: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(content.value)
        ids = [vocabulary.encode_packed((x.as_py() or b"").decode("utf-8", "replace")) for x in texts.cast(pa.binary())]
        found = [pa.array(ids, pa.list_(pa.int32()))]
        if offsets:
            found.append(pa.array([vocabulary.offsets(x.tolist())[:-1] for x in ids], pa.list_(pa.int64())))
        return pa.StructArray.from_arrays(found, names)

    encode.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    names = ["ids", "offsets"] if offsets else ["ids"]
    encoded = F.arrow_udf(encode, "struct<ids: array<int>, offsets: array<long>>" if offsets else "struct<ids: array<int>>")
    return docs.withColumn("_encoded", encoded(text_column)).withColumns({name: F.col(f"_encoded.{name}") for name in names}).drop("_encoded")


def round_trip(docs: DataFrame, ranks: bytes, text_column: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``: every text encoded and decoded again.

    The first digest is of the decimal ids joined by commas, the second of the decoded
    bytes. A null text counts as empty; repeated rows each keep their row. Existing columns with the new names are replaced.
    """
    content = docs.sparkSession.sparkContext.broadcast(ranks)
    names = ["n_tokens", "ids_sha256", "decoded_sha256"]

    def digest(data: bytes | None) -> tuple[int, str, str]:
        vocabulary = _vocabulary(content.value)
        ids = vocabulary.encode((data or b"").decode("utf-8", "replace"))
        return len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(vocabulary.decode(ids)).hexdigest()

    made = text_function(digest, "struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>", [pa.int64(), pa.string(), pa.string()], names)
    return docs.withColumn("_trip", made(text_column)).withColumns({n: F.col(f"_trip.{n}") for n in names}).drop("_trip")
