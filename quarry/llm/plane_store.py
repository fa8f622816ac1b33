"""Token-id files whose fixed-size blocks are stored as compressed byte planes.

Documents are laid out in the order of their ids. A section holds whole documents; its ids
are cut into blocks of ``BLOCK_IDS``, each block is transposed so that the lowest bytes of
all ids stand together, then the next bytes, and every plane is compressed on its own.
Planes of equal bytes shrink to almost nothing, so small ids cost no more than they need.
The index of a section says where each plane lies, which lets a reader decompress only
the blocks that hold a wanted document.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Tokenizer

from quarry.llm.byte_bpe import WHITE_SPACE
from quarry.session import work_path

BLOCK_IDS = 1 << 16
#: A section is closed when it holds so many ids; one longer document makes a longer section.
SECTION_IDS = 1 << 20
ID_BYTES = 4
#: Words whose ids a worker remembers; beyond that it starts afresh.
CACHE_WORDS = 1_000_000
_MARKS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())
#: Byte-level vocabularies spell printable bytes as themselves and the others from code point 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_ALPHABET = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)}
_PAIRS = ["  ", " \n", "\n ", "\n\n"]
#: White space other than the blank and the line end, the separators that Python adds included.
_ODD_SPACE = [chr(c) for c in (*range(9, 14), *range(28, 32), *WHITE_SPACE) if c not in (10, 32)]
SECTION = "part int, first_row long, n_rows int, n_ids long, doc_ids array<long>, lengths array<long>, plane_ends array<int>, planes binary"


def pack(ids: np.ndarray) -> tuple[list[int], bytes]:
    """Byte planes of every block, compressed one by one, and where each of them ends."""
    ends, planes, at, press = [], [], 0, zstandard.ZstdCompressor(level=1)
    for start in range(0, len(ids), BLOCK_IDS):
        block = ids[start:start + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, ID_BYTES)
        for plane in np.ascontiguousarray(block.T):
            planes.append(press.compress(plane))
            at += len(planes[-1])
            ends.append(at)
    return ends, b"".join(planes)


def unpack(ends: np.ndarray, planes: bytes, n_ids: int, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids from ``first`` up to ``last`` of a section; only their blocks are decompressed."""
    last = n_ids if last is None else last
    if first >= last:
        return np.empty(0, np.uint32)
    view, press, blocks = memoryview(planes), zstandard.ZstdDecompressor(), []
    for block in range(first // BLOCK_IDS, (last - 1) // BLOCK_IDS + 1):
        size = min(BLOCK_IDS, n_ids - block * BLOCK_IDS)
        rows = np.empty((size, ID_BYTES), np.uint8)
        for k in range(ID_BYTES):
            i = block * ID_BYTES + k
            rows[:, k] = np.frombuffer(press.decompress(view[int(ends[i - 1]) if i else 0:int(ends[i])], max_output_size=size), np.uint8)
        blocks.append(rows.reshape(-1).view("<u4"))
    start = first // BLOCK_IDS * BLOCK_IDS
    return np.concatenate(blocks)[first - start:last - start]


class WordEncoder:
    """Encodes texts word by word, which a byte-level tokeniser allows at single blanks and line ends.

    A blank or line end between two characters that are no white space always starts a
    piece, so the text falls apart there and repeated words are encoded once.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        # Where white space meets white space, pieces may reach over it: the text is encoded whole.
        if text[:1].isspace() or text[-1:].isspace() or any(pair in text for pair in _PAIRS) or any(c in text for c in _ODD_SPACE):
            return self._whole(text)
        first, *words = text.replace("\n", " \n").split(" ")
        known = self.known
        try:
            return self._whole(first) + b"".join(map(known.__getitem__, words))
        except KeyError:
            new = {w for w in words if w not in known}
            if len(known) + len(new) > CACHE_WORDS:
                known.clear()
                self.marks.clear()
                new = set(words)
            for word in new:
                known[word] = self._word(word)
            return self._whole(first) + b"".join(map(known.__getitem__, words))

    def _word(self, word: str) -> bytes:
        """The ids of a word and the white space before it.

        Letters and the marks behind them are two pieces. Letters go to the tokeniser's merges
        at once, spelt in its alphabet, which costs a fourth of a call for a whole text.
        """
        letters = word.rstrip(_MARKS)
        if not letters.isalpha():
            return self._whole(word if word[0] == "\n" else " " + word)
        ids = self.known.get(letters)
        if ids is None:
            spelt = (" " + letters).encode().decode("latin-1").translate(_ALPHABET)
            ids = self.known[letters] = array("I", [token.id for token in self.tokenizer.model.tokenize(spelt)]).tobytes()
        marks = word[len(letters):]
        if marks and marks not in self.marks:
            self.marks[marks] = self._whole(marks)
        return ids + self.marks.get(marks, b"")


@cache
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def write_ids(docs: DataFrame, definition: str, path: str, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text, append ``end_id`` and write all ids in ascending order of the documents' ids.

    ``definition`` is the tokeniser's JSON. Documents are sorted over the whole cluster
    (null ids first; repeated rows are all kept) and each task writes the sections of one
    range. A null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = _encoder(shared.value), None, 0
        end = end_id.to_bytes(ID_BYTES, "little")
        ids, lengths, texts = [], [], []

        def section() -> pa.RecordBatch:
            flat = np.frombuffer(b"".join(texts), "<u4")
            ends, planes = pack(flat)
            row = [part, first, len(ids), len(flat), ids, lengths, ends, planes]
            types = [pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
            names = [field.split()[0] for field in SECTION.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

        size = 0
        for batch in batches:
            for part_value, doc_id, text in zip(*batch.columns):
                part = part_value.as_py()
                texts.append(encoder.encode(text.as_py() or "") + end)
                ids.append(doc_id.as_py())
                lengths.append(len(texts[-1]) // ID_BYTES)
                size += lengths[-1]
                if size >= SECTION_IDS:
                    yield section()
                    first, size, ids, lengths, texts = first + len(ids), 0, [], [], []
        if ids:
            yield section()

    ordered = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    numbered = ordered.select(F.spark_partition_id().alias("part"), "doc_id", "text")
    # The planes are compressed already.
    numbered.mapInArrow(sections, SECTION).write.option("compression", "none").parquet(path)


def read_ids(files: DataFrame) -> DataFrame:
    """Every document of the files with ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``.

    The checksum is of the ids as little-endian unsigned 32-bit numbers, the end id included.
    """
    sizes = files.groupBy("part", "first_row").agg(F.sum("n_ids").alias("n_ids"))
    # One row per range and then one per section of a range are added up, never one per document.
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("total"))
    before = F.coalesce(F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = F.coalesce(F.sum("n_ids").over(Window.partitionBy("part").orderBy("first_row").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.join(parts.select("part", before.alias("before")), "part").select("part", "first_row", (F.col("before") + within).alias("section_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part, first_row, n_ids, doc_ids, lengths, ends, planes = (column[i] for column in batch.columns)
                sizes = np.array(lengths.as_py(), np.int64)
                edges = np.concatenate([[0], np.cumsum(sizes)])
                ids = memoryview(unpack(np.array(ends.as_py()), planes.as_py(), n_ids.as_py())).cast("B")
                sums = [zlib.crc32(ids[ID_BYTES * a:ID_BYTES * b]) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
                n = len(sizes)
                yield pa.RecordBatch.from_arrays([pa.array([part.as_py()] * n, pa.int32()), pa.array([first_row.as_py()] * n, pa.int64()), doc_ids.values, pa.array(edges[:-1]),
                                                  pa.array(sizes), pa.array(sums, pa.int64())], ["part", "first_row", "doc_id", "offset", "n_tokens", "ids_crc32"])

    read = files.select("part", "first_row", "n_ids", "doc_ids", "lengths", "plane_ends", "planes").mapInArrow(
        documents, "part int, first_row long, doc_id long, offset long, n_tokens long, ids_crc32 long")
    return read.join(starts, ["part", "first_row"]).select("doc_id", (F.col("section_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def store_and_read(docs: DataFrame, definition: str, end_id: int = 0) -> DataFrame:
    """Write all documents' ids to a new folder in the shared folder and return what the files hold."""
    spark = docs.sparkSession
    path = work_path(spark, "token-ids", unique=True)
    write_ids(docs, definition, path, end_id)
    return read_ids(spark.read.schema(SECTION).parquet(path))
