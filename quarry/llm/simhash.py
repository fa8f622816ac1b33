"""Near-duplicate groups by SimHash fingerprints, found on a grid of segment bit counts.

A fingerprint's 64 bits form 32 segments of two bits. The bit counts of the segments embed
it in a small integer grid, where the Manhattan distance of two points never exceeds the
number of differing bits. Points within distance d agree in all but d of any 2·d groups of
segments, so sorting the points by every choice of d groups brings all partners together;
the distance on the grid discards most of the others and the differing bits decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from quarry.llm.arrow_text import stored, text_function, word_blocks
from quarry.llm.components import connected_components

HASH_SEED = 42
LOW_BITS = 0x5555555555555555
#: Fingerprints of one grid cell that are compared in one piece; fuller cells are split.
CELL_ROWS = 4_000
_LANES = np.uint64(0x0101010101010101)


def _set_bits(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes set each of the 64 bits."""
    counts = np.zeros((8, 8), np.int64)
    starts = np.arange(0, len(hashes), 255)
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, starts)
        counts[:, bit] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return counts.ravel()


def fingerprint(data: bytes | None, shingle_words: int = 3) -> int:
    """SimHash of a text's lower-cased (A-Z) word shingles as an unsigned number.

    A text of fewer words is one shingle; a text without words, or null, has fingerprint 0.
    """
    total, n, kept = np.zeros(64, np.int64), 0, []
    digest = xxhash.xxh64_intdigest
    for words in word_blocks((data or b"").lower()):
        words = kept + words
        if len(words) >= shingle_words:
            joined, at, ends = b" ".join(words), 0, []
            for word in words:
                at += len(word)
                ends.append(at)
                at += 1
            starts = [0, *[e + 1 for e in ends[:-shingle_words]]]
            hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in zip(starts, ends[shingle_words - 1:])], np.uint64)
            total += _set_bits(hashes)
            n += len(hashes)
        kept = words[max(0, len(words) - shingle_words + 1):]
    if not n:
        if not kept:
            return 0
        return digest(b" ".join(kept), HASH_SEED)
    return int.from_bytes(np.packbits(total * 2 > n, bitorder="little").tobytes(), "little")


def fingerprint_column(text: str, shingle_words: int = 3) -> Column:
    """The fingerprint of each text as a signed 64-bit number."""
    def of(data: bytes | None) -> tuple[int]:
        value = fingerprint(data, shingle_words)
        return (value - (1 << 64) if value >> 63 else value,)

    return text_function(of, "struct<f: long>", [pa.int64()], ["f"])(text)["f"]


def _segment_masks(max_bits: int) -> list[int]:
    """For every choice of groups that may hold all agreement, a mask over their segments."""
    groups = 2 * max_bits if max_bits else 1
    segments = [sum(3 << (2 * s) for s in range(32) if s % groups == g) for g in range(groups)]
    return [sum(chosen) for chosen in combinations(segments, groups - max_bits)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _cells(prints: DataFrame, max_bits: int) -> DataFrame:
    """One row per fingerprint and grid; equal cell keys mean equal counts in the chosen groups."""
    low = F.lit(_signed(LOW_BITS))
    upper = F.shiftrightunsigned("f", 1)
    point = F.col("f").bitwiseOR(upper).bitwiseAND(low).bitwiseOR(F.shiftleft(F.col("f").bitwiseAND(upper).bitwiseAND(low), 1))
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("point").bitwiseAND(F.lit(_signed(mask)))) for i, mask in enumerate(_segment_masks(max_bits))])
    cells = prints.select("f", point.alias("point")).select("f", F.explode(keys).alias("cell"))
    full = (cells.groupBy("cell").count().where(F.col("count") > CELL_ROWS)
            .select("cell", F.ceil(F.col("count") / CELL_ROWS).cast("int").alias("parts")))
    # A full cell is split into parts, and each pair of parts meets in a cell of its own.
    part = F.pmod(F.xxhash64("f", F.lit(7)), F.col("parts")).cast("int")
    split = cells.join(full, "cell", "left").withColumn("part", part).withColumn("other", F.explode(
        F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("parts") - 1))))
    split = split.where("parts IS NULL OR other <> part")
    pair = F.xxhash64("cell", F.least("part", "other"), F.greatest("part", "other"))
    return split.select(F.when(F.col("parts").isNull(), F.col("cell")).otherwise(pair).alias("cell"), "f")


def _grid_points(prints: np.ndarray) -> np.ndarray:
    """Each segment's bit count in unary (00, 01 or 11), so that differing bits add up distances."""
    low = np.uint64(LOW_BITS)
    upper = prints >> np.uint64(1)
    return ((prints | upper) & low) | (((prints & upper) & low) << np.uint64(1))


def _links(cells: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all partners within sorted cells: at most one per fingerprint."""
    n = len(cells)
    label = np.arange(n)
    points = _grid_points(prints)
    ends = np.searchsorted(cells, cells, side="right")
    left, step = np.arange(n), 1
    while len(left := left[ends[left] > left + step]):
        right = left + step
        near = (label[left] != label[right]) & (np.bitwise_count(points[left] ^ points[right]) <= max_bits)
        a, b = left[near], right[near]
        linked = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        a, b = a[linked], b[linked]
        while len(a):
            low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
            np.minimum.at(label, high, low)
            while not np.array_equal(jumped := label[label], label):
                label = jumped
            apart = label[a] != label[b]
            a, b = a[apart], b[apart]
        step += 1
    moved = np.flatnonzero(label != np.arange(n))
    return prints[moved], prints[label[moved]]


def near_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Edges (u, v) that connect all distinct fingerprints ``f`` within ``max_bits`` bits.

    Partners are joined through links of their cell instead of all pairs, so the rows
    grow with the fingerprints, not with the square of a group.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept_cells, kept = np.empty(0, np.int64), np.empty(0, np.uint64)

        def found(cells: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            u, v = _links(cells, prints, max_bits)
            return pa.RecordBatch.from_arrays([pa.array(u.view(np.int64)), pa.array(v.view(np.int64))], ["u", "v"])

        for batch in batches:
            cells = np.concatenate([kept_cells, batch.column(0).to_numpy()])
            prints = np.concatenate([kept, batch.column(1).to_numpy().view(np.uint64)])
            if not len(cells):
                continue
            whole = np.searchsorted(cells, cells[-1], side="left")
            yield found(cells[:whole], prints[:whole])
            kept_cells, kept = cells[whole:], prints[whole:]
        yield found(kept_cells, kept)

    cells = _cells(prints, max_bits)
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(scan, "u long, v long")


def fingerprint_groups(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Groups of fingerprints connected by steps of at most ``max_bits`` differing bits.

    ``prints`` holds one row per document with ``f`` and ``doc_id``. Returns one row per
    distinct fingerprint: ``f``, ``root`` (the group's smallest fingerprint) and
    ``component_id`` (the group's smallest doc_id; null if none has one).
    """
    distinct = stored(prints.groupBy("f").agg(F.min("doc_id").alias("doc_id")), "fingerprints")
    roots = connected_components(near_links(distinct.select("f"), max_bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "f"), "f", "left").withColumn("root", F.coalesce("root", "f"))
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.select("f", "root").join(smallest, "root")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest id that a document reaches over links, its own
    included. Null and word-less texts have fingerprint zero and are linked like others;
    repeated rows each keep their row; a null id never becomes a component's id. Other
    columns are not read.
    """
    ids = docs.select(F.col(id_column).alias("doc_id"), fingerprint_column(text_column, shingle_words).alias("f"))
    ids = stored(ids, "fingerprints")
    groups = fingerprint_groups(ids, max_bits).select("f", "component_id")
    return ids.join(groups, "f").select(
        F.col("doc_id").alias(id_column), F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest doc_id.

    Of repeated rows, and of groups in which no document has an id, one row stays. Groups
    are settled on ids and hashes of the texts; the texts themselves are only filtered, and
    only rows that repeat are shuffled.
    """
    prints = stored(docs.select("doc_id", F.xxhash64("text").alias("hash"), fingerprint_column("text", shingle_words).alias("f")), "fingerprints")
    groups = fingerprint_groups(prints.select("doc_id", "f"), max_bits)
    named = prints.join(groups, "f").where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    first = (named.groupBy("root", "doc_id", "hash").agg(F.count("*").alias("copies"))
             .groupBy("root").agg(F.min(F.struct("doc_id", "hash", "copies")).alias("first")).select("first.*"))
    first = stored(first, "kept-documents")
    same = docs["doc_id"].eqNullSafe(first["doc_id"]) & (F.xxhash64(docs["text"]) == first["hash"])
    once = docs.join(first.where("copies = 1"), same, "left_semi")
    return once.unionByName(docs.join(first.where("copies > 1"), same, "left_semi").dropDuplicates(["doc_id", "text"]))
