"""Spelling variants: words one edit apart, found level by level in a trie that is a table.

An edge of the trie takes a word from one depth to the next, and depths double (4, 8, 16, ...),
so that a word of any length passes few levels. A frontier holds states (word, position, node,
edits): at each level words enter it with one edit made there, earlier states follow the edges
with the rest of their word, and those that reach a word's end are its neighbours. A second
trie holds the words backwards. Each finds the edits in a word's latter half, where a node
has few edges.

Nodes are 62-bit sums of letters weighted by their positions. They tell paths apart well
enough to leave few false neighbours, which an exact comparison of both words removes.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from quarry.llm.arrow_text import stored, word_blocks

#: Letters that make words: A to Z, a to z and U+00C0 to U+00FF.
LETTERS = [*range(65, 91), *range(97, 123), *range(0xC0, 0x100)]
#: One in so many words of a text is taken with one letter left out.
SLIPS = 31
#: Different words that a task counts before it hands them on.
COUNTED_WORDS = 300_000
#: Depth of the trie's first level; every further one is twice as deep.
FIRST_DEPTH = 4
#: A form is so many times as frequent as its variant, at least.
TIMES = 10
MASK = (1 << 62) - 1
#: Rows that a task hands to Spark at a time.
BATCH_ROWS = 20_000
#: Stands for the letter that a replacement changes; no code point is as high.
ANY = 0x200000
_TABLE = bytes(c + 32 if 65 <= c <= 90 else c if c in LETTERS else 32 for c in range(256))


def _counts(batches: Iterator[pa.RecordBatch], min_length: int) -> Iterator[pa.RecordBatch]:
    """Words of a task's texts with their numbers, in parts of bounded size."""
    total: Counter[bytes] = Counter()

    def part() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in total], pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
            # One byte stands for each letter; all else becomes white space.
            for words in word_blocks((text.as_py() or "").encode("latin-1", "replace").translate(_TABLE)):
                for word, n in Counter(words).items():
                    if len(word) >= min_length:
                        h = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
                        if h % SLIPS == 0:
                            word = word[:h % len(word)] + word[h % len(word) + 1:]
                        if len(word) >= min_length:
                            total[word] += n
                if len(total) >= COUNTED_WORDS:
                    yield part()
                    total.clear()
    yield part()


def count_words(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """Words of ``min_length`` letters or more that occur ``min_count`` times or more, as (word, n).

    Only A to Z are put in lower case. One word in 31, chosen by document and word, is taken
    with a letter left out. A null text has no words; repeated rows count each time.
    """
    counted = docs.select(F.col("doc_id").cast("string"), "text").mapInArrow(partial(_counts, min_length=min_length), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _weights(positions: np.ndarray) -> np.ndarray:
    """An odd 64-bit factor for each position."""
    z = (positions.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31)) | np.uint64(1)


def _depth(level: int) -> int:
    return FIRST_DEPTH << level if level >= 0 else 0


class Side:
    """Words of one length read in one direction, with the nodes they pass, as columns of an array."""

    def __init__(self, letters: np.ndarray, backwards: bool):
        self.length = letters.shape[1]
        self.letters = (letters[:, ::-1] if backwards else letters).astype(np.uint64)
        self.backwards = backwards
        self.weights = _weights(np.arange(self.length))
        #: Edits before this position are found in the other direction.
        self.first = self.length - self.length // 2 if backwards else self.length // 2
        self.sums = self._sums(self.weights)
        self.moved = self._sums(np.concatenate([[np.uint64(0)], self.weights[:-1]]))

    def _sums(self, weights: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros((len(self.letters), 1), np.uint64), np.cumsum(self.letters * weights, axis=1, dtype=np.uint64)], axis=1)

    def root(self, length: int) -> np.ndarray:
        """The root for words of a length: words only meet those as long as their edit makes them."""
        return _weights(np.array([(1 << 40) + 2 * length + self.backwards]))

    def nodes(self, depth: int) -> np.ndarray:
        return self.root(self.length) + self.sums[:, min(depth, self.length)]

    def replaced(self, level: int) -> Iterator[np.ndarray]:
        """Nodes at the end of a level with any letter at one position of it."""
        end = min(_depth(level), self.length)
        for i in range(max(self.first, _depth(level - 1)), end):
            yield self.nodes(end) + (np.uint64(ANY) - self.letters[:, i]) * self.weights[i]

    def deleted(self, level: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Words, and their nodes at the end of a level with one letter of it left out.

        Of equal neighbouring letters only the last is left out.
        """
        end = min(_depth(level), self.length - 1)
        last = self.length if end == self.length - 1 else end
        for i in range(max(self.first, _depth(level - 1) if _depth(level - 1) < self.length - 1 else self.length), last):
            rows = np.flatnonzero(self.letters[:, i] != self.letters[:, i + 1]) if i + 1 < self.length else np.arange(len(self.letters))
            node = self.sums[rows, min(i, end)] + (self.moved[rows, end + 1] - self.moved[rows, i + 1] if i < end else np.uint64(0))
            yield rows, node + self.root(self.length - 1)

    def steps(self, level: int, length: int) -> np.ndarray:
        """What the rest of each word adds to a node at every later level of a path of ``length``."""
        sums, shift = (self.sums, 0) if length == self.length else (self.moved, 1)
        depths = [_depth(level)]
        while depths[-1] < length:
            depths.append(min(2 * depths[-1], length))
        at = sums[:, np.minimum(np.array(depths) + shift, self.length)]
        return np.diff(at, axis=1)


def _by_length(words: pa.Array) -> Iterator[tuple[list[int], np.ndarray, Side, Side]]:
    """Words of each length: their places in the array, their ids, and both directions."""
    places: dict[int, list[int]] = {}
    words = words.to_pylist()
    for i, word in enumerate(words):
        places.setdefault(len(word), []).append(i)
    for length, same in places.items():
        letters = np.frombuffer("".join([words[i] for i in same]).encode("utf-32-le"), np.uint32).reshape(-1, length)
        forward = Side(letters, False)
        yield same, forward.nodes(length), forward, Side(letters, True)


def _numbers(values: np.ndarray) -> pa.Array:
    return pa.array((values & np.uint64(MASK)).astype(np.int64))


def _together(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Small batches put together, which Spark takes faster."""
    held, rows = [], 0
    for part in parts:
        held.append(part)
        rows += part.num_rows
        if rows >= BATCH_ROWS:
            yield pa.concat_batches(held)
            held, rows = [], 0
    if held:
        yield pa.concat_batches(held)


def _ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and their numbers with the words' ids."""
    for batch in batches:
        for places, ids, *_ in _by_length(batch.column(0)):
            same = batch.take(pa.array(places))
            yield pa.RecordBatch.from_arrays([_numbers(ids), *same.columns], ["id", "word", "n"])


def _edges(batches: Iterator[pa.RecordBatch], level: int) -> Iterator[pa.RecordBatch]:
    """Edges into the end of a level, also with any letter at one place; a word's end bears the word's id."""
    for batch in batches:
        for _, ids, *sides in _by_length(batch.column(0)):
            for side in sides:
                if _depth(level - 1) < side.length:
                    child = _numbers(ids if _depth(level) >= side.length else side.nodes(_depth(level)))
                    for node in (side.nodes(_depth(level)), *side.replaced(level)):
                        yield pa.RecordBatch.from_arrays([_numbers(node), child], ["node", "child"])


def _entering(batches: Iterator[pa.RecordBatch], level: int) -> Iterator[pa.RecordBatch]:
    """States of all words with their edit at a level: the node they look for, and their further steps."""
    def states(ids: np.ndarray, node: np.ndarray, own: np.ndarray, steps: np.ndarray) -> pa.RecordBatch:
        ends = pa.array(np.arange(len(ids) + 1, dtype=np.int32) * np.int32(steps.shape[1]))
        return pa.RecordBatch.from_arrays([_numbers(ids), _numbers(node), _numbers(own), pa.ListArray.from_arrays(ends, _numbers(steps.ravel()))], ["word_id", "node", "own", "steps"])

    for batch in batches:
        for _, ids, *sides in _by_length(batch.column(0)):
            for side in sides:
                own = ids if _depth(level) >= side.length else side.nodes(_depth(level))
                steps = side.steps(level, side.length)
                for node in side.replaced(level):
                    yield states(ids, node, own, steps)
                steps = side.steps(level, side.length - 1)
                for rows, node in side.deleted(level):
                    yield states(ids[rows], node, own[rows], steps[rows])


def neighbours(words: DataFrame) -> DataFrame:
    """Pairs of different words that one inserted, deleted or replaced code point makes equal.

    ``words`` holds ``word`` and ``n``, each word once. Returns (word, n, near, near_n), each
    pair in both orders. Null and empty words have no neighbours.
    """
    named = stored(words.select("word", "n").where("length(word) > 0").mapInArrow(_ids, "id long, word string, n long"), "named-words")
    longest = named.agg(F.coalesce(F.max(F.length("word")), F.lit(0))).first()[0]
    frontier, found, level = None, named.select(F.col("id").alias("word_id"), F.col("id").alias("child")).limit(0), 0
    while _depth(level - 1) < longest:
        # Edges that many words share are kept once, where the join needs them.
        edges = named.select("word").mapInArrow(lambda batches, at=level: _together(_edges(batches, at)), "node long, child long").repartition("node").distinct()
        states = named.select("word").mapInArrow(lambda batches, at=level: _together(_entering(batches, at)), "word_id long, node long, own long, steps array<long>")
        states = states.unionByName(frontier) if frontier else states
        reached = stored(states.join(edges, "node").where("child <> own").select("word_id", "child", "steps"), "trie-frontier")
        found = found.unionByName(reached.where("size(steps) = 0").select("word_id", "child"))
        frontier = reached.where("size(steps) > 0").select(
            "word_id", (F.col("child") + F.col("steps")[0]).bitwiseAND(MASK).alias("node"), F.lit(-1).cast("long").alias("own"), F.expr("slice(steps, 2, size(steps))").alias("steps"))
        level += 1
    found = found.select(F.greatest("word_id", "child").alias("a"), F.least("word_id", "child").alias("b")).distinct()
    first, second = named.toDF("a", "word", "n"), named.toDF("b", "near", "near_n")
    pairs = stored(found.join(first, "a").join(second, "b").where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n"), "near-words")
    return pairs.unionByName(pairs.select("near", "near_n", "word", "n").toDF(*pairs.columns))


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) where root ends the chain of forms that (word, form) starts.

    Every step of a chain leads to a word ten times as frequent, so chains are short, and
    each pass doubles the part of them that a row has followed.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "form-chains")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "form-chains")
        if followed.where("moved").isEmpty():
            return followed.select("word", "root")
        roots = followed.select("word", "root")


def spelling_forms(words: DataFrame) -> DataFrame:
    """The usual spelling of every word in ``words`` (word, n), each word once.

    A word's form is its most frequent neighbour (ties: the first in code-point order) if that
    is ten times as frequent. Returns word, form, root (where the forms lead; the word itself
    if it has none), n, n_near (neighbours) and form_n.
    """
    best = (neighbours(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near", "near_n", "n")).alias("best"))
            .select("word", "n_near", F.when(F.col("best.near_n") >= TIMES * F.col("best.n"), F.col("best")).alias("best"))
            .select("word", "n_near", F.col("best.near").alias("form"), F.col("best.near_n").alias("form_n")))
    best = stored(best, "spelling-forms")
    roots = _last_forms(best.where("form IS NOT NULL"))
    return words.join(best, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")


def spelling_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """Count the words of documents (doc_id, text) and find the usual spelling of each."""
    return spelling_forms(stored(count_words(docs, min_length, min_count), "counted-words"))
