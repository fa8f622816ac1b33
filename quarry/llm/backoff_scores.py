"""Log-probabilities of texts under a word n-gram model held as a weighted backoff automaton.

A state of the automaton is a context of up to ``order`` - 1 words; it has an arc for every word
seen after it ``LEAST`` times or more, and a failure arc, with a weight, to the next shorter
context. The automaton grows with the corpus and is never held in one place: n-grams are counted
in buckets, each block of documents receives the totals of its own texts' n-grams, builds the
states and arcs that these texts can take, and reads them in one traversal.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, functions as F

from quarry.llm.arrow_text import stored, word_blocks

#: Times that an n-gram of two or more words occurs at least to have an arc.
LEAST = 2
#: Added to every word's count, and to that of all unseen words together.
ADDED = 0.1
#: Taken from the count of every longer n-gram and given to the shorter ones.
DISCOUNT = 0.75
#: Tokens after which a block of documents ends.
BLOCK_TOKENS = 2_000_000
#: Buckets that n-grams are counted in, at least, and training tokens for each bucket at most.
BUCKETS, BUCKET_TOKENS = 64, 4_000_000
END = b""
#: Odd factor that joins the keys of words to the key of an n-gram, modulo 2 ** 64.
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Bits of a word's key that tell it from others after one word, and after more words, which fewer follow.
_WORD_BITS = (40, 32)
#: Tokens of a text that are read from one place.
LANE = 1024
_ASKED = "length int, bucket int, block long, contexts binary, words binary, amounts binary"
_TOTALS = "length int, bucket int, block long, totals binary, taken binary, seen long"


def tokens(data: bytes | None) -> list[bytes]:
    """Words between ASCII white space with A to Z in lower case, then the end."""
    return [*(data or b"").lower().split(), END]


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers compressed with their first bytes together, then their second ones, and so on."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), 3)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _rows(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.Table:
    return pa.table([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * len(types), types)], names)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents in blocks: their ids, token numbers, and the 64-bit key of each number's word."""
    ids, held, texts, size = [], [], [], 0
    numbers = defaultdict()
    numbers.default_factory = numbers.__len__

    def block() -> pa.RecordBatch:
        keys = np.array([xxhash.xxh3_64_intdigest(word) for word in numbers], np.uint64)
        lengths = [len(text) for text in texts]
        learnt = sum(n for n, out in zip(lengths, held) if not out)
        return pa.RecordBatch.from_arrays(
            [pa.array([ids], pa.list_(kind)), pa.array([held], pa.list_(pa.bool_())), pa.array([lengths], pa.list_(pa.int32())), pa.array([_packed(np.concatenate(texts))], pa.binary()),
             pa.array([keys.tobytes()], pa.binary()), pa.array([learnt], pa.int64())], ["doc_id", "held_out", "lengths", "said", "words", "learnt"])

    for batch in batches:
        kind = batch.schema.field(0).type
        for doc_id, out, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).cast(pa.binary())):
            ids.append(doc_id)
            held.append(out)
            parts = [np.fromiter(map(numbers.__getitem__, part), np.int32, len(part)) for part in word_blocks((text.as_py() or b"").lower())]
            texts.append(np.append(np.concatenate(parts), np.int32(numbers[END])))
            size += len(texts[-1])
            if size >= BLOCK_TOKENS:
                yield block()
                ids, held, texts, size = [], [], [], 0
                numbers.clear()
    if ids:
        yield block()


class Block:
    """The n-grams of a block's texts by length, each a shorter one (its context) and a last word.

    N-grams are told apart by 64-bit keys across blocks; among a thousand million, two share one
    with a chance of 3 %.
    """

    def __init__(self, row: dict):
        self.number = row["block"]
        self.lengths = np.array(row["lengths"], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.learnt = np.repeat(~np.array(row["held_out"], bool), self.lengths)
        self.said = _unpacked(row["said"], np.int32)
        self.before = np.arange(len(self.said)) - np.repeat(self.starts, self.lengths)
        words = np.frombuffer(row["words"], np.uint64)
        #: By length: every n-gram's key, context, last word and suffix, and the one that ends at each token.
        self.keys, self.context, self.last, self.suffix, self.ending = {1: words}, {}, {}, {}, {1: self.said}
        self.total: dict[int, np.ndarray] = {}
        self.taken: dict[int, np.ndarray] = {}

    def extend(self, length: int) -> None:
        """Find the n-grams of a length.

        From three words on, an n-gram with a rare part is rare too. Those with a rare context
        are left out, the others of a context become one that ends in no word and has no count.
        """
        shorter, said = self.ending[length - 1], self.said
        ends, n_words = np.flatnonzero(self.before >= length - 1), len(self.keys[1])
        if length > 2:
            often = np.append(self.total[length - 1] >= LEAST, False)[shorter]
            ends, said = ends[often[ends - 1]], np.where(often, said, n_words)
        pairs, which = np.unique(shorter[ends - 1].astype(np.int64) * (n_words + 1) + said[ends], return_inverse=True)
        self.context[length], self.last[length] = np.divmod(pairs, n_words + 1)
        self.suffix[length] = np.empty(len(pairs), np.int32)
        self.suffix[length][which] = shorter[ends]
        self.ending[length] = np.full(len(self.said), -1, np.int32)
        self.ending[length][ends] = which
        self.keys[length] = self.keys[length - 1][self.context[length]] * _FACTOR + np.append(self.keys[1], np.uint64(0))[self.last[length]]

    def _sent(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The keys of all contexts and last words in the order in which they are asked for, and that order."""
        if length == 1:
            order = np.argsort(self.keys[1])
            return self.keys[1][order], np.zeros(len(order), np.uint64), order
        # The n-grams of a context stand together already, so only the contexts are sorted.
        context, bits = self.context[length], np.uint64((1 << _WORD_BITS[length > 2]) - 1)
        first = np.flatnonzero(np.diff(context, prepend=-1))
        sizes = np.diff(first, append=len(context))
        by_key = np.argsort(self.keys[length - 1][context[first]])
        order = np.repeat(first[by_key] - np.cumsum(sizes[by_key]) + sizes[by_key], sizes[by_key]) + np.arange(len(context))
        return self.keys[length - 1][context[order]], np.append(self.keys[1], np.uint64(0))[self.last[length][order]] & bits, order

    def ask(self, length: int, bits: int) -> list[tuple]:
        """Rows that ask for the count of every n-gram of a length; the first bits of its context are its bucket."""
        contexts, words, order = self._sent(length)
        ends = self.ending[length]
        found = ends >= 0
        amounts = np.bincount(ends[found], self.learnt[found], len(order))
        if length > 1:
            amounts[self.last[length] == len(self.keys[1])] = 0
        amounts = amounts[order]
        cuts = np.searchsorted(contexts, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
        parts = enumerate(zip(*[np.split(x, cuts) for x in (contexts, words, amounts)]))
        return [(length, i, self.number, _packed(np.diff(c, prepend=np.uint64(0))), _packed(w), _packed(a)) for i, (c, w, a) in parts if len(c)]

    def receive(self, answers: pa.Table, order: int) -> None:
        """Take in the totals of all lengths that were asked for."""
        found = defaultdict(list)
        for row in answers.select(["length", "bucket", "totals", "taken"]).sort_by([("length", "ascending"), ("bucket", "ascending")]).to_pylist():
            found[row["length"]].append((_unpacked(row["totals"], np.float64), _unpacked(row["taken"], np.float64)))
        for length in range(1, order + 1):
            if length > 1:
                self.extend(length)
            _, _, asked = self._sent(length)
            totals, taken = [np.concatenate(x) for x in zip(*found[length])] if found[length] else (np.empty(0), np.empty(0))
            self.total[length] = np.empty(len(asked))
            self.total[length][asked] = totals
            if length > 1:
                self.taken[length - 1] = np.bincount(self.context[length][asked], taken, len(self.keys[length - 1]))


class Automaton:
    """The states and arcs that a block's texts can take.

    A state is a context with arcs; state 0 knows no word. Where a state has no arc for a word,
    its failure arc leads, at a price, to the longest shorter context with arcs. Every n-gram of
    the block has a place for its arc, which its context's state finds without a search.
    """

    def __init__(self, block: Block, order: int, n_tokens: int, n_words: int):
        chance = (block.total[1] + ADDED) / (n_tokens + ADDED * (n_words + 1))
        self.single = np.log10(chance)
        fail, price, depth = [np.zeros(1, np.int64)], [np.zeros(1)], [np.zeros(1, np.int64)]
        self.weight, self.next, n_states = {}, {}, 1
        shorter = self.first = np.zeros(len(chance), np.int64)
        for length in range(2, order + 1):
            # States of the contexts of this length; one without arcs stands for the next shorter one.
            taken, total = block.taken[length - 1], block.total[length - 1]
            open_ = taken > 0
            state = np.where(open_, n_states + np.cumsum(open_) - 1, shorter)
            n_states += int(open_.sum())
            rest = np.maximum(1 - taken[open_] / total[open_], 1e-12)
            fail.append(shorter[open_])
            price.append(np.log10(rest))
            depth.append(np.full(len(rest), length - 1))
            if length == 2:
                self.first = state
            else:
                self.next[length - 1] = state
            passed = np.ones(len(taken))
            passed[open_] = rest
            context, often = block.context[length], block.total[length] >= LEAST
            share = np.zeros(len(context))
            share[often] = (block.total[length][often] - DISCOUNT) / total[context[often]]
            chance = share + passed[context] * chance[block.suffix[length]]
            # A weight of one marks an n-gram without an arc; one more stands for tokens without an n-gram.
            self.weight[length] = np.append(np.where(often, np.log10(chance), 1.0), 1.0)
            shorter = self.next[length] = state[block.suffix[length]]
        self.fail, self.price, self.depth = np.concatenate(fail), np.concatenate(price), np.concatenate(depth)

    def step(self, state: np.ndarray, at: np.ndarray, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Read the words at some tokens, each from its own state: the next states and the log10 probabilities."""
        word = block.said[at]
        after, total, state = self.first[word], np.zeros(len(at)), state.copy()
        for length in sorted(self.weight, reverse=True):
            open_ = np.flatnonzero(self.depth[state] == length - 1)
            gram = block.ending[length][at[open_]]
            weight = self.weight[length][gram]
            arc = weight < 0.5
            taken, failed = open_[arc], open_[~arc]
            total[taken] += weight[arc]
            after[taken] = self.next[length][gram[arc]]
            total[failed] += self.price[state[failed]]
            state[failed] = self.fail[state[failed]]
            state[taken] = 0
            word[taken] = -1
        return after, total + np.where(word >= 0, self.single[word], 0)

    def traverse(self, block: Block, order: int) -> np.ndarray:
        """The log10 probability of every token, read from left to right in all texts at once.

        Long texts are read in several places. A state depends on the last ``order`` - 1 words
        only, so each place starts so many words earlier.
        """
        found = np.empty(len(block.said))
        begins = np.concatenate([np.arange(s, s + n, LANE) for s, n in zip(block.starts, block.lengths)])
        ends = np.append(begins[1:], len(found))
        at = begins - np.minimum(block.before[begins], order - 1)
        state = np.zeros(len(at), np.int64)
        while len(at):
            state, chance = self.step(state, at, block)
            own = at >= begins
            found[at[own]] = chance[own]
            at = at + 1
            more = at < ends
            at, begins, ends, state = at[more], begins[more], ends[more], state[more]
        return found


def _add_up(asked: pa.Table) -> pa.Table:
    """The totals of a bucket's n-grams over all blocks, and what the arcs of each context take of its count.

    Both go back to every block in the order in which it asked; the latter stands at a context's
    first n-gram. Counts of rare longer n-grams are not used and go back as zero.
    """
    longer = asked["length"][0].as_py() > 1
    contexts = [np.cumsum(_unpacked(x.as_py(), np.uint64), dtype=np.uint64) for x in asked["contexts"]]
    context = np.concatenate(contexts)
    keys = context * _FACTOR + np.concatenate([_unpacked(x.as_py(), np.uint64) for x in asked["words"]])
    _, first, which = np.unique(keys, return_index=True, return_inverse=True)
    total = np.bincount(which, np.concatenate([_unpacked(x.as_py(), np.float64) for x in asked["amounts"]]))
    seen, taken, cuts = np.count_nonzero(total), np.zeros(len(which)), np.cumsum([len(c) for c in contexts])[:-1]
    if longer:
        total[total < LEAST] = 0
        _, owner = np.unique(context[first], return_inverse=True)
        leads = np.append(True, context[1:] != context[:-1])
        leads[cuts] = True
        taken = np.where(leads, np.bincount(owner, np.maximum(total - DISCOUNT, 0))[owner][which], 0)
    return pa.table({"length": asked["length"], "bucket": asked["bucket"], "block": asked["block"],
                     "totals": pa.array(map(_packed, np.split(total[which], cuts)), pa.binary()), "taken": pa.array(map(_packed, np.split(taken, cuts)), pa.binary()),
                     "seen": pa.array([seen] * len(contexts), pa.int64())})


def score_documents(docs: DataFrame, held_out: Column, order: int = 3) -> DataFrame:
    """Score every document under the model of those that are not held out.

    ``docs`` holds doc_id and text; ``held_out`` tells the documents not to learn from (null
    counts as held out). Returns doc_id, held_out, n_tokens, n_known (tokens seen in
    training), train_tokens, base_score (log10 probability by single words) and score (by
    the automaton). A null text counts as empty and has the end as its only token; repeated
    rows are all counted and scored.
    """
    if order < 1:
        raise ValueError("order must be 1 or more")
    id_type = dict(docs.dtypes)["doc_id"]
    rows = docs.select("doc_id", F.coalesce(held_out, F.lit(True)).alias("held_out"), "text")
    packed = rows.mapInArrow(_blocks, f"doc_id array<{id_type}>, held_out array<boolean>, lengths array<int>, said binary, words binary, learnt long")
    # Blocks are numbered once and stored, so that every later step agrees on them.
    blocks = stored(packed.withColumn("block", F.monotonically_increasing_id()), "scored-blocks")
    n_tokens = blocks.agg(F.coalesce(F.sum("learnt"), F.lit(0))).first()[0]
    bits = (max(BUCKETS, -(-n_tokens // BUCKET_TOKENS)) - 1).bit_length()
    names, types = ["length", "bucket", "block", "contexts", "words", "amounts"], [pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]

    def first_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = Block(batch.slice(i, 1).to_pylist()[0])
                yield from _rows(block.ask(1, bits), names, types).to_batches()
                if order > 1:
                    block.extend(2)
                    yield from _rows(block.ask(2, bits), names, types).to_batches()

    def counts(length: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
        def ask(row: pa.Table, answers: pa.Table) -> pa.Table:
            block = Block(row.to_pylist()[0])
            block.receive(answers, length - 1)
            block.extend(length)
            return _rows(block.ask(length, bits), names, types)

        return ask

    def score(row: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(row.to_pylist()[0])
        block.receive(answers, order)
        automaton = Automaton(block, order, n_tokens, n_words)
        summed = lambda values: np.add.reduceat(values, block.starts)
        known = summed((block.total[1] > 0)[block.said].astype(np.int64))
        return pa.table({"doc_id": row["doc_id"].combine_chunks().flatten(), "held_out": row["held_out"].combine_chunks().flatten(), "n_tokens": pa.array(block.lengths), "n_known": known,
                         "train_tokens": pa.array([n_tokens] * len(known), pa.int64()), "base_score": summed(automaton.single[block.said]), "score": summed(automaton.traverse(block, order))})

    add_up = lambda asked: stored(asked.groupBy("length", "bucket").applyInArrow(_add_up, _TOTALS), "ngram-counts")
    with_answers = lambda answers: blocks.groupBy("block").cogroup(answers.groupBy("block"))
    totals = add_up(blocks.mapInArrow(first_counts, _ASKED))
    n_words = totals.where("length = 1").groupBy("bucket").agg(F.first("seen").alias("seen")).agg(F.coalesce(F.sum("seen"), F.lit(0))).first()[0]
    for length in range(3, order + 1):
        totals = totals.unionByName(add_up(with_answers(totals).applyInArrow(counts(length), _ASKED)))
    return with_answers(totals).applyInArrow(
        score, f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
