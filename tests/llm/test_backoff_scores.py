"""The backoff model against counts and sums done by hand on small rows."""

import random
from collections import Counter, defaultdict
from math import isclose, log10

from pyspark.sql import functions as F

from quarry.llm import backoff_scores
from quarry.llm.backoff_scores import score_documents, tokens


class Automaton:
    """The whole automaton in memory, walked word by word. States are contexts; each has arcs for its frequent next words and one failure arc."""

    def __init__(self, words: dict[bytes, int], grams: dict[tuple[bytes, ...], int], n_tokens: int, n_words: int):
        self.unseen = log10(backoff_scores.ADDED / (n_tokens + backoff_scores.ADDED * (n_words + 1)))
        followers = defaultdict(dict)
        for gram, n in grams.items():
            followers[gram[:-1]][gram[-1]] = n
        contexts = sorted(followers, key=len)
        state = {(): 0} | {context: i for i, context in enumerate(contexts, 1)}

        def longest(gram: tuple[bytes, ...]) -> int:
            while gram not in state:
                gram = gram[1:]
            return state[gram]

        chance = {(word,): self.word_chance(n, n_tokens, n_words) for word, n in words.items()}
        self.arcs, self.fail, self.back = [{}], [0], [0.0]
        self.first = {word: state[(word,)] for word in words if (word,) in state}
        for context in contexts:
            total = words[context[0]] if len(context) == 1 else grams[context]
            shares = {word: max(n - backoff_scores.DISCOUNT, 0) / total for word, n in followers[context].items()}
            rest = max(1 - sum(shares.values()), 1e-12)
            arcs = {}
            for word, share in shares.items():
                # What the failure arcs give the same word is added, so that all chances sum to one.
                passed, shorter = rest, context[1:]
                while (*shorter, word) not in chance:
                    passed *= 10 ** self.back[state[shorter]] if shorter in state else 1
                    shorter = shorter[1:]
                chance[(*context, word)] = share + passed * chance[(*shorter, word)]
                arcs[word] = (log10(chance[(*context, word)]), longest((*context, word)))
            self.arcs.append(arcs)
            self.back.append(log10(rest))
            self.fail.append(longest(context[1:]))

    @staticmethod
    def word_chance(n: int, n_tokens: int, n_words: int) -> float:
        return (n + backoff_scores.ADDED) / (n_tokens + backoff_scores.ADDED * (n_words + 1))

    def score(self, words: list[bytes], single: list[float]) -> float:
        """Log10 probability of the words; ``single`` has that of each word alone."""
        arcs, fail, back, first = self.arcs, self.fail, self.back, self.first
        state, total = 0, 0.0
        for word, alone in zip(words, single):
            while state:
                arc = arcs[state].get(word)
                if arc:
                    total += arc[0]
                    state = arc[1]
                    break
                total += back[state]
                state = fail[state]
            else:
                total += alone
                state = first.get(word, 0)
        return total


def test_chances_after_any_context_sum_to_one():
    rng = random.Random(4)
    texts = [[rng.choice(b"a b c d e".split()) for _ in range(12)] + [b""] for _ in range(40)]
    words = Counter(w for t in texts for w in t)
    grams = Counter(tuple(t[i:i + n]) for t in texts for n in (2, 3) for i in range(len(t) - n + 1))
    grams = {g: n for g, n in grams.items() if n >= 3 and (len(g) == 2 or grams[g[:-1]] >= 3)}
    n_tokens, n_words = sum(words.values()), len(words)
    model = Automaton(dict(words), grams, n_tokens, n_words)
    single = {w: log10((n + .1) / (n_tokens + .1 * (n_words + 1))) for w, n in words.items()} | {b"?": model.unseen}
    for before in ([], [b"a"], [b"a", b"b"], [b"c", b"c"], [b"?", b"d"]):
        score = lambda said: model.score(said, [single[w] for w in said])
        total = sum(10 ** (score([*before, w]) - score(before)) for w in single)
        assert isclose(total, 1, rel_tol=1e-9)


def test_documents_have_exact_counts_and_base_scores(spark, monkeypatch):
    monkeypatch.setattr(backoff_scores, "BLOCK_TOKENS", 50)
    rows = [(i, "The cat sat on the mat " * 3 + f"w{i}", "x") for i in range(20)] + [(20, None, "x"), (21, "", "x"), (22, "new words É é", "x"), (22, "new words É é", "x"), (None, "the end", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)
    held = lambda i: i is None or i % 5 == 2
    got = score_documents(docs, F.col("doc_id") % 5 == 2).collect()
    counts = Counter(w for i, t, _ in rows if not held(i) for w in tokens(t and t.encode()))
    n, v = sum(counts.values()), len(counts)
    want = []
    for i, t, _ in rows:
        said = tokens(t and t.encode())
        want.append((str(i), held(i), len(said), sum(w in counts for w in said), n, round(sum(log10((counts[w] + .1) / (n + .1 * (v + 1))) for w in said), 6)))
    assert sorted((str(r.doc_id), *r[1:5], round(r.base_score, 6)) for r in got) == sorted(want)
    assert all(r.score > r.base_score + 10 for r in got if r.doc_id is not None and r.doc_id < 20)  # the phrase is learnt
    nothing = score_documents(docs, F.lit(True)).collect()
    assert len(nothing) == len(rows) and all(r.n_known == 0 and r.score == 0 for r in nothing)
    assert score_documents(docs.limit(0), F.lit(False)).count() == 0


def test_every_repeated_phrase_is_learnt_in_a_large_corpus(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.choices("abcdefghij", k=700)) for _ in range(200)]
    texts[3] += " rare words meet"
    texts[150] += " rare words meet"
    texts += ["x rare words meet a b", "words meet rare z", "rare rare", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r.doc_id: r for r in score_documents(docs, F.col("doc_id") >= 200).collect()}
    said = [tokens(t.encode()) for t in texts]
    words = Counter(w for t in said[:200] for w in t)
    grams = Counter(tuple(t[i:i + n]) for t in said[:200] for n in (2, 3) for i in range(len(t) - n + 1))
    n_tokens, n_words = sum(words.values()), len(words)
    assert 2 < n_tokens / 65_536  # the phrase is rarer than any fixed share of the corpus would keep
    model = Automaton(dict(words), {g: n for g, n in grams.items() if n >= 2}, n_tokens, n_words)
    for i, t in enumerate(said):
        single = [log10(model.word_chance(words[w], n_tokens, n_words)) for w in t]
        assert isclose(got[i].score, model.score(t, single), rel_tol=1e-9)
    assert got[200].score > got[200].base_score + 5


def test_long_texts_score_alike_from_any_place(spark, monkeypatch):
    rng = random.Random(2)
    docs = spark.createDataFrame([(i, " ".join(rng.choices("the cat sat on a mat and left".split(), k=n))) for i, n in enumerate([3, 50, 4000, 20_000])], "doc_id long, text string").repartition(2)
    scores = lambda order: {r.doc_id: r.score for r in score_documents(docs, F.col("doc_id") == 1, order).collect()}
    for order in (1, 2, 4):
        monkeypatch.setattr(backoff_scores, "LANE", 1_000_000)
        whole = scores(order) if order < 4 else None
        monkeypatch.setattr(backoff_scores, "LANE", 999)
        cut = scores(order)
        assert whole is None or all(isclose(whole[i], cut[i], rel_tol=1e-9) for i in whole)
