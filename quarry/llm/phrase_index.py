"""Exact phrase and proximity search of test items in training text by a positional index.

Only DataFrame functions are used. The index stores the positions of those terms that the
search needs: in every run of consecutive item words, the rarest. Each posting carries the
words around it, so that an aligned posting can be compared with the item at once, without
reading the document again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from quarry.llm.arrow_text import stored

#: All characters that end a word: everything in ASCII but letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Test terms beyond which their table is joined by shuffle; this many take about 200 MB.
BROADCAST_TERMS = 2_000_000


def _split(text: str) -> Column:
    """Words in their own case; an empty string may stand first and last."""
    return F.split(F.coalesce(F.col(text), F.lit("")), SEPARATORS)


def _word_count(parts: Column) -> Column:
    edges = (F.element_at(parts, 1) == "").cast("long") + (F.element_at(parts, -1) == "").cast("long")
    return F.greatest(F.size(parts).cast("long") - edges, F.lit(0).cast("long"))


def _plain(word: Column) -> Column:
    """A to Z in lower case, other letters as they are."""
    return F.translate(word, UPPER, LOWER)


def item_words(items: DataFrame, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """Each item's words (``words``, A to Z lower-cased); items without words have no row."""
    words = F.filter(F.transform(_split(text_column), _plain), lambda w: w != "")
    return items.select(F.col(id_column).alias("item_id"), words.alias("words")).where(F.size("words") > 0).distinct()


def _sized(terms: DataFrame) -> DataFrame:
    """Marked for broadcast when few enough; the count is of distinct terms of the test items."""
    return F.broadcast(terms) if terms.count() <= BROADCAST_TERMS else terms


def _term_counts(docs: DataFrame, items: DataFrame, text_column: str) -> DataFrame:
    """How often each test term occurs in all documents (``folded``, ``n``)."""
    terms = stored(items.select(F.explode("words").alias("w")).select(F.lower("w").alias("folded")).distinct(), "test-terms")
    found = docs.select(F.explode_outer(_split(text_column)).alias("w")).select(F.lower("w").alias("folded"))
    return terms.join(found.join(_sized(terms), "folded").groupBy("folded").agg(F.count("*").alias("n")), "folded", "left").fillna(0, ["n"])


def anchors(items: DataFrame, counts: DataFrame, window: int) -> DataFrame:
    """The rarest term of every window of each item, with the item words around it.

    An item of fewer words is one window. Items hold ``item_id`` and ``words``. Returns
    item_id, folded (the term), before and after (words next to it, nearest first) and
    need (the window's length).
    """
    placed = items.select("item_id", "words", F.posexplode("words").alias("at", "w")).withColumn("folded", F.lower("w")).join(counts, "folded")
    ranked = placed.groupBy("item_id", "words").agg(F.array_sort(F.collect_list(F.struct("at", "n", "folded"))).alias("terms"))
    size = F.size("words")
    need = F.least(size, F.lit(window))
    # Of equally rare terms the first is taken, so neighbouring windows mostly share one.
    rarest = F.transform(F.sequence(F.lit(1), size - need + 1), lambda s: F.array_min(F.transform(
        F.slice("terms", s, need), lambda t: F.struct(t["n"].alias("n"), t["at"].alias("at"), t["folded"].alias("folded")))))
    chosen = ranked.select("item_id", "words", need.alias("need"), F.explode(F.array_distinct(rarest)).alias("t"))
    return chosen.select("item_id", "need", F.col("t.folded").alias("folded"), *_around(F.col("words"), F.col("t.at"), window))


def _around(words: Column, at: Column, window: int) -> list[Column]:
    """The word at a position (from 0) and up to window - 1 words on either side, nearest first."""
    first = F.greatest(at - (window - 1), F.lit(0))
    return [F.get(words, at).alias("word"), F.reverse(F.slice(words, first + 1, at - first)).alias("before"),
            F.slice(words, at + 2, F.lit(window - 1)).alias("after")]


def positional_index(docs: DataFrame, terms: DataFrame, window: int, id_column: str, text_column: str) -> DataFrame:
    """Postings of the given terms (``folded``) in all documents, stored in the shared folder.

    One row per occurrence: doc_id, text_hash (which tells apart documents that share an
    id), ``at`` (the word's position), the word, and the words before and after it. Each
    document's first row also stands for the document: it holds ``n_words``, and its
    ``folded`` is null if the word there is no term.
    """
    parts = docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(text_column).alias("text_hash"), _split(text_column).alias("parts"))
    # The outer form keeps Spark from splitting every text once more to look for empty lists.
    places = parts.select("*", F.posexplode_outer("parts").alias("at", "w")).withColumn("folded", F.lower("w"))
    marked = places.join(_sized(terms.select("folded", F.lit(True).alias("term"))), "folded", "left").where("term OR at = 0")
    cut = marked.select("doc_id", "text_hash", F.when(F.col("term"), F.col("folded")).alias("folded"), "at",
                        F.when(F.col("at") == 0, _word_count(F.col("parts"))).alias("n_words"), *_around(F.col("parts"), F.col("at"), window))
    plain = lambda c: F.filter(F.transform(c, _plain), lambda w: w != "")
    return stored(cut.select("doc_id", "text_hash", "folded", "at", "n_words", _plain("word").alias("word"),
                             plain("before").alias("before"), plain("after").alias("after")), "postings")


def _agreement(a: str, b: str) -> Column:
    """How many words from the first on are equal in both lists."""
    equal = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    return F.when(F.size(equal) == 0, 0).otherwise(F.coalesce(F.nullif(F.array_position(equal, F.lit(False)), F.lit(0)) - 1, F.size(equal))).cast("int")


def _anchored(docs: DataFrame, items: DataFrame, window: int, id_column: str, text_column: str) -> tuple[DataFrame, DataFrame]:
    """The postings that the items' windows need, and the items' side of the comparison."""
    words = stored(item_words(items), "item-words")
    wanted = stored(anchors(words, _term_counts(docs, words, text_column), window), "anchors")
    return positional_index(docs, wanted.select("folded").distinct(), window, id_column, text_column), wanted


def phrase_hits(postings: DataFrame, wanted: DataFrame) -> DataFrame:
    """Every place where a window of consecutive item words occurs in a document.

    Returns doc_id, text_hash, item_id and the hit words' positions ``first`` to ``last``;
    overlapping places may repeat.
    """
    sides = wanted.select("item_id", "need", "folded", "word", F.col("before").alias("item_before"), F.col("after").alias("item_after"))
    aligned = postings.join(sides, ["folded", "word"])
    reach = aligned.select("doc_id", "text_hash", "item_id", "need", "at", _agreement("before", "item_before").alias("left"), _agreement("after", "item_after").alias("right"))
    return (reach.where(F.col("left") + F.col("right") + 1 >= F.col("need"))
            .select("doc_id", "text_hash", "item_id", (F.col("at") - F.col("left")).alias("first"), (F.col("at") + F.col("right")).alias("last")).distinct())


def near_hits(docs: DataFrame, pairs: DataFrame, distance: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Places where two terms stand at most ``distance`` words apart, in either order.

    ``pairs`` holds ``first_term`` and ``second_term`` in lower case. Returns the pair with
    doc_id, text_hash and both positions. Null terms match nothing.
    """
    terms = pairs.select(F.explode(F.array("first_term", "second_term")).alias("w")).where("w IS NOT NULL").select(F.lower("w").alias("folded")).distinct()
    postings = positional_index(docs, terms, distance + 1, id_column, text_column)
    one = postings.join(pairs, F.col("word") == F.col("first_term"))
    sides = [F.posexplode(F.col(side)) for side in ("before", "after")]
    found = [one.select("doc_id", "text_hash", "first_term", "second_term", F.col("at").alias("first_at"), side.alias("gap", "other"))
             .where("other = second_term").withColumn("second_at", F.col("first_at") + sign * (F.col("gap") + 1)).drop("gap", "other")
             for side, sign in zip(sides, (-1, 1))]
    return found[0].unionByName(found[1]).distinct()


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """How far each document repeats test items.

    Returns one row per document row: doc_id, n_words, n_hit (words inside a repeated
    window), n_items, items_sha256 (of the items' ids, sorted as text and joined by
    commas) and contaminated. Null and word-less texts have no words; without items
    nothing is hit; repeated rows each keep their row.
    """
    postings, wanted = _anchored(docs, items, window, "doc_id", "text")
    hits = stored(phrase_hits(postings, wanted), "phrase-hits")
    # Distinct positions and distinct items are counted: places overlap, items share passages.
    places = hits.select("doc_id", "text_hash", F.explode(F.sequence("first", "last")).alias("at"), F.lit(None).cast("string").alias("item"))
    found = hits.select("doc_id", "text_hash", F.lit(None).cast("int").alias("at"), F.col("item_id").cast("string").alias("item"))
    per = places.unionByName(found).distinct().groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.count("at").alias("n_hit"), F.count("item").alias("n_items"), F.concat_ws(",", F.array_sort(F.collect_list("item"))).alias("items"))
    rows = postings.where("at = 0").select("doc_id", "text_hash", "n_words")
    joined = rows.join(per, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
    return joined.select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
                         F.sha2(F.coalesce("items", F.lit("")), 256).alias("items_sha256"), F.col("n_hit").isNotNull().alias("contaminated"))


def without_test_items(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The documents that repeat no window of a test item, with all their columns."""
    hits = phrase_hits(*_anchored(docs, items, window, "doc_id", "text")).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    return docs.join(hits, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left_anti")
