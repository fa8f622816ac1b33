"""Secret scanning: long unbroken strings, judged by a random forest trained on labelled findings."""

from __future__ import annotations

import re
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from quarry.llm.arrow_text import text_function

#: Characters that secrets consist of, in a run of at least 16.
_CANDIDATE = re.compile(rb"[A-Za-z0-9+/_=.~-]{16,}")
_WORD = re.compile(r"[^\W\d_]{2,}")
#: Frequent short pieces of words in several languages; a string made of them is language, not a key.
PIECES = ("the and ing ion ent ere her for est ers ver ter con men tion ment tre que les ant ein sch che ich und der den gen eit ung lich keit aci los ado ent mente para por com "
          "pro pre str all ess ate ble with this that from port able read file name user test data main http www html index").split()
#: Words before a candidate that announce a secret, or a harmless identifier.
ANNOUNCE = "token secret password passwd pwd key apikey auth bearer credential private access".split()
HARMLESS = "id uuid sha commit hash digest checksum version url href file path example placeholder".split()
FEATURES = ["length", "digits", "upper", "entropy", "changes", "covered", "vowels", "slashes", "quoted", "assigned", "announced", "harmless", "code_path", "test_path"]
_FOUND = "array<struct<start: int, value: string, features: array<double>>>"
#: Findings that the forest is trained on, at most.
TRAINING_ROWS = 50_000
THRESHOLD = 0.5
_KIND = np.zeros(256, np.uint8)
_KIND[48:58], _KIND[65:91], _KIND[97:123] = 1, 2, 3


def candidate_features(value: str, before: str, after: str, path: str) -> list[float]:
    """What the forest sees of a candidate, its neighbouring text and its document's path."""
    codes = np.frombuffer(value.encode("ascii"), np.uint8)
    kinds, n, low = _KIND[codes], len(codes), value.lower()
    counts = np.bincount(codes)
    shares = counts[counts > 0] / n
    covered = np.zeros(n, bool)
    for piece in PIECES:
        at = low.find(piece)
        while at >= 0:
            covered[at:at + len(piece)] = True
            at = low.find(piece, at + 1)
    words = [w.lower() for w in _WORD.findall(before)[-3:]]
    close, path = before.rstrip("\"' "), path.lower()
    return [float(x) for x in (
        n, (kinds == 1).mean(), (kinds == 2).mean(), -sum(s * log2(s) for s in shares), (kinds[1:] != kinds[:-1]).mean(), covered.mean(), sum(map(low.count, "aeiou")) / n,
        value.count("/") / n, before[-1:] in ("'", '"') and after[:1] == before[-1:], close[-1:] in ("=", ":"), any(w in ANNOUNCE for w in words), any(w in HARMLESS for w in words),
        path.endswith((".py", ".js", ".java", ".env", ".yml", ".json", ".cfg")), "test" in path or "example" in path)]


def find_candidates(data: bytes | None, path: str = "") -> list[dict]:
    """All candidates of a text with their first byte and features."""
    found = []
    for m in _CANDIDATE.finditer(data or b""):
        before = data[max(0, m.start() - 48):m.start()].decode("utf-8", "ignore")
        after = data[m.end():m.end() + 4].decode("utf-8", "ignore")
        value = m[0].decode("ascii")
        found.append({"start": m.start(), "value": value, "features": candidate_features(value, before, after, path)})
    return found


def candidates(docs: DataFrame, path_column: str | None = None) -> DataFrame:
    """One row per candidate of all documents: doc_id, start (its first byte), value and features."""
    item = pa.struct([("start", pa.int32()), ("value", pa.string()), ("features", pa.list_(pa.float64()))])
    # The path travels in front of the text, so that one column reaches the function.
    path = F.coalesce(F.translate(F.col(path_column), "\n", " "), F.lit("")) if path_column else F.lit("")

    def find(data: bytes) -> tuple[list[dict]]:
        name, _, text = data.partition(b"\n")
        return (find_candidates(text, name.decode("utf-8", "replace")),)

    finder = text_function(find, f"struct<found: {_FOUND}>", [pa.list_(item)], ["found"])
    both = docs.select("doc_id", F.concat(path, F.lit("\n"), F.coalesce("text", F.lit(""))).alias("both"))
    return both.select("doc_id", F.explode(finder("both")["found"]).alias("c")).select("doc_id", "c.*")


def train(findings: DataFrame, trees: int = 40, depth: int = 8, seed: int = 7) -> RandomForestClassificationModel | None:
    """A forest from findings with ``features`` and ``is_secret`` (0 or 1; null rows are left out).

    At most ``TRAINING_ROWS`` findings are used, chosen by a hash. Without findings of both
    kinds there is nothing to tell apart and no forest.
    """
    known = findings.where("is_secret IS NOT NULL").select(array_to_vector("features").alias("features"), F.col("is_secret").cast("double").alias("label"), F.xxhash64("features").alias("draw"))
    sample = known.orderBy("draw").limit(TRAINING_ROWS).select("features", "label").cache()
    try:
        if sample.select("label").distinct().count() < 2:
            return None
        return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(sample)
    finally:
        sample.unpersist()


def judge_candidates(found: DataFrame, forest: RandomForestClassificationModel | None) -> DataFrame:
    """Add ``probability`` and ``is_secret`` to candidates; without a forest all count as secrets."""
    if forest is None:
        return found.drop("features").withColumns({"probability": F.lit(1.0), "is_secret": F.lit(True)})
    chance: Column = vector_to_array("probability")[1]
    judged = forest.transform(found.withColumn("features", array_to_vector("features"))).withColumn("probability", chance)
    return judged.drop("features", "rawPrediction", "prediction").withColumn("is_secret", F.col("probability") >= THRESHOLD)


def scan_documents(docs: DataFrame, labelled: DataFrame, path_column: str | None = None) -> DataFrame:
    """Every candidate of all documents with its probability of being a secret.

    ``labelled`` holds texts like ``docs`` and, in ``secrets``, the strings known to be secrets in
    them; all their other candidates are false findings. Null and empty texts have no
    candidates; repeated rows repeat theirs. Returns doc_id, start, value, probability and
    is_secret.
    """
    known = labelled.select("doc_id", F.explode_outer("secrets").alias("value")).where("value IS NOT NULL").distinct().withColumn("is_secret", F.lit(1))
    findings = candidates(labelled, path_column).join(known, ["doc_id", "value"], "left").fillna(0, ["is_secret"])
    return judge_candidates(candidates(docs, path_column), train(findings))
