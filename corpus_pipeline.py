"""Prepares a corpus for training: filter, deduplicate, decontaminate, anonymise and encode.

``run(spark, source)`` applies the stages in order to the table ``documents`` of a folder. Each stage
works on all documents that the one before it kept, as written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm import byte_bpe, jobs, phrase_index, quality_votes, simhash, surrogates
from quarry.llm.arrow_text import bound_batches, stored


def quality(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents that the quality rules keep; null, empty and very short texts go, repeated rows share a verdict."""
    bound_batches(spark)
    counted = stored(quality_votes.with_counts(docs.select(F.struct(*docs.columns).alias("doc"), "text")).drop("text"), "counted-documents")
    return quality_votes.judge(counted).where("kept").select("doc.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """One document of each group of near copies; null and word-less texts form one group, of repeated rows one stays."""
    bound_batches(spark)
    return simhash.one_per_group(docs, shingle_words=3, max_bits=3)


def decontamination(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark; null and empty texts repeat none."""
    return phrase_index.without_test_items(docs, spark.read.parquet(f"{source}/benchmark.parquet"), window=10)


def anonymisation(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """All documents, with surrogates in place of personal data; null and empty texts stay, repeated rows change alike."""
    bound_batches(spark)
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("doc"), "text")
    return surrogates.replace_personal(rows, jobs.surrogate_key(spark)).select(*[F.col("text") if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])


def encoding(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Every document's token ids; a null or empty text has none, repeated rows each keep their row."""
    bound_batches(spark)
    return byte_bpe.encode_documents(docs, jobs.rank_file(spark), offsets=False).select("doc_id", "ids")


STAGES = [("quality rules", quality), ("near duplicates", near_duplicates), ("decontamination", decontamination),
          ("anonymisation", anonymisation), ("encoding", encoding)]


def run(spark: SparkSession, source: str) -> DataFrame:
    """The encoded corpus: doc_id and ids of every document that all stages keep."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source), f"corpus-{name.replace(' ', '-')}")
    return docs
