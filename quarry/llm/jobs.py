"""The operators of this package applied to whole tables of a source folder."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm import (backoff_scores, byte_bpe, histogram_topk, importance_sample, language_id, phrase_index, plane_store, quality_votes, simhash,
                        spelling_trie, surrogates, url_templates)
from quarry.llm.arrow_text import bound_batches, stored


def _documents(spark: SparkSession, source: str, *columns: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text", *columns)


def near_duplicates_job(spark: SparkSession, source: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(_documents(spark, source), shingle_words=3, max_bits=3)


def contamination_job(spark: SparkSession, source: str) -> DataFrame:
    """How far every document repeats passages of the benchmark."""
    items = spark.read.parquet(f"{source}/benchmark.parquet").select("item_id", "text")
    return phrase_index.contamination(_documents(spark, source), items, window=10)


def rank_file(spark: SparkSession, folder: str | None = None) -> bytes:
    """The multilingual byte-level vocabulary of a tokeniser folder (``TOKENIZER_DIR`` by default)."""
    return byte_bpe.read_ranks(spark, f"{folder or os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")


def surrogate_key(spark: SparkSession) -> bytes:
    """The key in ``spark.quarry.surrogateKey``, which makes surrogates equal in all runs, or a new random one."""
    configured = spark.conf.get("spark.quarry.surrogateKey", None)
    return configured.encode() if configured else secrets.token_bytes(32)


def language_job(spark: SparkSession, source: str) -> DataFrame:
    """Every document's language; two thirds of the labelled documents are learnt from."""
    remainder = F.crc32(F.col("doc_id").cast("string")) % 3
    docs = _documents(spark, source, "lang")
    return language_id.identify(docs, remainder != 1).select("doc_id", F.coalesce(remainder == 1, F.lit(False)).alias("held_out"), "lang_pred", "score")


def language_model_job(spark: SparkSession, source: str) -> DataFrame:
    """Every document's probability under a model of nine tenths of the documents."""
    return backoff_scores.score_documents(_documents(spark, source), F.crc32(F.col("doc_id").cast("string")) % 10 == 0)


#: Hosts and paths that are always allowed or blocked.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def url_filter_job(spark: SparkSession, source: str) -> DataFrame:
    """Every page's verdict by rules and by the labelled quality of its path template."""
    pages = spark.read.parquet(f"{source}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{source}/labels.parquet").select(F.col("doc_id").alias("page_id"), F.expr("CAST(quality = 1 AND toxic = 0 AS INT)").alias("good"))
    return url_templates.judge_urls(pages, labels, URL_RULES)


def personal_data_job(spark: SparkSession, source: str) -> DataFrame:
    """Every document with surrogates in place of personal data."""
    return surrogates.replace_personal(_documents(spark, source), surrogate_key(spark))


def byte_bpe_job(spark: SparkSession, source: str) -> DataFrame:
    """Every document encoded, decoded and summed up by digests."""
    return byte_bpe.round_trip(_documents(spark, source), rank_file(spark)).drop("text")


def quality_job(spark: SparkSession, source: str) -> DataFrame:
    """Every document's quality counts and verdict."""
    judged = quality_votes.judge(stored(quality_votes.with_counts(_documents(spark, source)).drop("text"), "quality-counts"))
    return judged.select("doc_id", *quality_votes.COUNTS[:5], "base_failed", "kept", "quality")


def token_files_job(spark: SparkSession, source: str) -> DataFrame:
    """Every document's place and checksum in the token-id files written for all documents."""
    with open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", encoding="utf-8") as file:
        return plane_store.store_and_read(_documents(spark, source), file.read(), end_id=0)


def spelling_variants_job(spark: SparkSession, source: str) -> DataFrame:
    """Every longer word of all documents with its usual spelling."""
    return spelling_trie.spelling_variants(_documents(spark, source), min_length=7, min_count=2)


def resampling_job(spark: SparkSession, source: str) -> DataFrame:
    """Every document's likeness to the benchmark, with the twentieth drawn by it."""
    target = spark.read.parquet(f"{source}/benchmark.parquet").select("text")
    return importance_sample.resample(_documents(spark, source), target, percent=5, min_words=20)


def nearest_vectors_job(spark: SparkSession, source: str) -> DataFrame:
    """The twenty best partners of every twentieth vector among all others."""
    bound_batches(spark)
    return histogram_topk.nearest(spark.read.parquet(f"{source}/embeddings.parquet"), F.col("vec_id") % 20 == 0, k=20)
