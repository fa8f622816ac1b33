"""Exact nearest vectors by inner product, selected with histograms of all scores.

Each query's k-th highest score is located first: every pass scores all candidates again and
counts the scores by value range, and the range that holds the k-th one is divided further
until it is a single value. A last pass then returns the scores above that value and as many
of those equal to it as are due, smaller ids first. Scores are never stored or sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from quarry.llm.arrow_text import stored
from quarry.session import work_path

#: Queries that are answered together; each task holds about this many and their histograms.
QUERY_BLOCK = 8_192
#: Ranges that a query's scores are counted in.
RANGES = 128
#: Scores that a task holds at a time, and candidates for each task at most.
TILE_SCORES, TASK_ROWS = 1 << 21, 65_536
#: Scaled vectors of this length or more take no part: their scores have no exact double.
LONGEST = 2.0 ** 26


def _whole_vectors(batches: Iterator[pa.RecordBatch], scale: float) -> Iterator[pa.RecordBatch]:
    """The ids and scaled, rounded-down components of vectors without missing or infinite ones."""
    for batch in batches:
        chosen, ids, vectors = batch.column(0), batch.column(1), batch.column(2)
        lengths = np.nan_to_num(vectors.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
        values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
        row = np.repeat(np.arange(len(lengths)), lengths)
        with np.errstate(over="ignore", invalid="ignore"):
            size = np.sqrt(np.bincount(row, values * values, len(lengths)))
        kept = vectors.is_valid().to_numpy(zero_copy_only=False) & ids.is_valid().to_numpy(zero_copy_only=False) & (size < LONGEST)
        ends = np.concatenate([[0], np.cumsum(lengths[kept])]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [chosen.filter(pa.array(kept)), ids.filter(pa.array(kept)), pa.ListArray.from_arrays(pa.array(ends), pa.array(values[kept[row]].astype(np.int32))),
             pa.array(size[kept]), pa.array(lengths[kept])], ["is_query", "id", "vector", "size", "width"])


def _matrix(vectors: pa.Array, width: int, kind: type) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lengths), width), kind)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


class Queries:
    """A block of queries with what is known of each one's k-th highest score.

    The score lies in the ``span`` values from ``low`` on, and ``due`` counts it from the top
    of that range. Only the arrays of one block reach the driver and the tasks.
    """

    def __init__(self, rows: pa.Table, width: int, largest: float, k: int):
        self.ids = rows["id"].to_numpy()
        bound = ceil(largest * max(rows["size"].to_numpy(), default=0.0)) + 1
        self.kind = np.float32 if bound < 1 << 24 else np.float64
        self.vectors = _matrix(rows["vector"].combine_chunks(), width, self.kind)
        self.low = np.full(len(self.ids), -bound, np.int64)
        self.due = np.full(len(self.ids), k, np.int64)
        self.span = RANGES
        while self.span <= 2 * bound:
            self.span *= RANGES

    def scores(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of a few candidates and their scores for all queries; a query's own id scores minus infinity."""
        rows = max(1, TILE_SCORES // len(self.ids))
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                tile = batch.slice(at, rows)
                ids = tile.column(0).to_numpy()
                scores = self.vectors @ _matrix(tile.column(1), self.vectors.shape[1], self.kind).T
                own = np.flatnonzero(np.isin(ids, self.ids))
                scores[:, own] = np.where(self.ids[:, None] == ids[own], -np.inf, scores[:, own])
                yield ids, scores

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many scores lie in each part of the queries' ranges, with the number still due.

        The k-th score of all candidates is no lower than that of some of them, so parts
        below the one with the task's own k-th score need no count.
        """
        n, step = len(self.ids), self.span // RANGES
        counts, lowest = np.zeros((n, RANGES), np.int64), np.zeros(n, np.int64)
        top = (self.low + self.span).astype(self.kind)[:, None]
        for _, scores in self.scores(batches):
            floor = (self.low + lowest * step).astype(self.kind)[:, None]
            query, at = np.nonzero((scores >= floor) & (scores < top))
            place = (scores[query, at].astype(np.int64) - self.low[query]) // step
            counts += np.bincount(query * RANGES + place, minlength=n * RANGES).reshape(n, RANGES)
            enough = np.cumsum(counts[:, ::-1], axis=1) >= self.due[:, None]
            lowest = np.where(enough[:, -1], RANGES - 1 - enough.argmax(axis=1), 0)
        counts[np.arange(RANGES) < lowest[:, None]] = 0
        query, place = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (query, place, counts[query, place], self.due[query])], ["query", "place", "n", "due"])

    def refine(self, counted: DataFrame) -> None:
        """Narrow every range to the part with the k-th score, or to the lowest if there are fewer scores."""
        total = counted.groupBy("query", "due", "place").agg(F.sum("n").alias("n"))
        until = F.sum("n").over(Window.partitionBy("query").orderBy(F.desc("place")))
        found = (total.withColumn("until", until).groupBy("query")
                 .agg(F.max(F.when(F.col("until") >= F.col("due"), F.struct("place", (F.col("until") - F.col("n")).alias("above")))).alias("found"),
                      F.sum(F.when(F.col("place") > 0, F.col("n")).otherwise(0)).alias("rest"))
                 .select("query", F.coalesce("found.place", F.lit(0)).alias("place"), F.coalesce("found.above", "rest").alias("above")).toArrow())
        query = found["query"].to_numpy()
        self.span //= RANGES
        self.low[query] += found["place"].to_numpy() * self.span
        self.due[query] -= found["above"].to_numpy()

    def best(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Scores above the k-th, and of those equal to it the task's smallest ids, as many as are due."""
        least = self.low.astype(self.kind)[:, None]
        tied, tied_ids = np.empty(0, np.int64), np.empty(0, np.int64)
        last = np.full(len(self.ids), np.iinfo(np.int64).max)
        rows = lambda query, ids, scores: pa.RecordBatch.from_arrays([pa.array(x) for x in (query, self.ids[query], ids, scores)], ["query", "query_id", "id", "score"])
        for ids, scores in self.scores(batches):
            query, at = np.nonzero(scores > least)
            yield rows(query, ids[at], scores[query, at].astype(np.int64))
            query, at = np.nonzero(scores == least)
            open_ = ids[at] <= last[query]
            tied, tied_ids = np.concatenate([tied, query[open_]]), np.concatenate([tied_ids, ids[at[open_]]])
            order = np.lexsort((tied_ids, tied))
            tied, tied_ids = tied[order], tied_ids[order]
            place = np.arange(1, len(tied) + 1) - np.searchsorted(tied, tied)
            full = place == self.due[tied]
            last[tied[full]] = tied_ids[full]
            tied, tied_ids = tied[place <= self.due[tied]], tied_ids[place <= self.due[tied]]
        yield rows(tied, tied_ids, self.low[tied])


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0,
            id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest inner products for every query row, all other rows compared.

    Components count as floor(``scale`` * component), so scores are exact whole numbers. Returns
    query_id, rank (from 1), the row's id and score; equal scores go by smaller id, and a query
    with fewer partners gets them all. Ids are whole numbers. Rows without an id, null vectors,
    vectors with null or non-finite components and those longer than ``LONGEST`` take no part.
    Shorter vectors are filled up with zeros. A repeated row is a candidate, and a query, each
    time it occurs, but never for its own id. Other columns are not read.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.coalesce(is_query, F.lit(False)).alias("is_query"), F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    tasks = max(spark.sparkContext.defaultParallelism, ceil(rows.count() / TASK_ROWS))
    whole = rows.repartition(tasks).mapInArrow(lambda batches: _whole_vectors(batches, scale), "is_query boolean, id long, vector array<int>, size double, width long")
    whole = stored(whole, "whole-vectors")
    n_queries, width, largest = whole.agg(F.count_if("is_query"), F.max("width"), F.max("size")).first()
    blocks = ceil(n_queries / QUERY_BLOCK)
    queries = stored(whole.where("is_query").repartition(max(1, blocks)).withColumn("block", F.spark_partition_id()), "vector-queries")
    candidates = whole.select("id", "vector")
    result, schema = work_path(spark, "nearest-vectors", unique=True), f"query_id long, rank int, {id_column} long, score long"
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    for i in range(blocks):
        block = Queries(queries.where(F.col("block") == i).drop("block").toArrow(), width, largest, k)
        while block.span > 1:
            block.refine(candidates.mapInArrow(block.count, "query long, place long, n long, due long"))
        best = candidates.mapInArrow(block.best, "query long, query_id long, id long, score long").withColumn("rank", F.row_number().over(order))
        best.where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_column), "score").write.mode("append").parquet(result)
    return spark.read.schema(schema).parquet(result) if blocks else spark.createDataFrame([], schema)
