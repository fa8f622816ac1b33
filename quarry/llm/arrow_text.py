"""Shared helpers: per-text Arrow functions, bounded word blocks and tables kept in the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from quarry.session import work_path

#: Bytes of text that one Arrow batch may carry to a Python worker.
BATCH_BYTES = 4 << 20
#: Bytes of one text that are split into words at a time.
WORD_BLOCK_BYTES = 1 << 20
SPACE = b" \t\n\r\x0b\x0c"


def bound_batches(spark: SparkSession) -> None:
    """Bound Arrow batches by bytes, unless the session sets a bound of its own.

    Batches are otherwise bounded by rows only, and ten thousand very long texts do not
    fit a worker.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, BATCH_BYTES)


def text_function(function: Callable[[bytes | None], tuple], ddl: str, types: list[pa.DataType],
                  names: list[str]) -> Callable[[str], Column]:
    """A column function that applies ``function`` to the UTF-8 bytes of each text.

    ``function`` returns one value per field of the struct ``ddl``.
    """
    def apply(texts: pa.Array) -> pa.Array:
        rows = [function(x.as_py()) for x in texts.cast(pa.binary())]
        columns = list(zip(*rows)) if rows else [[] for _ in names]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    apply.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return arrow_udf(apply, returnType=ddl)


def word_blocks(data: bytes) -> Iterator[list[bytes]]:
    """The words of a text (maximal runs without ASCII white space) in lists of bounded size."""
    at = 0
    while len(data) - at > 2 * WORD_BLOCK_BYTES:
        end = at + WORD_BLOCK_BYTES
        while end < len(data) and data[end] not in SPACE:
            end += 1
        yield data[at:end].split()
        at = end
    yield (data[at:] if at else data).split()


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The rows written once to the shared folder and read back, which cuts their lineage."""
    spark = frame.sparkSession
    path = work_path(spark, name, unique=True)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
