"""Readers for raw tables (one Parquet file or folder per table) and delimited files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None,
               where: Column | str | None = None, schema: StructType | None = None) -> DataFrame:
    """Scan ``root/name.parquet``; projections and filters reach the Parquet reader."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(root, name))
    if columns is not None:
        df = df.select(*columns)
    if where is not None:
        df = df.where(where)
    return df


#: Stands for an empty unquoted field, so that quoted empty text stays text.
_NO_VALUE = "\x00"


def _text_reader(spark: SparkSession, header: bool, schema: StructType | None, multi_line: bool = False) -> DataFrameReader:
    reader = (spark.read.option("header", header).option("escape", '"').option("nullValue", _NO_VALUE).option("emptyValue", "")
              .option("multiLine", multi_line).option("maxCharsPerColumn", -1))
    return reader if schema is None else reader.schema(schema)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None, multi_line: bool = False) -> DataFrame:
    """Comma-separated file with a header; every column is text unless a schema is given.

    Types are never guessed, so codes keep their leading zeros. An empty field is null, a
    quoted empty one is empty text. Free text with line breaks needs ``multi_line``, which
    stops Spark from splitting a file, so it is not the default.
    """
    return _text_reader(spark, True, schema, multi_line).csv(path)


def read_headerless(spark: SparkSession, path: str, names: Sequence[str],
                    schema: StructType | None = None) -> DataFrame:
    """Comma-separated file without a header; columns are named by position and text by default."""
    if schema is None:
        schema = StructType([StructField(name, StringType()) for name in names])
    return _text_reader(spark, False, schema).csv(path)


def read_delimited(spark: SparkSession, path: str, sep: str = ";", header: bool = True,
                   schema: StructType | None = None) -> DataFrame:
    """Delimited file with another separator, text by default; a byte-order mark is dropped from the header."""
    df = _text_reader(spark, header, schema).option("sep", sep).option("encoding", "UTF-8").csv(path)
    cleaned = [c.lstrip("\ufeff").strip() for c in df.columns]
    return df.toDF(*cleaned) if cleaned != df.columns else df


def write_clustered(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                    sort_by: Sequence[str] = ()) -> None:
    """Write Parquet range-partitioned and sorted on ``sort_by`` within optional partition
    folders, so each file covers a narrow key range that min/max statistics can skip."""
    keys = [*partition_by, *sort_by]
    out = df.repartitionByRange(*keys).sortWithinPartitions(*keys) if keys else df
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def prepare_for_append(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast to the target schema, turning floating NaN into null first."""
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if isinstance(df.schema[field.name].dataType, (DoubleType, FloatType)):
            c = F.nanvl(c, F.lit(None).cast("double"))
        cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Read a table of an external database through Spark's JDBC source."""
    return spark.read.jdbc(url, table, properties=properties or {})


def append_jdbc(df: DataFrame, url: str, table: str, batchsize: int = 10_000,
                properties: dict | None = None) -> None:
    """Append rows to an external database table, inserting ``batchsize`` rows per round trip."""
    df.write.option("batchsize", batchsize).jdbc(url, table, mode="append", properties=properties or {})
