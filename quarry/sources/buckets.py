"""Tables whose rows are dealt into buckets by a key, so that joins and sums by this key move no rows."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class BucketedTable:
    """An append-only Parquet table under ``root`` with a fixed number of buckets.

    The number is part of the folder's name: a later session finds the files dealt as it
    expects, and another number makes another copy. Tables of one key and number join
    bucket by bucket.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, schema: StructType, key: str, buckets: int):
        self.spark, self.schema, self.key, self.buckets = spark, schema, key, buckets
        path = f"{root.rstrip('/')}/{name}-by-{key}-{buckets}"
        self.name = f"{name}_{hashlib.sha1(path.encode()).hexdigest()[:16]}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        # Names the files to the session's catalog, which alone knows about buckets.
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING parquet "
                  f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{path}'")

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, rows: DataFrame) -> None:
        """Add rows, one file a bucket; Spark shows them only once all tasks are done."""
        dealt = rows.select(*self.schema.names).repartition(self.buckets, self.key)
        dealt.write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)
