"""Micro-batches: how much one takes in, where their state lives, and which ones a foreachBatch sink has committed."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from quarry.sources.store import TableStore


class BatchLog:
    """Commit markers per batch id, so a replayed micro-batch is applied once."""

    def __init__(self, store: TableStore, name: str):
        self.store = store
        self.base = f"{store.root}/_batches/{name}"

    def done(self, batch_id: int) -> bool:
        return self.store.fs.exists(f"{self.base}/{batch_id:012d}.done")

    def mark(self, batch_id: int, note: str = "") -> None:
        self.store.fs.touch(f"{self.base}/{batch_id:012d}.done", note)

    def note(self, batch_id: int) -> str:
        """What was noted when the batch was marked; empty if it was not."""
        return self.store.fs.read_text(f"{self.base}/{batch_id:012d}.done") if self.done(batch_id) else ""


#: A batch of unlimited files takes in so many bytes of them, or as many as its lookup has if that is more.
BATCH_BYTES = 512 << 20

_STATE = "spark.sql.streaming.stateStore"
_STATE_ON_DISK = {f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
                  f"{_STATE}.rocksdb.boundedMemoryUsage": "true"}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, so that it may outgrow the executors' memory."""
    before = {name: spark.conf.get(name, None) for name in _STATE_ON_DISK}
    for name, value in _STATE_ON_DISK.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def file_stream(spark, schema, path: str, files_per_batch: int | None = 1, lookup_bytes: int = 0):
    """Parquet file stream over a folder, or over one file through its folder and a name filter.

    With ``files_per_batch`` None a batch is limited by size alone. Every batch reads the tables
    that its rows are looked up in, of ``lookup_bytes`` together. As it brings no fewer bytes
    itself, a backlog costs in proportion to its size, in however many files it comes.
    """
    fs = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hfs = fs.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {"maxBytesPerTrigger": max(BATCH_BYTES, lookup_bytes)}
    reader = spark.readStream.schema(schema).options(**limit)
    if hfs.exists(fs) and hfs.getFileStatus(fs).isFile():
        return reader.option("pathGlobFilter", str(fs.getName())).parquet(str(fs.getParent()))
    return reader.parquet(path)
