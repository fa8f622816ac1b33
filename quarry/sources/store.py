"""Versioned Parquet tables with atomic commits.

A table is a folder of numbered commit folders, ``v000001-full``, ``v000002-delta``, ...
Spark's file committer writes ``_SUCCESS`` only after every task has committed, so a
commit folder without it is an interrupted write and is ignored by readers. A table's
rows are its last committed ``full`` folder plus every committed ``delta`` after it:
appends write only the new rows, replacements write a new full snapshot and never
overwrite a path that is being read.

A store opened for a load run stages its commits: a marker beside each folder names the run,
and other readers see these folders only once the run is published, all tables at once.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_COMMIT = re.compile(r"^v(\d{6,})-(full|delta)$")
_STAGED = re.compile(r"^(v(\d{6,})-(?:full|delta))\.of-(.+)$")


class FileSystem:
    """Minimal Hadoop file-system access through the session (any URI scheme)."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(self._conf)

    def _p(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._p(path)))

    def describe(self, path: str) -> str:
        """Size and time of the last change of a file or of all that a folder holds."""
        return f"{self.size(path)} {self._fs.getFileStatus(self._p(path)).getModificationTime()}"

    def size(self, path: str) -> int:
        """Bytes of a file or of all that a folder holds."""
        return int(self._fs.getContentSummary(self._p(path)).getLength())

    def list_names(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs.listStatus(self._p(path)))

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._p(path))

    def touch(self, path: str, text: str = "") -> None:
        out = self._fs.create(self._p(path), True)
        if text:
            out.write(bytearray(text.encode("utf-8")))
        out.close()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._p(path))
        reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(str(line))
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)


class TableStore:
    """Parquet tables under ``root`` with snapshot replacement and append-only deltas.

    With ``run``, writes are staged under that load run, and its staged folders are read too.
    """

    def __init__(self, spark: SparkSession, root: str, run: str | None = None):
        self.spark = spark
        self.run = run
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark, self.root)

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def run_dir(self, run: str) -> str:
        return f"{self.root}/_load_runs/{run}"

    def publish(self, run: str, tables: list[str] | None = None) -> None:
        """Show what a run staged to all readers: some tables, or by one marker every table."""
        for name in [None] if tables is None else tables:
            self.fs.touch(f"{self.run_dir(run)}/" + (f"{name}.published" if name else "_PUBLISHED"))

    def _hidden_runs(self, name: str, runs: set[str]) -> set[str]:
        markers = ("_PUBLISHED", f"{name}.published")
        return {run for run in runs if run != self.run and not any(self.fs.exists(f"{self.run_dir(run)}/{m}") for m in markers)}

    def _commits(self, name: str) -> list[tuple[int, str, bool]]:
        folder = self.table_dir(name)
        entries = self.fs.list_names(folder)
        staged = {m.group(1): m.group(3) for m in map(_STAGED.match, entries) if m}
        hidden = self._hidden_runs(name, set(staged.values()))
        found = []
        for entry in entries:
            m = _COMMIT.match(entry)
            if m:
                done = (staged.get(entry) not in hidden and self.fs.exists(f"{folder}/{entry}/_SUCCESS")
                        and not self.fs.exists(f"{folder}/{entry}/_REJECTED"))
                found.append((int(m.group(1)), m.group(2), done))
        return sorted(found)

    def live_folders(self, name: str) -> list[str]:
        """Committed folders that make up the table, oldest first."""
        committed = [(v, kind) for v, kind, done in self._commits(name) if done]
        start = 0
        for i, (_, kind) in enumerate(committed):
            if kind == "full":
                start = i
        folder = self.table_dir(name)
        return [f"{folder}/v{v:06d}-{kind}" for v, kind in committed[start:]]

    def exists(self, name: str) -> bool:
        return bool(self.live_folders(name))

    def reject_since(self, name: str, before: list[str]) -> None:
        """Hide every folder committed after those in ``before``, so readers see the old rows again."""
        for folder in self.live_folders(name):
            if folder not in before:
                self.fs.touch(f"{folder}/_REJECTED")

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table if it has no committed version yet."""
        if not self.exists(name):
            self.replace(name, self.spark.createDataFrame([], schema))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """The table's rows. Flat commit folders are read in one scan; Spark cannot read
        several partitioned roots in one scan, so each partitioned folder is its own scan."""
        folders = self.live_folders(name)
        if not folders:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        partitioned = [f for f in folders if any("=" in n for n in self.fs.list_names(f))]
        flat = [f for f in folders if f not in partitioned]
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        parts = ([reader.parquet(*flat)] if flat else []) + [reader.parquet(f) for f in partitioned]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def delta_count(self, name: str) -> int:
        return sum(1 for f in self.live_folders(name) if f.endswith("-delta"))

    def _next_version(self, name: str) -> int:
        # A marker whose folder was never written takes up its number too.
        names = self.fs.list_names(self.table_dir(name))
        return 1 + max([int(m.group(i)) for i, pattern in ((1, _COMMIT), (2, _STAGED)) for m in map(pattern.match, names) if m], default=0)

    def _write(self, name: str, df: DataFrame, kind: str, partition_by=None) -> str:
        path = f"{self.table_dir(name)}/v{self._next_version(name):06d}-{kind}"
        if partition_by:
            # AQE rebalances rows by partition value: few files per folder, hot values split.
            df = df.hint("rebalance", *partition_by)
        # Ids are most of the rows; Spark's default codec does not shorten them.
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if self.run:
            self.fs.touch(f"{path}.of-{self.run}")
        writer.parquet(path)
        return path

    def replace(self, name: str, df: DataFrame, partition_by=None) -> str:
        """Write a new full snapshot; readers switch to it only once it is committed."""
        return self._write(name, df, "full", partition_by)

    def append(self, name: str, df: DataFrame, partition_by=None) -> str:
        """Append rows as a committed delta folder (the table must exist)."""
        if not self.exists(name):
            return self._write(name, df, "full", partition_by)
        return self._write(name, df, "delta", partition_by)
