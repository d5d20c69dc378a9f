"""Shared pieces of the streaming jobs.

* ``table_stream`` reads a landed table as a file stream.
* ``run_until_caught_up`` runs a query with the ``availableNow`` trigger, so
  one call processes everything present and stops, resuming from the
  checkpoint on the next call.
* ``VersionedTable`` keeps a small derived table (running counts, a high
  watermark) as one version per micro-batch. A batch reads the newest
  version older than itself and overwrites only its own version, so a batch
  that Spark re-runs after a failure rewrites the same result: writes are
  idempotent and restarts neither repeat nor lose work.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stayflow.session import join_path

BATCH = "batch_id"


def table_stream(spark: SparkSession, data_dir: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of ``<data_dir>/<name>.parquet`` (a file or a folder)."""
    path = join_path(data_dir, f"{name}.parquet")
    if "://" not in path and os.path.isfile(path):
        # A single-file table: a one-file glob keeps the file source happy,
        # which needs a folder or a pattern rather than a file path.
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep operator state in RocksDB so large keyed state spills to disk."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(key):
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def run_until_caught_up(writer_factory: Callable[[], StreamingQuery]) -> None:
    query = writer_factory()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def foreach_batch(df: DataFrame, fn, checkpoint: str, name: str | None = None) -> None:
    """Run ``fn(batch_df, batch_id)`` over everything available, then stop."""
    def start() -> StreamingQuery:
        w = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
        if name:
            w = w.queryName(name)
        return w.trigger(availableNow=True).start()
    run_until_caught_up(start)


class VersionedTable:
    """A small table kept as one version per micro-batch under ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def versions(self) -> list[int]:
        """Committed versions, listed from the folder names (no Spark job)."""
        prefix = f"{BATCH}="
        return sorted(
            int(name[len(prefix):]) for name in folder_names(self.spark, self.path)
            if name.startswith(prefix) and "_SUCCESS" in folder_names(self.spark, join_path(self.path, name)))

    def _latest_id(self, before: int | None) -> int | None:
        ids = [v for v in self.versions() if before is None or v < before]
        return ids[-1] if ids else None

    def read_before(self, batch_id: int) -> DataFrame:
        """The newest version written by a batch older than ``batch_id``."""
        latest = self._latest_id(batch_id)
        if latest is None:
            return self.spark.createDataFrame([], self.schema)
        return self._read_version(latest)

    def _read_version(self, version: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(join_path(self.path, f"{BATCH}={version}"))

    def read_latest(self) -> DataFrame:
        latest = self._latest_id(None)
        if latest is None:
            return self.spark.createDataFrame([], self.schema)
        return self._read_version(latest)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a version whole. One without rows counts as well: it says that the table is empty now."""
        append_batch(df, self.path, batch_id)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder of any file system that Spark reads; none if it doesn't exist."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's rows to its own folder, so that re-running the batch replaces them."""
    df.write.mode("overwrite").parquet(join_path(path, f"{BATCH}={batch_id}"))


def read_appended(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows of all batches, or of those ``before`` one; none before the first batch. A table that can't be read is an error."""
    if not folder_names(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(path)
    return (rows if before is None else rows.where(F.col(BATCH) < before)).drop(BATCH)


def read_batches_after(spark: SparkSession, path: str, schema: str, batch_id: int) -> tuple[int, DataFrame]:
    """The newest batch's id (-1: none) and the rows of all batches after ``batch_id``."""
    ids = [int(name.removeprefix(f"{BATCH}=")) for name in folder_names(spark, path) if name.startswith(f"{BATCH}=")]
    schema = f"{schema}, {BATCH} bigint"
    if not ids:
        return -1, spark.createDataFrame([], schema)
    return max(ids), spark.read.schema(schema).parquet(path).where(F.col(BATCH) > batch_id)
