"""Helpers the corpus operators share: words, bytes, saved tables.

A word is a run of characters other than the six ASCII white-space
characters. ``bytes.split()`` cuts UTF-8 text at exactly those, so Python
tasks and Spark expressions agree on every text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayflow.session import fresh_dir, ship_library

#: Batches hold up to 10,000 rows; long texts would make them large, in the JVM and in Python, for every task.
BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", "16m")

SPACES = r"[\x20\x09-\x0D]+"

UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))
ASCII_LOWER = bytes.maketrans(UPPER, LOWER)


def whole_text(name: str = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def id_and_bytes(docs: DataFrame) -> DataFrame:
    """Document ids and UTF-8 texts, as Python tasks take them."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       whole_text().cast("binary").alias("text"))


def word_array(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACES), "")


def fold(doc_id: int | None, parts: int = 5) -> int:
    """The fold of a document: crc32 of its id as text. Null ids count as 'None'."""
    return zlib.crc32(str(doc_id).encode()) % parts


def fold_column(name: str = "doc_id", parts: int = 5) -> Column:
    """``fold`` as a Spark expression."""
    as_text = F.coalesce(F.col(name).cast("string"), F.lit("None"))
    return F.crc32(as_text.cast("binary")) % parts


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps then start from files that outlive any executor, and a
    table used several times is computed once.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, function, schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with this library importable in the tasks, and batches bounded unless the session bounds them itself."""
    ship_library(df.sparkSession)
    key, size = BATCH_BYTES
    if not df.sparkSession.conf.get(key, None):
        df.sparkSession.conf.set(key, size)
    return df.mapInArrow(function, schema)


def byte_runs(column: pa.Array, most: int) -> Iterator[tuple[int, int]]:
    """Start and end of runs of about ``most`` bytes of text; a single longer text makes a run of its own."""
    sizes = np.cumsum(np.asarray(pa.compute.binary_length(column).fill_null(0), np.int64))
    start = 0
    while start < len(column):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + most, "right")))
        yield start, end
        start = end


def text_batches(batches: Iterator[pa.RecordBatch],
                 most: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """Ids, null flags of ids and texts, in runs of about ``most`` bytes."""
    for batch in batches:
        ids = batch.column("doc_id")
        nulls = np.asarray(ids.is_null())
        ids = ids.fill_null(0).to_numpy(zero_copy_only=False)
        column = batch.column("text")
        for start, end in byte_runs(column, most):
            yield ids[start:end], nulls[start:end], column[start:end].to_pylist()


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
