"""Streams over the landed intake and outcome feeds.

* ``dedup_stream``: pass each landed record on once; replays of a
  ``source_seq`` already passed on are dropped however late they come.
* ``monthly_intake_counts``: running monthly counts per animal type with an
  exact lateness rule; late rows go to a side table.
* ``late_record_audit``: the late records of a feed with how late they are.

Streams read a table in landing (``source_seq``) order; each micro-batch is
processed with ordinary DataFrame operations and its results are written
idempotently per batch (see ``VersionedTable``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.functions.text import null_if_token
from stayflow.plans.clean import clean_intakes, with_event_time
from stayflow.session import join_path
from stayflow.streaming.common import (
    VersionedTable,
    append_batch,
    foreach_batch,
    read_appended,
    use_rocksdb_state,
)
from stayflow.streaming.lateness import (
    DEFAULT_LATENESS,
    batch_maximum,
    is_late,
    lag_days,
    prior_maximum,
)

HIGH_WATER_SCHEMA = "max_micros long"


def dedup_stream(stream: DataFrame, key: str = "source_seq") -> DataFrame:
    """Drop records whose key was already passed on (state keeps every key)."""
    return stream.dropDuplicates([key])


def run_dedup(spark: SparkSession, stream: DataFrame, out_dir: str, key: str = "source_seq") -> DataFrame:
    """Append each new record once to ``out_dir/data``; return the table so far."""
    use_rocksdb_state(spark)
    data = join_path(out_dir, "data")

    def start():
        return (dedup_stream(stream, key).writeStream.format("parquet")
                .option("checkpointLocation", join_path(out_dir, "_checkpoint"))
                .trigger(availableNow=True).start(data))

    from stayflow.streaming.common import run_until_caught_up
    run_until_caught_up(start)
    return spark.read.schema(stream.schema).parquet(data)


def _high_water(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, HIGH_WATER_SCHEMA)


def _carried(table: VersionedTable, batch_id: int) -> int | None:
    row = table.read_before(batch_id).first()
    return None if row is None or row.max_micros is None else int(row.max_micros)


def _save_high_water(spark, table: VersionedTable, value: int | None, batch_id: int) -> None:
    table.write(spark.createDataFrame([(value,)], HIGH_WATER_SCHEMA), batch_id)


COUNT_SCHEMA = "year int, month int, animal_type string, intake_count bigint"
LATE_INTAKE_SCHEMA = (
    "source_seq long, animal_id string, intake_datetime timestamp, max_before timestamp, "
    "animal_type string"
)


def run_monthly_intake_counts(spark: SparkSession, stream: DataFrame, out_dir: str,
                              lateness: dt.timedelta = DEFAULT_LATENESS) -> tuple[DataFrame, DataFrame]:
    """Maintain monthly intake counts per type; returns (counts, late rows)."""
    use_rocksdb_state(spark)
    counts = VersionedTable(spark, join_path(out_dir, "counts"), COUNT_SCHEMA)
    high = _high_water(spark, join_path(out_dir, "high_water"))
    late_path = join_path(out_dir, "late")

    def process(batch: DataFrame, batch_id: int) -> None:
        carried = _carried(high, batch_id)
        rows = clean_intakes(batch).select(
            "source_seq", "animal_id", "intake_datetime", "intake_year", "intake_month",
            null_if_token("animal_type").alias("animal_type"))
        rows = rows.persist()
        marked = prior_maximum(rows, "source_seq", "intake_datetime", carried)
        marked = marked.withColumn("late", is_late("intake_datetime", lateness=lateness))
        append_batch(marked.where("late").select(
            "source_seq", "animal_id", "intake_datetime", "max_before", "animal_type"),
            late_path, batch_id)
        delta = marked.where(~F.col("late") & F.col("animal_type").isNotNull()).groupBy(
            F.col("intake_year").alias("year"), F.col("intake_month").alias("month"), "animal_type",
        ).agg(F.count(F.lit(1)).alias("intake_count"))
        merged = counts.read_before(batch_id).unionByName(delta).groupBy(
            "year", "month", "animal_type").agg(F.sum("intake_count").cast("bigint").alias("intake_count"))
        counts.write(merged, batch_id)
        _save_high_water(spark, high, batch_maximum(rows, "intake_datetime", carried), batch_id)
        rows.unpersist()

    foreach_batch(dedup_stream(stream), process, join_path(out_dir, "_checkpoint"))
    return counts.read_latest(), read_appended(spark, late_path, LATE_INTAKE_SCHEMA)


LATE_SCHEMA = "feed string, source_seq long, animal_id string, event_time timestamp, lag_days int"


def run_late_record_audit(spark: SparkSession, stream: DataFrame, feed: str, out_dir: str,
                          lateness: dt.timedelta = DEFAULT_LATENESS) -> DataFrame:
    """Append the late records of one feed with their lag in whole days."""
    use_rocksdb_state(spark)
    high = _high_water(spark, join_path(out_dir, "high_water"))
    late_path = join_path(out_dir, "late")

    def process(batch: DataFrame, batch_id: int) -> None:
        carried = _carried(high, batch_id)
        tokens_nulled = batch.select("source_seq", "animal_id", null_if_token("datetime").alias("datetime"))
        rows = with_event_time(tokens_nulled, "event_time").select(
            "source_seq", "animal_id", "event_time").persist()
        marked = prior_maximum(rows, "source_seq", "event_time", carried)
        late = marked.where(is_late("event_time", lateness=lateness)).select(
            F.lit(feed).alias("feed"), "source_seq", "animal_id", "event_time",
            lag_days("event_time").alias("lag_days"))
        append_batch(late, late_path, batch_id)
        _save_high_water(spark, high, batch_maximum(rows, "event_time", carried), batch_id)
        rows.unpersist()

    foreach_batch(dedup_stream(stream), process, join_path(out_dir, "_checkpoint"))
    return read_appended(spark, late_path, LATE_SCHEMA)
