"""Keyed streams: outcome corrections and latest-with-latest pairing.

Both need the greatest row per key over everything that has arrived. A
greatest row can be built up in steps, so each micro-batch only reduces its
own rows (combined map-side, so a placeholder id costs one row per task) and
writes them as changes. Once the stream has caught up, the changes since the
last run are folded into the kept table in one go. The table is thus
rewritten once per run, not once per micro-batch, and a repeated batch or
replayed record changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.functions.text import null_if_token
from stayflow.functions.times import whole_days_between
from stayflow.plans.clean import clean_intakes, clean_outcomes
from stayflow.plans.pairing import STAY_COLUMNS
from stayflow.session import join_path
from stayflow.streaming.common import BATCH, VersionedTable, append_batch, foreach_batch, read_batches_after


def greatest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The greatest value of every other column per key; null keys group together."""
    return rows.groupBy(*keys).agg(*[F.max(c).alias(c) for c in rows.columns if c not in keys])


def keep_greatest(spark: SparkSession, stream: DataFrame, keys: list[str], out_dir: str) -> VersionedTable:
    """Run the stream until it has caught up and return the table of greatest values per key."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stream.schema.fields)
    table = VersionedTable(spark, join_path(out_dir, "latest"), schema)
    changes = join_path(out_dir, "changes")

    def process(batch: DataFrame, batch_id: int) -> None:
        append_batch(greatest_per_key(batch, keys), changes, batch_id)

    foreach_batch(stream, process, join_path(out_dir, "_checkpoint"))
    folded = max(table.versions(), default=-1)
    newest, rows = read_batches_after(spark, changes, schema, folded)
    if newest > folded:
        table.write(greatest_per_key(table.read_latest().unionByName(rows.drop(BATCH)), keys), newest)
    return table


# ---------------------------------------------------------------------------
# Outcome counts where a republished outcome replaces the earlier version.

OUTCOME_KEYS = ["animal_id", "outcome_datetime", "orphan_seq"]


def outcome_versions(outcomes: DataFrame) -> DataFrame:
    """Clean outcomes with the key that the versions of one outcome share.

    That is a non-null animal_id and the outcome time; rows without an id are
    each their own outcome (keyed by source_seq). The highest source_seq wins.
    """
    return clean_outcomes(outcomes).select(
        "animal_id", "outcome_datetime",
        F.when(F.col("animal_id").isNull(), F.col("source_seq")).alias("orphan_seq"),
        F.struct("source_seq", F.col("outcome_year").alias("year"), F.col("outcome_month").alias("month"),
                 null_if_token("animal_type").alias("animal_type"), "outcome_category").alias("version"))


def run_outcome_category_counts(spark: SparkSession, stream: DataFrame, out_dir: str) -> DataFrame:
    """Outcomes per month, type and category, each counted by its latest version."""
    latest = keep_greatest(spark, outcome_versions(stream), OUTCOME_KEYS, out_dir).read_latest()
    return latest.select("version.*").where(F.col("animal_type").isNotNull()).groupBy(
        "year", "month", "animal_type", "outcome_category").agg(F.count(F.lit(1)).alias("outcome_count"))


# ---------------------------------------------------------------------------
# Latest intake with latest outcome per animal.


def animal_events(intakes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Intakes and outcomes of known animals, each in its own column as (time, source_seq)."""
    def event(name: str):
        return F.struct(F.col(f"{name}_datetime").alias("at"), "source_seq").alias(name)

    i = clean_intakes(intakes).select("animal_id", event("intake"))
    o = clean_outcomes(outcomes).select("animal_id", event("outcome"))
    return i.unionByName(o, allowMissingColumns=True).where(F.col("animal_id").isNotNull())


def current_stays(latest: DataFrame) -> DataFrame:
    """The stays of animals whose latest outcome follows their latest intake."""
    return latest.select(
        "animal_id", F.col("intake.source_seq").alias("intake_source_seq"),
        F.col("outcome.source_seq").alias("outcome_source_seq"),
        F.col("intake.at").alias("intake_datetime"), F.col("outcome.at").alias("outcome_datetime"),
    ).withColumn("length_of_stay_days", whole_days_between("intake_datetime", "outcome_datetime")).where(
        F.col("length_of_stay_days") >= 0).select(*STAY_COLUMNS)


def run_latest_pairing(spark: SparkSession, intakes: DataFrame, outcomes: DataFrame, out_dir: str) -> DataFrame:
    """The stay table after everything that has arrived; animals that came back are gone from it."""
    latest = keep_greatest(spark, animal_events(intakes, outcomes), ["animal_id"], out_dir)
    stays = VersionedTable(spark, join_path(out_dir, "stays"), STAY_SCHEMA)
    newest = max(latest.versions(), default=-1)
    if newest > max(stays.versions(), default=-1):
        stays.write(current_stays(latest.read_latest()), newest)
    return stays.read_latest()


STAY_SCHEMA = ("animal_id string, intake_source_seq bigint, outcome_source_seq bigint, "
               "intake_datetime timestamp, outcome_datetime timestamp, length_of_stay_days int")
