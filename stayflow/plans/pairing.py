"""Pairing each animal's latest intake with its latest outcome.

Pairing is latest-with-latest, not as-of: an animal that came back and has
not left again pairs its new intake with its old outcome, gets a negative
stay and is dropped. Both sides are first reduced to one row per animal by
a map-side-combined aggregate (see ``latest_per_key``); the join then reuses
the aggregates' hash partitioning on ``animal_id``, so the whole pairing
costs one exchange per feed. Neither side is broadcast: both grow with the
number of animals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayflow.functions.times import whole_days_between
from stayflow.operators.dedup import latest_per_key
from stayflow.plans.clean import CLEAN_INTAKE_COLUMNS, CLEAN_OUTCOME_COLUMNS

# Outcome-side columns carried into the paired table.
PAIRED_OUTCOME_COLUMNS = (
    "outcome_datetime", "outcome_date", "outcome_year", "outcome_month", "outcome_season",
    "outcome_dow", "outcome_type", "outcome_subtype", "outcome_category", "is_live_outcome",
    "neuter_status_outcome", "source_seq",
)


def latest_intakes(clean_intakes: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each animal's latest clean intake (greatest time, then source_seq).

    ``columns`` limits the carried columns (default: all clean columns); the
    latest row is chosen the same way, but only what is carried is shuffled.
    """
    rows = clean_intakes.where(F.col("animal_id").isNotNull())
    wanted = [c for c in CLEAN_INTAKE_COLUMNS if c in rows.columns and (columns is None or c in columns)]
    return latest_per_key(rows, "animal_id", ["intake_datetime", "source_seq"], wanted)


def latest_outcomes(clean_outcomes: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each animal's latest clean outcome; a later correction wins a tie."""
    rows = clean_outcomes.where(F.col("animal_id").isNotNull())
    wanted = [c for c in CLEAN_OUTCOME_COLUMNS if c in rows.columns and (columns is None or c in columns)]
    return latest_per_key(rows, "animal_id", ["outcome_datetime", "source_seq"], wanted)


def latest_intake_per_animal(clean_intakes: DataFrame) -> DataFrame:
    rows = clean_intakes.where(F.col("animal_id").isNotNull()).select(
        "animal_id", "intake_datetime", "source_seq")
    return latest_per_key(rows, "animal_id", ["intake_datetime", "source_seq"]).select(
        "animal_id", "source_seq", "intake_datetime")


def latest_outcome_per_animal(clean_outcomes: DataFrame) -> DataFrame:
    rows = clean_outcomes.where(F.col("animal_id").isNotNull()).select(
        "animal_id", "outcome_datetime", "source_seq", "outcome_type", "outcome_category")
    return latest_per_key(rows, "animal_id", ["outcome_datetime", "source_seq"]).select(
        "animal_id", "source_seq", "outcome_datetime", "outcome_type", "outcome_category")


def match_latest(latest_in: DataFrame, latest_out: DataFrame) -> DataFrame:
    """Inner match of the latest intake and outcome of each animal, with the stay.

    Intake columns keep their names (``source_seq`` becomes
    ``intake_source_seq``); outcome columns are the paired outcome columns
    (``source_seq`` becomes ``outcome_source_seq``).
    """
    left = latest_in.withColumnRenamed("source_seq", "intake_source_seq")
    out_cols = [c for c in PAIRED_OUTCOME_COLUMNS if c in latest_out.columns]
    right = latest_out.select("animal_id", *out_cols).withColumnRenamed(
        "source_seq", "outcome_source_seq")
    joined = left.join(right, "animal_id", "inner")
    return joined.withColumn(
        "length_of_stay_days", whole_days_between("intake_datetime", "outcome_datetime"))


def paired_animals(clean_intakes: DataFrame, clean_outcomes: DataFrame,
                   columns: list[str] | None = None) -> DataFrame:
    """The paired table: latest intake and outcome columns plus a non-negative stay.

    With ``columns`` only those intake and outcome columns are carried
    (keys, times and source rows always are).
    """
    matched = match_latest(latest_intakes(clean_intakes, columns),
                           latest_outcomes(clean_outcomes, columns))
    return matched.where(F.col("length_of_stay_days") >= 0)


def paired_from_records(rows: DataFrame, *keys: str) -> DataFrame:
    """The paired table's columns from an intake and an outcome record held as structs, beside the ``keys``.

    Columns that the structs lack are left out. Rows without an outcome keep a null stay.
    """
    def held(side: str, columns: tuple[str, ...]) -> list[Column]:
        return [F.col(f"{side}.{c}") for c in columns if c in rows.schema[side].dataType.names and c != "source_seq"]

    return rows.select(
        "animal_id", *keys, *held("intake", CLEAN_INTAKE_COLUMNS), *held("outcome", PAIRED_OUTCOME_COLUMNS),
        whole_days_between("intake.intake_datetime", "outcome.outcome_datetime").alias("length_of_stay_days"))


STAY_COLUMNS = (
    "animal_id", "intake_source_seq", "outcome_source_seq", "intake_datetime",
    "outcome_datetime", "length_of_stay_days",
)


def pair_latest_stays(clean_intakes: DataFrame, clean_outcomes: DataFrame) -> DataFrame:
    """One row per kept animal: the two source rows, their times and the stay."""
    li = latest_intake_per_animal(clean_intakes)
    lo = latest_outcome_per_animal(clean_outcomes).select("animal_id", "source_seq", "outcome_datetime")
    m = match_latest(li, lo)
    return m.where(F.col("length_of_stay_days") >= 0).select(*STAY_COLUMNS)


def negative_stay_drops(clean_intakes: DataFrame, clean_outcomes: DataFrame) -> DataFrame:
    """Matched animals whose latest outcome precedes their latest intake."""
    li = latest_intake_per_animal(clean_intakes)
    lo = latest_outcome_per_animal(clean_outcomes).select("animal_id", "source_seq", "outcome_datetime")
    m = match_latest(li, lo)
    return m.where(F.col("length_of_stay_days") < 0).select(
        "animal_id", "intake_datetime", "outcome_datetime", "length_of_stay_days")
