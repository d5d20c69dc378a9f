"""Cleaning the raw intake and outcome feeds.

Both cleaners are one narrow projection plus one filter: no shuffle, no
Python in the task. Raw text equal to a null token counts as null, the event
time is parsed to UTC, rows without a valid time are dropped and the label,
calendar, sex, age, breed and name features are derived.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from stayflow.functions import features as feat
from stayflow.functions.text import null_if_token, title_case
from stayflow.functions.text import strip, tokens
from stayflow.functions.times import calendar_parts, parse_stripped_time
from stayflow.schemas import INTAKE_TEXT_COLUMNS, OUTCOME_TEXT_COLUMNS

CLEAN_INTAKE_COLUMNS = (
    "animal_id", "intake_datetime", "intake_monthyear", "name", "found_location",
    "intake_type", "intake_condition", "animal_type", "sex_upon_intake", "age_upon_intake",
    "breed", "color", "source_seq", "intake_date", "intake_year", "intake_month", "intake_dow",
    "intake_season", "neuter_status_intake", "sex", "age_days_intake", "age_years_intake",
    "age_group", "primary_breed", "is_mix", "has_name",
)
CLEAN_OUTCOME_COLUMNS = (
    "animal_id", "outcome_datetime", "outcome_monthyear", "date_of_birth", "outcome_type",
    "outcome_subtype", "animal_type", "sex_upon_outcome", "age_upon_outcome", "breed", "color",
    "source_seq", "outcome_date", "outcome_year", "outcome_month", "outcome_dow",
    "outcome_season", "neuter_status_outcome", "sex_outcome", "outcome_category",
    "is_live_outcome", "primary_breed",
)


def with_text_columns(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Add any missing feed column as null text, then map null tokens to null.

    Optional feed columns may be absent from a landed feed; downstream jobs
    then see them as null instead of failing.
    """
    missing = {c: F.lit(None).cast("string") for c in columns if c not in df.columns}
    if missing:
        df = df.withColumns(missing)
    if "source_seq" not in df.columns:
        df = df.withColumn("source_seq", F.lit(None).cast("long"))
    return df.withColumns({c: null_if_token(c) for c in columns})


def intake_label_columns(df: DataFrame) -> dict[str, Column]:
    name = title_case(F.coalesce(F.col("name"), F.lit("")))
    return {
        "intake_type": title_case("intake_type"),
        "intake_condition": title_case("intake_condition"),
        "animal_type": title_case("animal_type"),
        "name": name,
    }


def with_parsed_time(df: DataFrame, name: str) -> DataFrame:
    """Add the parsed UTC event time of ``datetime`` as ``name`` (null when invalid).

    The stripped text is projected once so the parser's many references to
    it stay column references. The parsed value is produced by a one-element
    ``explode``: a filter on it then stays above the generator instead of
    being pushed below the projection, where the optimizer would inline the
    whole parser into the filter and evaluate it a second time per row.
    """
    staged = df.withColumn("__time_text", strip("datetime"))
    parsed = staged.select("*", F.explode(F.array(parse_stripped_time(F.col("__time_text")))).alias(name))
    return parsed.drop("__time_text")


def with_event_time(df: DataFrame, name: str) -> DataFrame:
    """Add the parsed UTC event time as ``name`` and keep rows where it is valid."""
    return with_parsed_time(df, name).where(F.col(name).isNotNull())


def _staged(raw: DataFrame, columns: tuple[str, ...], time_name: str,
            token_columns: dict[str, Column]) -> DataFrame:
    """Token-mapped feed columns, valid rows only, plus staged helper columns.

    Built from a handful of projections so a plan stays small to analyse:
    null tokens are mapped in one select; the stripped time text and the
    white-space token arrays are projected once (each is read several times
    later); the parsed time comes from a one-element explode (see
    ``with_parsed_time``) and invalid rows are dropped.
    """
    mapped = [null_if_token(c).alias(c) if c in raw.columns else F.lit(None).cast("string").alias(c)
              for c in columns]
    seq = F.col("source_seq") if "source_seq" in raw.columns else F.lit(None).cast("long")
    df = raw.select(*mapped, seq.alias("source_seq"))
    df = df.select("*", strip("datetime").alias("__time_text"),
                   *[v.alias(k) for k, v in token_columns.items()])
    df = df.select("*", F.explode(F.array(parse_stripped_time(F.col("__time_text")))).alias(time_name))
    return df.where(F.col(time_name).isNotNull())


def clean_intakes(raw: DataFrame) -> DataFrame:
    """Clean raw intake records; one row per record with a valid event time."""
    df = _staged(raw, INTAKE_TEXT_COLUMNS, "intake_datetime", {
        "__sex_tokens": tokens("sex_upon_intake"),
        "__age_tokens": feat.age_tokens("age_upon_intake"),
    })
    status, sex = feat.sex_status_from_tokens(F.col("__sex_tokens"))
    days = feat.age_days_from_tokens(F.col("__age_tokens"))
    labels = intake_label_columns(df)
    derived = {
        "intake_monthyear": F.col("monthyear"),
        **calendar_parts("intake_datetime", "intake"),
        "neuter_status_intake": status,
        "sex": sex,
        "age_days_intake": days,
        "age_years_intake": feat.age_years(days),
        "age_group": feat.age_group(days),
        "primary_breed": feat.primary_breed("breed"),
        "is_mix": feat.is_mix("breed"),
        **labels,
        "has_name": labels["name"] != "",
    }
    return df.select(*[derived[c].alias(c) if c in derived else F.col(c) for c in CLEAN_INTAKE_COLUMNS])


def clean_outcomes(raw: DataFrame) -> DataFrame:
    """Clean raw outcome records; one row per record with a valid event time."""
    df = _staged(raw, OUTCOME_TEXT_COLUMNS, "outcome_datetime", {
        "__sex_tokens": tokens("sex_upon_outcome"),
    })
    status, sex = feat.sex_status_from_tokens(F.col("__sex_tokens"))
    category = feat.outcome_category("outcome_type")
    derived = {
        "outcome_monthyear": F.col("monthyear"),
        **calendar_parts("outcome_datetime", "outcome"),
        "neuter_status_outcome": status,
        "sex_outcome": sex,
        "outcome_category": category,
        "is_live_outcome": feat.is_live_outcome(category),
        "primary_breed": feat.primary_breed("breed"),
        "outcome_type": title_case("outcome_type"),
        "outcome_subtype": title_case("outcome_subtype"),
        "animal_type": title_case("animal_type"),
    }
    return df.select(*[derived[c].alias(c) if c in derived else F.col(c) for c in CLEAN_OUTCOME_COLUMNS])


# ---------------------------------------------------------------------------
# Per-feature views of the raw feeds, one row per raw row.


def _feeds(intakes: DataFrame, outcomes: DataFrame, intake_col: str, outcome_col: str) -> DataFrame:
    i = with_text_columns(intakes, INTAKE_TEXT_COLUMNS).select(
        F.lit("intake").alias("feed"), "source_seq", F.col(intake_col).alias("value"),
        F.col("animal_id"), F.col("datetime"),
    )
    o = with_text_columns(outcomes, OUTCOME_TEXT_COLUMNS).select(
        F.lit("outcome").alias("feed"), "source_seq", F.col(outcome_col).alias("value"),
        F.col("animal_id"), F.col("datetime"),
    )
    return i.unionByName(o)


def event_time_parts(intakes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Valid event times of both feeds with their UTC calendar parts."""
    # The id stays as it was landed, even where it looks like a null token.
    feeds = (intakes.select("source_seq", "animal_id", "datetime", F.lit("intake").alias("feed")).unionByName(
        outcomes.select("source_seq", "animal_id", "datetime", F.lit("outcome").alias("feed"))))
    df = with_event_time(feeds, "event_time")
    parts = calendar_parts("event_time", "event")
    return df.select(
        "feed", "source_seq", "animal_id", "event_time",
        parts["event_date"].alias("event_date"),
        parts["event_year"].alias("event_year"),
        parts["event_month"].alias("event_month"),
        parts["event_dow"].alias("event_dow"),
        parts["event_season"].alias("season"),
    )


def timestamp_rejects(intakes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Raw rows whose event time is invalid or missing, unchanged."""
    cols = ["animal_id", "datetime", "source_seq"]
    i = intakes.select(F.lit("intake").alias("feed"), *cols)
    o = outcomes.select(F.lit("outcome").alias("feed"), *cols)
    df = i.unionByName(o).withColumn("__raw_datetime", F.col("datetime")).withColumn(
        "datetime", null_if_token("datetime"))
    checked = with_parsed_time(df, "__event_time")
    return checked.where(F.col("__event_time").isNull()).select(
        "feed", "source_seq", "animal_id", F.col("__raw_datetime").alias("datetime"))


def intake_age_features(intakes: DataFrame) -> DataFrame:
    df = with_text_columns(intakes, INTAKE_TEXT_COLUMNS)
    days = feat.age_days("age_upon_intake")
    return df.select("source_seq", days.alias("age_days_intake")).select(
        "source_seq", "age_days_intake",
        feat.age_years("age_days_intake").alias("age_years_intake"),
        feat.age_group("age_days_intake").alias("age_group"),
    )


def sex_status_split(intakes: DataFrame, outcomes: DataFrame) -> DataFrame:
    df = _feeds(intakes, outcomes, "sex_upon_intake", "sex_upon_outcome")
    status, sex = feat.sex_status("value")
    return df.select("feed", "source_seq", status.alias("neuter_status"), sex.alias("sex"))


def breed_features(intakes: DataFrame, outcomes: DataFrame) -> DataFrame:
    df = _feeds(intakes, outcomes, "breed", "breed")
    return df.select(
        "feed", "source_seq",
        feat.primary_breed("value").alias("primary_breed"),
        feat.is_mix("value").alias("is_mix"),
    )


def intake_labels(intakes: DataFrame) -> DataFrame:
    df = with_text_columns(intakes, INTAKE_TEXT_COLUMNS)
    labels = intake_label_columns(df)
    df = df.select("source_seq", *[v.alias(k) for k, v in labels.items()])
    return df.withColumn("has_name", F.col("name") != "")


def outcome_labels(outcomes: DataFrame) -> DataFrame:
    df = with_text_columns(outcomes, OUTCOME_TEXT_COLUMNS)
    category = feat.outcome_category("outcome_type")
    return df.select(
        "source_seq",
        title_case("outcome_type").alias("outcome_type"),
        title_case("outcome_subtype").alias("outcome_subtype"),
        title_case("animal_type").alias("animal_type"),
        category.alias("outcome_category"),
        feat.is_live_outcome(category).alias("is_live_outcome"),
    )


# ---------------------------------------------------------------------------
# Load audit of a cleaning run.


@dataclass
class CleanCounts:
    raw: int
    kept: int

    @property
    def dropped(self) -> int:
        return self.raw - self.kept


def observed_clean(raw: DataFrame, cleaner, name: str) -> tuple[DataFrame, Observation, Observation]:
    """Wrap a cleaner so the action that writes its output also counts rows.

    Returns the cleaned frame and two observations (raw rows, kept rows)
    that are filled once an action has run, with no extra pass over the data.
    """
    raw_obs = Observation(f"{name}_raw")
    kept_obs = Observation(f"{name}_kept")
    counted_raw = raw.observe(raw_obs, F.count(F.lit(1)).alias("rows"))
    clean = cleaner(counted_raw).observe(kept_obs, F.count(F.lit(1)).alias("rows"))
    return clean, raw_obs, kept_obs


def counts_of(raw_obs: Observation, kept_obs: Observation) -> CleanCounts:
    return CleanCounts(raw=int(raw_obs.get["rows"]), kept=int(kept_obs.get["rows"]))
