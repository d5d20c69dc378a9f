"""The mart: fact table, rollups and dimensions.

The fact table has one row per paired animal with flags stored as integers
and dates as ISO text. The monthly rollup counts intake *events* from all
clean intakes; the outcome rollup counts paired *animals*. Both rollups drop
null group keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stayflow.functions.features import LIVE_CATEGORIES
from stayflow.functions.rounding import round_half_even_1
from stayflow.functions.text import null_if_token
from stayflow.operators.numbering import number_in_order

FACT_COLUMNS = (
    "animal_id", "name", "has_name",
    "intake_date", "intake_year", "intake_month", "intake_season", "intake_dow",
    "intake_type", "intake_condition", "found_location",
    "animal_type", "primary_breed", "is_mix", "color", "sex", "neuter_status_intake",
    "age_group", "age_years_intake", "age_days_intake",
    "outcome_date", "outcome_year", "outcome_month", "outcome_season", "outcome_dow",
    "outcome_type", "outcome_subtype", "outcome_category", "is_live_outcome",
    "neuter_status_outcome", "length_of_stay_days",
)


def fact_animal(paired: DataFrame) -> DataFrame:
    """Fact rows from the paired table, in the fact column order."""
    return fact_rows(paired, FACT_COLUMNS)


def fact_rows(paired: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Those of ``columns`` that ``paired`` has, as the mart stores them.

    Flags become 0/1, dates ``yyyy-MM-dd`` text, and finally every text value
    equal to a null token becomes null (a blank name is null with has_name 0).
    """
    casts = {
        "has_name": F.col("has_name").cast("int"),
        "is_mix": F.col("is_mix").cast("int"),
        "is_live_outcome": F.col("is_live_outcome").cast("int"),
        "intake_date": F.date_format("intake_date", "yyyy-MM-dd"),
        "outcome_date": F.date_format("outcome_date", "yyyy-MM-dd"),
    }
    present = {k: v for k, v in casts.items() if k in paired.columns}
    df = paired.withColumns(present).select(*[c for c in columns if c in paired.columns])
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: null_if_token(c) for c in text})


def agg_monthly_intake(clean_intakes: DataFrame) -> DataFrame:
    """Intake events per (year, month, animal type); null types left out."""
    df = clean_intakes.select(
        F.col("intake_year").alias("year"), F.col("intake_month").alias("month"),
        null_if_token("animal_type").alias("animal_type"),
    ).na.drop(subset=["year", "month", "animal_type"])
    return df.groupBy("year", "month", "animal_type").agg(
        F.count(F.lit(1)).alias("intake_count"))


def agg_outcome_summary(fact: DataFrame) -> DataFrame:
    """Paired animals and mean stay (ties to even) per type and category."""
    df = fact.withColumn("animal_type", null_if_token("animal_type")).na.drop(
        subset=["animal_type", "outcome_category"])
    return df.groupBy("animal_type", "outcome_category").agg(
        F.count("animal_id").alias("outcome_count"),
        round_half_even_1(F.avg("length_of_stay_days")).alias("avg_los_days"),
    )


def _values(fact: DataFrame, column: str) -> DataFrame:
    return fact.select(column).where(F.col(column).isNotNull()).distinct()


def _dimension(fact: DataFrame, column: str, id_name: str) -> DataFrame:
    # Animal types and outcome categories are few, so one ordered window numbers them.
    ids = F.row_number().over(Window.orderBy(column)).cast("int")
    return _values(fact, column).select(ids.alias(id_name), column)


def dim_animal_type(fact: DataFrame) -> DataFrame:
    return _dimension(fact, "animal_type", "animal_type_id")


def dim_breed(fact: DataFrame) -> DataFrame:
    """Breeds are free text, whose distinct values grow with the data, so they are numbered in ranges."""
    breeds = number_in_order(_values(fact, "primary_breed"), "primary_breed", "breed_id")
    return breeds.withColumn("breed_id", F.col("breed_id").cast("int"))


def dim_outcome_category(fact: DataFrame) -> DataFrame:
    dim = _dimension(fact, "outcome_category", "outcome_category_id")
    live = F.col("outcome_category").isin(*LIVE_CATEGORIES).cast("int")
    return dim.select("outcome_category_id", "outcome_category", live.alias("is_live_outcome"))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count, as a load audit.

    Each count is a separate distributed aggregate; their one-row results
    are unioned.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
