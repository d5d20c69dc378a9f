"""Reports over the mart.

The eight named reports (monthly trend, outcome mix, stay by intake type,
top breeds, dog breed adoption rates, seasonality, live outcome rate by year,
named versus unnamed) and further analyses in the same domain. Each report
takes mart tables and returns a small DataFrame; constants default to the
values the reports have always used and can be overridden.

Two grains coexist: rollups of clean intakes count *events*; reports over
the fact table count *animals* by their latest stay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayflow.functions.text import WHITESPACE_CLASS, null_if_token, strip
from stayflow.operators.aggregate import (
    conditional_rate,
    grouped_stats,
    share_of_group,
    top_k,
    trailing_rows,
)

DOG_AND_CAT = ("Dog", "Cat")
UNKNOWN_BREEDS = ("Unknown", "")


def _known_breed(col: str = "primary_breed"):
    return F.col(col).isNotNull() & ~F.col(col).isin(*UNKNOWN_BREEDS)


# ---------------------------------------------------------------------------
# The eight named reports and their variants.


def monthly_intake_trend(agg_monthly: DataFrame, from_year: int = 2018) -> DataFrame:
    return agg_monthly.where(F.col("year") >= from_year).select(
        "year", "month", "animal_type", "intake_count").orderBy("year", "month", "animal_type")


def monthly_intake_rolling(agg_monthly: DataFrame, from_year: int = 2018, rows: int = 3) -> DataFrame:
    """Trend plus ``rolling_3mo_avg``: the trailing sum of up to three rows.

    Kept under its historical name although it is a sum; rows, not calendar
    months, and the year filter runs first.
    """
    trend = monthly_intake_trend(agg_monthly, from_year)
    out = trailing_rows(trend, "intake_count", ["animal_type"], ["year", "month"],
                        "rolling_3mo_avg", rows=rows, agg="sum")
    return out.withColumn("rolling_3mo_avg", F.col("rolling_3mo_avg").cast("bigint")).orderBy(
        "year", "month", "animal_type")


def monthly_intake_rolling_avg(agg_monthly: DataFrame, from_year: int = 2018, rows: int = 3) -> DataFrame:
    """Trend plus a true trailing mean over up to three rows, unrounded."""
    trend = monthly_intake_trend(agg_monthly, from_year)
    out = trailing_rows(trend, "intake_count", ["animal_type"], ["year", "month"],
                        "rolling_avg", rows=rows, agg="avg")
    return out.orderBy("year", "month", "animal_type")


def outcome_distribution(outcome_summary: DataFrame) -> DataFrame:
    df = outcome_summary.select("animal_type", "outcome_category", "outcome_count")
    return share_of_group(df, "outcome_count", ["animal_type"], "pct_of_type").orderBy(
        "animal_type", F.desc("outcome_count"), "outcome_category")


def _stay_rows(fact: DataFrame, max_days: int) -> DataFrame:
    return fact.where(F.col("length_of_stay_days").between(0, max_days))


def los_by_intake_type(fact: DataFrame, max_days: int = 730, min_count: int = 50,
                       with_range: bool = False) -> DataFrame:
    df = _stay_rows(fact, max_days).where(F.col("intake_type").isNotNull())
    out = grouped_stats(
        df, ["intake_type", "animal_type"], "length_of_stay_days", count_name="animal_count",
        mean_name="avg_los_days", min_name="min_los_days" if with_range else None,
        max_name="max_los_days" if with_range else None, min_count=min_count,
        stat_type="double")
    return out.orderBy(F.desc("avg_los_days"), "intake_type", "animal_type")


def los_by_intake_type_range(fact: DataFrame, max_days: int = 730, min_count: int = 50) -> DataFrame:
    return los_by_intake_type(fact, max_days, min_count, with_range=True)


def top_breeds_by_volume(fact: DataFrame, k: int = 20, species: Sequence[str] = DOG_AND_CAT) -> DataFrame:
    df = fact.where(F.col("animal_type").isin(*species) & _known_breed())
    counts = df.groupBy("primary_breed", "animal_type").agg(F.count(F.lit(1)).alias("total_intakes"))
    return top_k(counts, [F.desc("total_intakes"), F.asc("primary_breed"), F.asc("animal_type")], k)


def dog_breed_adoption_rate(fact: DataFrame, k: int = 15, min_total: int = 100,
                            species: str = "Dog") -> DataFrame:
    df = fact.where((F.col("animal_type") == species) & _known_breed())
    rates = conditional_rate(df, ["primary_breed"], F.col("outcome_category") == "Adoption",
                             total_name="total", hits_name="adoptions",
                             rate_name="adoption_rate_pct")
    rates = rates.where(F.col("total") >= min_total)
    return top_k(rates, [F.desc("adoption_rate_pct"), F.asc("primary_breed")], k)


def seasonal_intake(fact: DataFrame, species: Sequence[str] = DOG_AND_CAT) -> DataFrame:
    df = fact.where(F.col("intake_season").isNotNull() & F.col("animal_type").isin(*species))
    return df.groupBy("intake_season", "intake_month", "animal_type").agg(
        F.count(F.lit(1)).alias("intake_count")).orderBy("intake_month", "animal_type")


def live_outcome_rate_by_year(fact: DataFrame, first_year: int = 2015, last_year: int = 2025,
                              species: Sequence[str] = DOG_AND_CAT) -> DataFrame:
    df = fact.where(F.col("outcome_year").between(first_year, last_year)
                    & F.col("animal_type").isin(*species)).withColumn("year", F.col("outcome_year"))
    out = conditional_rate(df, ["year", "animal_type"], F.col("is_live_outcome") == 1,
                           total_name="total_outcomes", hits_name="live_outcomes",
                           rate_name="live_outcome_rate_pct")
    return out.orderBy("year", "animal_type")


def named_vs_unnamed(fact: DataFrame, max_days: int = 365) -> DataFrame:
    out = grouped_stats(_stay_rows(fact, max_days), ["has_name", "outcome_category"],
                        "length_of_stay_days", count_name="count", mean_name="avg_los_days")
    return out.orderBy("has_name", F.desc("count"), "outcome_category")


# ---------------------------------------------------------------------------
# Further analyses.


def monthly_outcome_volume(clean_outcomes: DataFrame) -> DataFrame:
    """Outcome events per month, animal type and category (event grain)."""
    df = clean_outcomes.select(
        F.col("outcome_year").alias("year"), F.col("outcome_month").alias("month"),
        null_if_token("animal_type").alias("animal_type"), "outcome_category",
    ).where(F.col("animal_type").isNotNull())
    return df.groupBy("year", "month", "animal_type", "outcome_category").agg(
        F.count(F.lit(1)).alias("outcome_count"))


def monthly_net_flow(agg_monthly: DataFrame, outcome_volume: DataFrame) -> DataFrame:
    keys = ["year", "month", "animal_type"]
    outs = outcome_volume.groupBy(*keys).agg(F.sum("outcome_count").alias("outcomes"))
    ins = agg_monthly.select(*keys, F.col("intake_count").alias("intakes"))
    df = ins.join(outs, keys, "full_outer").fillna(0, subset=["intakes", "outcomes"])
    return df.select(*keys, F.col("intakes").cast("bigint").alias("intakes"),
                     F.col("outcomes").cast("bigint").alias("outcomes"),
                     (F.col("intakes") - F.col("outcomes")).cast("bigint").alias("net"))


def live_outcome_rate_by_month(fact: DataFrame) -> DataFrame:
    df = fact.where(F.col("animal_type").isNotNull() & F.col("outcome_year").isNotNull()).select(
        F.col("outcome_year").alias("year"), F.col("outcome_month").alias("month"),
        "animal_type", "is_live_outcome")
    return conditional_rate(df, ["year", "month", "animal_type"], F.col("is_live_outcome") == 1,
                            total_name="total_outcomes", hits_name="live_outcomes",
                            rate_name="live_outcome_rate_pct")


def los_by_age_group(fact: DataFrame, min_count: int = 50, max_days: int = 730) -> DataFrame:
    return grouped_stats(_stay_rows(fact, max_days), ["age_group", "animal_type"],
                         "length_of_stay_days", count_name="animal_count",
                         mean_name="avg_los_days", min_name="min_los_days",
                         max_name="max_los_days", min_count=min_count, stat_type="int")


def _adoption_rate(fact: DataFrame, keys: list[str], species: Sequence[str]) -> DataFrame:
    df = fact.where(F.col("animal_type").isin(*species))
    return conditional_rate(df, keys, F.col("outcome_category") == "Adoption",
                            total_name="total", hits_name="adoptions",
                            rate_name="adoption_rate_pct")


def adoption_rate_by_age_group(fact: DataFrame, species: Sequence[str] = DOG_AND_CAT) -> DataFrame:
    return _adoption_rate(fact, ["age_group", "animal_type"], species)


def mix_vs_single_breed_adoption(fact: DataFrame, species: Sequence[str] = DOG_AND_CAT) -> DataFrame:
    return _adoption_rate(fact, ["animal_type", "is_mix"], species)


def intake_condition_outcomes(fact: DataFrame) -> DataFrame:
    counts = fact.groupBy("intake_condition", "outcome_category").agg(
        F.count(F.lit(1)).alias("outcome_count"))
    return share_of_group(counts, "outcome_count", ["intake_condition"], "pct_of_condition")


def outcome_subtype_breakdown(fact: DataFrame) -> DataFrame:
    counts = fact.groupBy("outcome_category", "outcome_subtype").agg(
        F.count(F.lit(1)).alias("outcome_count"))
    return share_of_group(counts, "outcome_count", ["outcome_category"], "pct_of_category")


def neuter_status_change(fact: DataFrame) -> DataFrame:
    return fact.groupBy("animal_type", "neuter_status_intake", "neuter_status_outcome").agg(
        F.count(F.lit(1)).alias("animals"))


def repeat_intake_animals(clean_intakes: DataFrame) -> DataFrame:
    """Animals with two or more distinct intake records, first and last times.

    Exact repeats share a source_seq and are collapsed first, shuffled on
    (animal_id, source_seq) so a heavily repeated id spreads over all tasks;
    the per-animal aggregate then combines map-side.
    """
    rows = clean_intakes.where(F.col("animal_id").isNotNull()).groupBy(
        "animal_id", "source_seq").agg(F.min("intake_datetime").alias("intake_datetime"))
    out = rows.groupBy("animal_id").agg(
        F.count(F.lit(1)).alias("intakes"),
        F.min("intake_datetime").alias("first_intake"),
        F.max("intake_datetime").alias("last_intake"),
    )
    return out.where(F.col("intakes") >= 2)


def location_key(c: str):
    """Case- and spacing-insensitive form of a location text."""
    return F.lower(F.regexp_replace(strip(c), rf"{WHITESPACE_CLASS}+", " "))


def found_location_hotspots(clean_intakes: DataFrame, k: int = 20, intake_type: str = "Stray") -> DataFrame:
    rows = clean_intakes.where((F.col("intake_type") == intake_type)
                               & F.col("found_location").isNotNull())
    keyed = rows.select("source_seq", location_key("found_location").alias("location")).where(
        F.col("location") != "").distinct()
    counts = keyed.groupBy("location").agg(F.count(F.lit(1)).alias("strays"))
    top = top_k(counts, [F.desc("strays"), F.asc("location")], k)
    rank = F.row_number().over(Window.orderBy(F.desc("strays"), F.asc("location"))).cast("int")
    return top.withColumn("rank", rank)


def yearly_intake_totals(agg_monthly: DataFrame) -> DataFrame:
    yearly = agg_monthly.groupBy("year", "animal_type").agg(
        F.sum("intake_count").cast("bigint").alias("intake_count"))
    return share_of_group(yearly, "intake_count", ["year"], "pct_of_year")


def breed_stay_ranking(fact: DataFrame, k: int = 20, min_count: int = 50, max_days: int = 730,
                       species: Sequence[str] = DOG_AND_CAT) -> DataFrame:
    df = _stay_rows(fact, max_days).where(F.col("animal_type").isin(*species) & _known_breed())
    stats = grouped_stats(df, ["primary_breed", "animal_type"], "length_of_stay_days",
                          count_name="animal_count", mean_name="avg_los_days", min_count=min_count)
    return top_k(stats, [F.desc("avg_los_days"), F.asc("primary_breed"), F.asc("animal_type")], k)


def intake_dow_profile(clean_intakes: DataFrame) -> DataFrame:
    df = clean_intakes.select("intake_dow", null_if_token("animal_type").alias("animal_type")).where(
        F.col("animal_type").isNotNull())
    return df.groupBy("intake_dow", "animal_type").agg(F.count(F.lit(1)).alias("intake_count"))


def approx_stay_quantiles(fact: DataFrame, max_days: int = 730, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th-percentile stay per intake and animal type.

    ``percentile_approx`` returns a value present in the group with a rank
    error of at most n / accuracy; it is a mergeable sketch, so each group is
    summarised map-side and never collected whole.
    """
    df = _stay_rows(fact, max_days).where(F.col("intake_type").isNotNull())
    q = F.percentile_approx("length_of_stay_days", [0.5, 0.9], accuracy)
    out = df.groupBy("intake_type", "animal_type").agg(
        F.count(F.lit(1)).alias("animal_count"), q.alias("q"))
    return out.select("intake_type", "animal_type", "animal_count",
                      F.col("q")[0].cast("int").alias("p50_los_days"),
                      F.col("q")[1].cast("int").alias("p90_los_days"))


def approx_distinct_animals_monthly(clean_intakes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct animals per month and animal type."""
    df = clean_intakes.select(
        F.col("intake_year").alias("year"), F.col("intake_month").alias("month"),
        null_if_token("animal_type").alias("animal_type"), "animal_id",
    ).where(F.col("animal_id").isNotNull() & F.col("animal_type").isNotNull())
    return df.groupBy("year", "month", "animal_type").agg(
        F.approx_count_distinct("animal_id", rsd).alias("distinct_animals"))




# ---------------------------------------------------------------------------
# Stay distribution and month-end census.

# Stay bands in whole days: (label, lowest day, highest day or None for open).
STAY_BANDS = (
    ("same day", 0, 0),
    ("1-7 days", 1, 7),
    ("8-30 days", 8, 30),
    ("31-90 days", 31, 90),
    ("91-365 days", 91, 365),
    ("over a year", 366, None),
)


def stay_band(days: str = "length_of_stay_days"):
    d = F.col(days)
    expr = None
    for label, lo, hi in STAY_BANDS:
        cond = d >= lo if hi is None else d.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def length_of_stay_distribution(fact: DataFrame) -> DataFrame:
    """Paired animals per animal type and stay band, with the band's share of the type."""
    banded = fact.select("animal_type", stay_band().alias("stay_band"),
                         F.array_position(F.array(*[F.lit(b[0]) for b in STAY_BANDS]),
                                          stay_band()).cast("int").alias("band_order"))
    counts = banded.groupBy("animal_type", "stay_band", "band_order").agg(
        F.count(F.lit(1)).alias("animals"))
    return share_of_group(counts, "animals", ["animal_type"], "pct_of_type").orderBy(
        "animal_type", "band_order")


def month_end_census(fact_times: DataFrame) -> DataFrame:
    """Paired animals in care at the end of each month, per animal type.

    An animal is in care at a month end when its latest intake is at or
    before that instant and its outcome after it. Each stay is expanded to
    the month ends it spans (bounded by the stay's length in months), then
    counted with a partial aggregate.
    """
    ends = fact_times.select(
        "animal_type", "intake_datetime", "outcome_datetime",
        F.explode(F.sequence(
            F.trunc("intake_datetime", "month"), F.trunc("outcome_datetime", "month"),
            F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    # The instant at which a month ends: midnight starting the next month.
    instant = F.to_timestamp(F.date_add(F.last_day("month_start"), 1))
    in_care = ends.where((F.col("intake_datetime") <= instant) & (F.col("outcome_datetime") > instant))
    return in_care.groupBy(
        F.year("month_start").alias("year"), F.month("month_start").alias("month"), "animal_type",
    ).agg(F.count(F.lit(1)).alias("animals_in_care"))
