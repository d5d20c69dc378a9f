"""Comparisons over time: recovery against earlier years, a forecast, and what moved the live outcome rate.

All of them start from one aggregate by month or year. Everything after it, windows included, runs over
rows that are as few as months, types and age bands.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayflow.functions.rounding import percent_1

BASE_YEARS = (2018, 2019)
SEGMENT = ["animal_type", "intake_type", "age_group"]


def _month_number(year: str, month: str) -> Column:
    return F.col(year) * 12 + F.col(month) - 1


def intake_vs_prepandemic(agg_monthly: DataFrame, first_year: int = 2020) -> DataFrame:
    """Monthly intakes since ``first_year`` against the same month's mean of 2018 and 2019.

    Months without intakes are zeros, not gaps: each type's calendar month is spread over all years
    up to the latest month that any type has.
    """
    dated = agg_monthly.withColumn("latest", F.max(_month_number("year", "month")).over(Window.partitionBy()))
    base = F.sum(F.when(F.col("year").isin(*BASE_YEARS), F.col("intake_count")).otherwise(0)) / len(BASE_YEARS)
    months = dated.groupBy("animal_type", "month").agg(
        F.max("latest").alias("latest"), base.alias("baseline"),
        F.map_from_entries(F.collect_list(F.struct("year", "intake_count"))).alias("counts")).where(F.col("baseline") > 0)
    last_year = F.floor(F.col("latest") / 12).cast("int")
    years = F.when(last_year >= first_year, F.sequence(F.lit(first_year), last_year))
    grid = months.select("*", F.explode(years).alias("year")).where(_month_number("year", "month") <= F.col("latest"))
    count = F.coalesce(F.try_element_at("counts", F.col("year")), F.lit(0))
    return grid.select("year", "month", "animal_type", count.alias("intake_count"), "baseline",
                       percent_1(count, "baseline").alias("pct_of_baseline"))


def intake_forecast(agg_monthly: DataFrame, start: dt.date = dt.date(2024, 1, 1), most_years: int = 5, tests: int = 3) -> DataFrame:
    """Expected intakes per type for the 12 months from ``start``, from the months before it alone.

    A month is forecast as the mean of its counts in the last years. How many years count, from one to ``most_years``, is
    chosen per type: the number that would have forecast its last ``tests`` years with the least error.
    Types that swing or grow lean on the last year, steady ones on many.
    """
    first = start.year * 12 + start.month - 1
    ago = F.lit(first - 1) - _month_number("year", "month")
    past = agg_monthly.where(ago >= 0).select(
        "animal_type", "intake_count", (11 - ago % 12).cast("int").alias("ahead"), F.floor(ago / 12).cast("int").alias("years_ago"))
    past = past.withColumn("years", F.max("years_ago").over(Window.partitionBy()) + 1)
    types = past.groupBy("animal_type", "years").agg(
        F.map_from_entries(F.collect_list(F.struct(F.struct("ahead", "years_ago"), "intake_count"))).alias("counts"))
    months = types.select("animal_type", "years", "counts", F.explode(F.sequence(F.lit(0), F.lit(11))).alias("ahead"))
    # A month's counts, the latest year first; months without a row are zeros.
    series = F.transform(F.sequence(F.lit(0), F.col("years") - 1), lambda y: F.coalesce(
        F.try_element_at("counts", F.struct(F.col("ahead"), y.alias("years_ago"))), F.lit(0)).cast("double"))
    months = months.select("animal_type", "ahead", series.alias("series"))

    def mean(from_year: int, years: int) -> Column:
        part = F.slice("series", from_year + 1, years)
        return F.when(F.size(part) > 0, F.aggregate(part, F.lit(0.0), lambda a, b: a + b) / F.size(part))

    def error(years: int) -> Column:
        misses = [F.coalesce(F.abs(F.get("series", F.lit(t)) - mean(t + 1, years)), F.lit(0.0)) for t in range(tests)]
        return F.sum(sum(misses, F.lit(0.0))).over(Window.partitionBy("animal_type"))

    tried = months.select("animal_type", "ahead", F.array(*[error(n) for n in range(1, most_years + 1)]).alias("errors"),
                          F.array(*[mean(0, n) for n in range(1, most_years + 1)]).alias("means"))
    best = F.element_at("means", F.array_position("errors", F.array_min("errors")).cast("int"))
    month = F.lit(first) + F.col("ahead")
    return tried.select(F.floor(month / 12).cast("int").alias("year"), (month % 12 + 1).cast("int").alias("month"),
                        "animal_type", best.alias("expected_intakes"))


def live_rate_change_drivers(fact: DataFrame) -> DataFrame:
    """Each year's change of the live outcome rate, split by segment into mix and rate effects.

    The mix effect is what a segment's changed share of all animals brings, the rate effect what its own
    changed live rate does; all effects of a year add up to the change in percentage points.
    """
    yearly = fact.groupBy(F.col("outcome_year").alias("year"), *SEGMENT).agg(
        F.count(F.lit(1)).alias("animals"), F.count_if(F.col("is_live_outcome") == 1).alias("live"))
    earlier = yearly.select((F.col("year") + 1).alias("year"), *SEGMENT, F.col("animals").alias("animals_before"), F.col("live").alias("live_before"))
    names = ["animals_before", "live_before", "animals", "live"]
    both = yearly.unionByName(earlier, allowMissingColumns=True).groupBy("year", *SEGMENT).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names])
    of_year = Window.partitionBy("year")
    both = both.withColumns({"all_before": F.sum("animals_before").over(of_year), "all_now": F.sum("animals").over(of_year)}).where(
        (F.col("all_before") > 0) & (F.col("all_now") > 0))

    def rate(live: str, rows: str) -> Column:
        return F.when(F.col(rows) > 0, F.col(live) / F.col(rows))

    before, now = rate("live_before", "animals_before"), rate("live", "animals")
    shares = both.select("*", (F.col("animals_before") / F.col("all_before")).alias("s0"), (F.col("animals") / F.col("all_now")).alias("s1"),
                         F.coalesce(before, now).alias("r0"), F.coalesce(now, before).alias("r1"))
    return shares.select("year", *SEGMENT, "animals_before", "animals",
                         (50 * (F.col("s1") - F.col("s0")) * (F.col("r0") + F.col("r1"))).alias("mix_effect"),
                         (50 * (F.col("r1") - F.col("r0")) * (F.col("s0") + F.col("s1"))).alias("rate_effect"))
