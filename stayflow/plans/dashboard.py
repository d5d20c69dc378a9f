"""Dashboard datasets: the tables behind each chart and the key findings.

Charts themselves are left to BI tools; these functions shape report
outputs (already small aggregates) into chart-ready rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayflow.functions.times import month_start
from stayflow.operators.aggregate import last_k, pivot_fill
from stayflow.plans.reports import DOG_AND_CAT

NO_KILL_RATE = 90.0
HALF = 50.0
BAR_CHAR = "█"
BAR_STEP = 5.0


def intake_series(trend: DataFrame, species=DOG_AND_CAT) -> DataFrame:
    df = trend.where(F.col("animal_type").isin(*species))
    return df.select("animal_type", month_start("year", "month").alias("month_start"),
                     "intake_count").orderBy("animal_type", "month_start")


def outcome_matrix(distribution: DataFrame, species=DOG_AND_CAT) -> DataFrame:
    """Type x category grid of counts, zero-filled, categories ranked by total."""
    df = distribution.where(F.col("animal_type").isin(*species)).select(
        "animal_type", "outcome_category", "outcome_count")
    types = df.select("animal_type").distinct()
    totals = df.groupBy("outcome_category").agg(F.sum("outcome_count").alias("total"))
    ranked = totals.select("outcome_category", F.row_number().over(
        Window.orderBy(F.desc("total"), F.asc("outcome_category"))).cast("int").alias("column_rank"))
    grid = types.crossJoin(ranked)
    out = grid.join(df, ["animal_type", "outcome_category"], "left")
    return out.select("animal_type", "outcome_category",
                      F.coalesce("outcome_count", F.lit(0).cast("bigint")).alias("outcome_count"),
                      "column_rank").orderBy("animal_type", "column_rank")


def live_rate_vs_threshold(live_by_year: DataFrame, threshold: float = NO_KILL_RATE) -> DataFrame:
    return live_by_year.withColumn(
        "meets_threshold", F.col("live_outcome_rate_pct") >= threshold).orderBy("animal_type", "year")


def _with_source_rank(df: DataFrame, order) -> DataFrame:
    return df.withColumn("__rank", F.row_number().over(Window.orderBy(*order)))


def top_breed_order():
    """The order of the top-breed list: volume descending, then breed and type."""
    return (F.desc("total_intakes"), F.asc("primary_breed"), F.asc("animal_type"))


def top_dog_breeds(top_breeds: DataFrame, k: int = 15, species: str = "Dog") -> DataFrame:
    """The first ``k`` dogs of the top-breed list, ascending by volume."""
    ranked = _with_source_rank(top_breeds, top_breed_order()).where(F.col("animal_type") == species)
    first = ranked.orderBy("__rank").limit(k)
    return first.select("primary_breed", "total_intakes").orderBy("total_intakes", "primary_breed")


def adoption_rate_bands(rates: DataFrame, threshold: float = HALF) -> DataFrame:
    return rates.withColumn("below_half", F.col("adoption_rate_pct") < threshold).orderBy(
        "adoption_rate_pct", "primary_breed")


def los_matrix(los: DataFrame, species=("Cat", "Dog")) -> DataFrame:
    df = los.where(F.col("animal_type").isin(*species))
    out = pivot_fill(df, "intake_type", "animal_type", "avg_los_days", list(species))
    return out.select("intake_type", *[F.col(s).cast("double").alias(s) for s in species]).orderBy(
        "Dog" if "Dog" in species else species[0], "intake_type")


FINDING_COLUMNS = ("section", "rank", "label", "value", "detail")


def _section(df: DataFrame, name: str, order, label, value, detail) -> DataFrame:
    ranked = df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(F.lit(name).alias("section"), "rank", label.alias("label"),
                         value.cast("double").alias("value"), detail.cast("string").alias("detail"))


def key_findings(spark, reports: dict[str, DataFrame]) -> DataFrame:
    """Rows of the key-findings summary; a missing report leaves its section out.

    Every source is a report-sized result, so ranking by an unpartitioned
    window is over tens of rows at most.
    """
    parts: list[DataFrame] = []
    dist = reports.get("outcome_distribution")
    if dist is not None:
        parts.append(_section(
            dist, "outcomes", [F.asc("animal_type"), F.desc("outcome_count"), F.asc("outcome_category")],
            F.concat_ws(" | ", F.coalesce("animal_type", F.lit("")), "outcome_category"),
            F.col("pct_of_type"), F.col("outcome_count")))
    live = reports.get("live_outcome_rate_by_year")
    if live is not None:
        dogs = last_k(live.where(F.col("animal_type") == "Dog"), "year", 6)
        bar = F.repeat(F.lit(BAR_CHAR), F.floor(F.col("live_outcome_rate_pct") / BAR_STEP).cast("int"))
        parts.append(_section(dogs, "live_rate", [F.asc("year")], F.col("year").cast("string"),
                              F.col("live_outcome_rate_pct"), bar))
    top = reports.get("top_breeds_by_volume")
    if top is not None:
        ranked = _with_source_rank(top, top_breed_order()).where(F.col("animal_type") == "Dog")
        first = ranked.orderBy("__rank").limit(5)
        parts.append(_section(first, "top_dog_breeds", [F.asc("__rank")], F.col("primary_breed"),
                              F.col("total_intakes"), F.lit(None)))
    adopt = reports.get("dog_breed_adoption_rate")
    if adopt is not None:
        order = [F.desc("adoption_rate_pct"), F.asc("primary_breed")]
        first = adopt.orderBy(*order).limit(5)
        parts.append(_section(first, "adoption", order, F.col("primary_breed"),
                              F.col("adoption_rate_pct"),
                              F.concat(F.col("total").cast("string"), F.lit(" total"))))
    los = reports.get("los_by_intake_type")
    if los is not None:
        order = [F.desc("avg_los_days"), F.asc("intake_type"), F.asc("animal_type")]
        first = los.orderBy(*order).limit(6)
        parts.append(_section(first, "stay", order, F.col("intake_type"), F.col("avg_los_days"),
                              F.col("animal_type")))
    if not parts:
        return spark.createDataFrame(
            [], "section string, rank int, label string, value double, detail string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
