"""Every visit of every animal, with the outcome that ended it.

``pairing`` keeps one row per animal, its latest intake with its latest outcome, and so loses
completed stays of animals that came back. Here each intake gets the first outcome at or after it and
before the animal's next intake. That needs each animal's events in order, and some ids hold a
large share of all rows (a placeholder for unidentified animals). So timelines are cut into slices of some days:

1. within a slice, events are grouped by the intake they follow;
2. one summary row per slice tells how many intakes it has, whether the last one is still without
   an outcome, and which outcome comes before the first one;
3. summaries are read in order per animal, which hands an outcome on to a visit of an earlier slice.

No task ever gets a whole timeline, only its slices' summaries, of which there are at most as many
as slices. Both feeds are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayflow.functions.rounding import percent_1
from stayflow.functions.text import null_if_token
from stayflow.functions.times import whole_days_between
from stayflow.plans import mart
from stayflow.plans.clean import CLEAN_INTAKE_COLUMNS
from stayflow.plans.pairing import PAIRED_OUTCOME_COLUMNS, paired_from_records

SLICE = ["animal_id", "slice"]
ENDED, LOST, OPEN = "ended", "lost", "open"


def _events(rows: DataFrame, time: str, side: str, columns: list[str], slice_days: int) -> DataFrame:
    """One row per record with an id: when it was, and its columns as a struct named ``side``."""
    others = [c for c in columns if c not in ("animal_id", time, "source_seq")]
    return rows.where(F.col("animal_id").isNotNull()).select(
        "animal_id", F.floor(F.unix_timestamp(time) / (86_400 * slice_days)).alias("slice"),
        F.col(time).alias("at"), F.struct(time, "source_seq", *others).alias(side))


def match_visits(clean_intakes: DataFrame, clean_outcomes: DataFrame, intake_columns: list[str],
                 outcome_columns: list[str], slice_days: int = 7) -> DataFrame:
    """One row per intake event: animal_id, visit_no, intake, outcome (null without one) and next_intake.

    ``intake`` and ``outcome`` are structs of the time, ``source_seq`` and the given columns,
    ``next_intake`` is when the animal came back. Records of one feed with equal id and time
    are one event, of which the greatest ``source_seq`` counts.
    """
    records = _events(clean_intakes, "intake_datetime", "intake", intake_columns, slice_days).unionByName(
        _events(clean_outcomes, "outcome_datetime", "outcome", outcome_columns, slice_days), allowMissingColumns=True)
    # Dealt out by slice before they are merged, so that all that follows within slices needs no other shuffle.
    events = records.repartition(*SLICE).groupBy(*SLICE, "at", F.col("outcome").isNotNull().alias("leaves")).agg(
        F.max("intake").alias("intake"), F.max("outcome").alias("outcome"))
    in_order = Window.partitionBy(*SLICE).orderBy("at", "leaves").rowsBetween(Window.unboundedPreceding, 0)
    numbered = events.withColumn("n", F.count("intake").over(in_order))
    # n = 0 holds what comes before the slice's first intake.
    local = numbered.groupBy(*SLICE, "n").agg(F.max("intake").alias("intake"), F.min("outcome").alias("outcome"))

    slices = local.groupBy(*SLICE).agg(
        F.max("n").alias("last"), F.min("intake.intake_datetime").alias("first_intake"),
        F.max(F.when(F.col("n") == 0, F.col("outcome"))).alias("leading"))
    by_slice = Window.partitionBy("animal_id").orderBy("slice")
    before, after = (by_slice.rowsBetween(Window.unboundedPreceding, -1), by_slice.rowsBetween(1, Window.unboundedFollowing))
    carried = slices.select(
        *SLICE, "last", F.coalesce(F.sum("last").over(before), F.lit(0)).alias("earlier"),
        F.lead("leading").over(by_slice).alias("handed_on"),
        F.first("first_intake", ignorenulls=True).over(after).alias("later_intake"))

    following = Window.partitionBy(*SLICE).orderBy("n")
    visits = local.withColumn("next_intake", F.lead("intake.intake_datetime").over(following)).where(F.col("n") > 0)
    return visits.join(carried, SLICE).select(
        "animal_id", (F.col("earlier") + F.col("n")).cast("int").alias("visit_no"), "intake",
        F.coalesce("outcome", F.when(F.col("n") == F.col("last"), F.col("handed_on"))).alias("outcome"),
        F.coalesce("next_intake", "later_intake").alias("next_intake"))


def status() -> Column:
    return F.when(F.col("outcome").isNotNull(), ENDED).when(F.col("next_intake").isNotNull(), LOST).otherwise(OPEN)


HISTORY_COLUMNS = ("animal_id", "visit_no", "intake_source_seq", "intake_datetime", "animal_type", "outcome_source_seq",
                   "outcome_datetime", "outcome_category", "length_of_stay_days", "status")


def stay_history(clean_intakes: DataFrame, clean_outcomes: DataFrame, slice_days: int = 7) -> DataFrame:
    """One row per visit: both records, the whole days between them and the visit's status.

    A visit is ``ended`` by an outcome, ``lost`` if the animal came back without one, else ``open``.
    Besides ``HISTORY_COLUMNS`` there is ``next_intake``.
    """
    visits = match_visits(clean_intakes, clean_outcomes, ["animal_type"], ["outcome_category"], slice_days)
    return visits.select(
        "animal_id", "visit_no", F.col("intake.source_seq").alias("intake_source_seq"), "intake.intake_datetime",
        null_if_token("intake.animal_type").alias("animal_type"), F.col("outcome.source_seq").alias("outcome_source_seq"),
        "outcome.outcome_datetime", "outcome.outcome_category",
        whole_days_between("intake.intake_datetime", "outcome.outcome_datetime").alias("length_of_stay_days"),
        status().alias("status"), "next_intake")


def outcomes_without_visit(clean_outcomes: DataFrame, history: DataFrame) -> DataFrame:
    """The outcome events that end no visit: before any intake, or after another outcome of the same visit."""
    used = history.where(F.col("status") == ENDED).select("animal_id", "outcome_datetime")
    rows = clean_outcomes.where(F.col("animal_id").isNotNull())
    left = rows.join(used, ["animal_id", "outcome_datetime"], "left_anti")
    return left.groupBy("animal_id", "outcome_datetime").agg(
        F.max(F.struct("source_seq", "outcome_type", "outcome_category")).alias("row")).select("animal_id", "outcome_datetime", "row.*")


def adoption_return_rate(history: DataFrame, return_days: int = 90) -> DataFrame:
    """Share of adoptions after which the animal was back within ``return_days``, per year and animal type.

    Adoptions so late that the history ends before their ``return_days`` do are left out: whether the animal
    comes back can't be known yet.
    """
    until = F.col("outcome_datetime") + F.make_dt_interval(F.lit(return_days))
    latest = history.agg(F.max("intake_datetime").alias("latest")).first()["latest"]
    known = history.where((F.col("outcome_category") == "Adoption") & (until <= F.lit(latest)))
    return known.groupBy(F.year("outcome_datetime").alias("year"), "animal_type").agg(
        F.count(F.lit(1)).alias("adoptions"), F.count_if(F.coalesce(F.col("next_intake") <= until, F.lit(False))).alias("returned")
    ).withColumn("return_rate_pct", percent_1("returned", "adoptions"))


def stay_survival_curve(history: DataFrame) -> DataFrame:
    """Share of animals still in care after each day, per animal type, by the Kaplan-Meier estimate.

    Open visits count as in care up to the history's last event, so long stays aren't underrated
    for having begun late. Windows run over day counts, not over visits.
    """
    latest = history.agg(F.greatest(F.max("intake_datetime"), F.max("outcome_datetime")).alias("latest")).first()["latest"]
    days = F.coalesce("length_of_stay_days", whole_days_between("intake_datetime", F.lit(latest)))
    counts = history.where(F.col("status") != LOST).groupBy("animal_type", days.alias("day")).agg(
        F.count(F.lit(1)).alias("visits"), F.count("outcome_datetime").alias("ended"))
    by_day = Window.partitionBy("animal_type").orderBy("day")
    at_risk = counts.withColumn("at_risk", F.sum("visits").over(by_day.rowsBetween(0, Window.unboundedFollowing)))
    share = F.product(1 - F.col("ended") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.where(F.col("ended") > 0).select("animal_type", "day", "at_risk", "ended", share.alias("share_in_care"))


def fact_visit(clean_intakes: DataFrame, clean_outcomes: DataFrame) -> DataFrame:
    """The fact table at the grain of completed visits: ``visit_no`` and all columns of ``fact_animal``."""
    # Only what the fact table holds is shuffled.
    visits = match_visits(clean_intakes, clean_outcomes, *(
        [c for c in columns if c in mart.FACT_COLUMNS] for columns in (CLEAN_INTAKE_COLUMNS, PAIRED_OUTCOME_COLUMNS)))
    ended = visits.where(F.col("outcome").isNotNull())
    return mart.fact_rows(paired_from_records(ended, "visit_no"), ("animal_id", "visit_no", *mart.FACT_COLUMNS[1:]))


def live_rates_by_grain(visits: DataFrame, animals: DataFrame) -> DataFrame:
    """Live outcome rates per year and animal type over all completed visits and over each animal's latest one."""
    def counted(fact: DataFrame, rows: str, live: str) -> DataFrame:
        return fact.groupBy(F.col("outcome_year").alias("year"), "animal_type").agg(
            F.count(F.lit(1)).alias(rows), F.count_if(F.col("is_live_outcome") == 1).alias(live))

    both = counted(visits, "visits", "live_visits").unionByName(counted(animals, "animals", "live_animals"), allowMissingColumns=True)
    names = ["visits", "live_visits", "animals", "live_animals"]
    total = both.groupBy("year", "animal_type").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names])

    def rate(live: str, rows: str) -> Column:
        return F.when(F.col(rows) > 0, percent_1(live, rows))

    return total.select("year", "animal_type", "visits", "live_visits", rate("live_visits", "visits").alias("visit_live_rate_pct"),
                        "animals", "live_animals", rate("live_animals", "animals").alias("animal_live_rate_pct"))
