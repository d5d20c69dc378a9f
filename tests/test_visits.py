"""Visits paired in sliced timelines against a plain walk through each animal's events."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from stayflow import jobs
from stayflow.plans.pairing import paired_from_records
from stayflow.plans.visits import outcomes_without_visit, stay_history

START = dt.datetime(2020, 1, 1)


def made_up_events(seed=1):
    """Two feeds of (animal_id, time, source_seq); one id holds most rows, and some times coincide."""
    rng = random.Random(seed)
    ids = ["P"] * 20 + [f"a{i}" for i in range(40)] + [None]
    return [[(rng.choice(ids), START + dt.timedelta(hours=12 * rng.randrange(160)), i) for i in range(600)] for _ in range(2)]


def walk(intakes, outcomes):
    events = {}
    for kind, rows in enumerate((intakes, outcomes)):
        for animal, at, seq in rows:
            if animal is not None:
                events[animal, at, kind] = max(seq, events.get((animal, at, kind), -1))
    visits, left = {}, []
    for (animal, at, kind), seq in sorted(events.items()):
        own = visits.setdefault(animal, [])
        if kind == 0:
            own.append([at, seq, None, None])
        elif own and own[-1][2] is None:
            own[-1][2:] = at, seq
        else:
            left.append((animal, at, seq))
    rows = [(animal, i + 1, v[0], v[1], v[2], v[3], "ended" if v[2] else "lost" if i + 1 < len(own) else "open",
             own[i + 1][0] if i + 1 < len(own) else None)
            for animal, own in visits.items() for i, v in enumerate(own)]
    return rows, left


@pytest.mark.parametrize("slice_days", [1, 7, 1000])
def test_history_is_the_same_for_every_slice_length(spark, slice_days):
    intakes, outcomes = made_up_events()
    ci = spark.createDataFrame(intakes, "animal_id string, intake_datetime timestamp, source_seq long").selectExpr("*", "'Dog' AS animal_type")
    co = spark.createDataFrame(outcomes, "animal_id string, outcome_datetime timestamp, source_seq long").selectExpr(
        "*", "'Adoption' AS outcome_type", "'Adoption' AS outcome_category")
    history = stay_history(ci, co, slice_days).cache()
    rows, left = walk(intakes, outcomes)
    got = history.select("animal_id", "visit_no", "intake_datetime", "intake_source_seq", "outcome_datetime", "outcome_source_seq",
                         "status", "next_intake").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, rows))
    aside = outcomes_without_visit(co, history).select("animal_id", "outcome_datetime", "source_seq").collect()
    assert sorted(map(tuple, aside)) == sorted(left) and len(left) > 50


def test_outcomes_are_written_beside_the_visits(spark, odd, scratch):
    history = jobs.stay_history(spark, odd, scratch)
    aside = spark.read.parquet(f"{scratch}/outcomes_without_visit")
    events = jobs._mart(spark, odd).clean_outcomes.where("animal_id is not null").select("animal_id", "outcome_datetime").distinct()
    assert aside.count() > 0 and aside.count() + history.where("status = 'ended'").count() == events.count()


def test_records_may_hold_only_the_columns_needed(spark):
    rows = spark.sql("""select 'A1' animal_id, named_struct('intake_datetime', timestamp'2020-01-01', 'color', 'Red') intake,
                        named_struct('outcome_datetime', timestamp'2020-01-04', 'outcome_type', 'Adoption') outcome""")
    paired = paired_from_records(rows)
    assert paired.select("animal_id", "color", "outcome_type", "length_of_stay_days").first()[:] == ("A1", "Red", "Adoption", 3)
