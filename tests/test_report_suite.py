"""One broken report leaves the others alone; raw ids stay raw."""

from __future__ import annotations

from stayflow.plans.clean import event_time_parts
from stayflow.plans.refresh import NAMED_REPORTS, REPORT_ORDER, run_reports


def test_a_report_that_cannot_be_planned_is_recorded(spark, scratch):
    columns = sorted({c.lstrip("-") for order in REPORT_ORDER.values() for c in order})
    table = spark.range(2).selectExpr(*(f"id AS {c}" for c in columns))
    good = {name: (lambda: table) for name in NAMED_REPORTS}
    broken = next(iter(NAMED_REPORTS))
    result = run_reports({**good, broken: lambda: table.select("missing")}, scratch)
    assert list(result.errors) == [broken] and "missing" in result.errors[broken]


def test_event_times_keep_the_raw_id(spark):
    feed = spark.createDataFrame([("NA", "2020-01-02T03:04:05", 1)], "animal_id string, datetime string, source_seq long")
    assert {r.animal_id for r in event_time_parts(feed, feed).collect()} == {"NA"}
