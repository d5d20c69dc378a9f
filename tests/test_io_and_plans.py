"""CSV round trip and plan shape."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from stayflow import jobs
from stayflow.functions.text import nullify_tokens
from stayflow.plans.stays import StayMart
from stayflow.sources import csv_files, feeds


def test_csv_round_trip_keeps_text_and_maps_tokens(spark, scratch):
    # Made-up values with quotes, commas, tabs, line breaks and spaces.
    rows = [("a \"quoted\", value", "line1\nline2", " padded ", 1), ("NULL", "NA", "", 2),
            ("tab\there", "ñandú 猫", None, 3)]
    df = spark.createDataFrame(rows, "a string, b string, c string, source_seq bigint")
    path = os.path.join(scratch, "csv")
    csv_files.write_csv(df, path, files=2, columns=["c", "source_seq", "a", "b"])
    back = csv_files.read_csv(spark, path, ["a", "b", "c", "source_seq"], types={"source_seq": "bigint"})
    assert sorted(back.collect(), key=lambda r: r.source_seq) == sorted(
        nullify_tokens(df).collect(), key=lambda r: r.source_seq)


def test_more_rows_give_more_csv_files(spark, scratch):
    df = spark.range(100).withColumn("a", F.lit("x"))
    csv_files.write_csv(df, scratch, files=2, rows_per_file=10)
    assert len([name for name in os.listdir(scratch) if name.endswith(".csv")]) == 10
    assert csv_files.read_csv(spark, scratch, ["id", "a"]).count() == 100


def test_missing_csv_allowed(spark, scratch):
    df = csv_files.read_csv(spark, os.path.join(scratch, "absent"), ["a"], missing_ok=True)
    assert df.count() == 0


def test_csv_feed_scan_equals_raw(spark, odd):
    raw = nullify_tokens(feeds.read_table(spark, odd, feeds.INTAKES))
    back = jobs.csv_feed_scan(spark, odd)
    assert raw.exceptAll(back).count() == 0 and back.exceptAll(raw).count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_has_no_hash_shuffle_and_no_python(spark, sf001):
    plan = _plan(StayMart.from_dir(spark, sf001).clean_intakes)
    assert "hashpartitioning" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_pairing_shuffles_once_per_feed(spark, sf001):
    plan = _plan(StayMart.from_dir(spark, sf001).stays)
    # One exchange per feed, shared by its latest-row aggregate and the join;
    # at this size Catalyst may broadcast one side by its size statistics.
    assert plan.count("Exchange hashpartitioning(animal_id") == 2
