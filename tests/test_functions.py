"""Edge cases of the column functions; all inputs are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stayflow.functions import features as feat
from stayflow.functions.text import null_if_token, title_case
from stayflow.functions.times import parse_event_time, whole_days_between


def _one_col(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_age_days_years_and_groups(spark):
    cases = {
        "89 days": (89.0, 0.2, "< 3 months"),
        "3 months": (90.0, 0.2, "3-12 months"),
        "12 months": (360.0, 1.0, "3-12 months"),
        " 1 YEAR ": (365.0, 1.0, "1-3 years"),
        "1.5 years": (547.5, 1.5, "1-3 years"),
        "3 years": (1095.0, 3.0, "3-7 years"),
        "7 years": (2555.0, 7.0, "7+ years"),
        "2 weeks old": (14.0, 0.0, "< 3 months"),
        "-1 years": (-365.0, -1.0, "< 3 months"),
    }
    for text in ["5 hours", "two years", "1d days", "nan years", "7", "", None]:
        cases[text] = (None, None, "Unknown")
    df = spark.createDataFrame([(k,) for k in cases], "v string").withColumn("d", feat.age_days("v"))
    got = {r.v: (r.d, r.y, r.g) for r in df.select(
        "v", "d", feat.age_years("d").alias("y"), feat.age_group("d").alias("g")).collect()}
    assert got == cases


def test_sex_status(spark):
    cases = {
        "Neutered Male": ("Neutered", "Male"), "Male": ("Unknown", "Male"),
        "unknown": ("Unknown", "unknown"), "Unknown": ("Unknown", "Unknown"),
        "a b c": ("Unknown", "Unknown"), "": ("Unknown", "Unknown"), None: ("Unknown", "Unknown"),
        " intact\tmale ": ("intact", "male"),
    }
    status, sex = feat.sex_status("v")
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    assert {r.v: (r.s, r.x) for r in df.select("v", status.alias("s"), sex.alias("x")).collect()} == cases


def test_breed_and_mix(spark):
    cases = {
        "Pit Bull Mix": ("Pit Bull", True), "Black/Tan Hound": ("Black", True),
        "Beagle": ("Beagle", False), "beagle mix": ("beagle mix", False),
        "Terrier Mixed": ("Terriered", True), "/Poodle": ("Unknown", True), None: ("Unknown", False),
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: (r.b, r.m) for r in df.select(
        "v", feat.primary_breed("v").alias("b"), feat.is_mix("v").alias("m")).collect()}
    assert got == cases


def test_title_case_matches_python(spark):
    values = ["*bella", "o'malley", "RTO-adopt", "a123bc", "  stray\t", "ÉCOLE du chat", "   ", None]
    got = _one_col(spark, values, title_case)
    assert got[:6] == [v.strip().title() for v in values[:6]]
    assert got[6] == "" and got[7] is None


def test_outcome_categories(spark):
    cases = {
        "Rto-Adopt": ("Adoption", True), "RTO": ("Return to Owner", True),
        " transfer ": ("Transfer", True), "Euthanasia": ("Euthanasia", False),
        "Died": ("Died", False), "Disposal": ("Other", False), None: ("Other", False),
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string").withColumn(
        "c", feat.outcome_category("v"))
    got = {r.v: (r.c, r.l) for r in df.select("v", "c", feat.is_live_outcome("c").alias("l")).collect()}
    assert got == cases


def test_null_tokens(spark):
    got = _one_col(spark, ["NULL", "NA", "", " NA", "nan", "Nan", "#N/A N/A", "x"], null_if_token)
    assert got == [None, None, None, " NA", None, "Nan", None, "x"]


def test_event_time_forms(spark):
    cases = {
        "2019-05-08T18:20:00.000": dt.datetime(2019, 5, 8, 18, 20),
        "05/08/2019 06:20:00 PM": dt.datetime(2019, 5, 8, 18, 20),
        "5/8/2019 12:05:00 AM": dt.datetime(2019, 5, 8, 0, 5),
        "2019-05-08 18:20:00": dt.datetime(2019, 5, 8, 18, 20),
        "2019-05-08T13:20:00-05:00": dt.datetime(2019, 5, 8, 18, 20),
        " 2019-05-08T18:20:00Z ": dt.datetime(2019, 5, 8, 18, 20),
        "2022-12-31T23:30:00-05:00": dt.datetime(2023, 1, 1, 4, 30),
        "2019-05-08T18:20:00.1234567": dt.datetime(2019, 5, 8, 18, 20, 0, 123456),
    }
    for junk in ["", "Unknown", "2019-02-30T10:00:00.000", "T18:20:00", "1500-01-01T00:00:00.000",
                 "13/45/2020 10:00:00 AM", "0000-00-00T00:00:00.000", "2021-06-31 08:00:00",
                 "05/08/2019 13:20:00 PM", "2019-05-08T18:20:60", None]:
        cases[junk] = None
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.t for r in df.select("v", parse_event_time("v").alias("t")).collect()}
    assert got == cases


def test_whole_days_floor_elapsed_time(spark):
    pairs = [
        (dt.datetime(2020, 3, 1, 23), dt.datetime(2020, 3, 2, 1), 0),
        (dt.datetime(2021, 9, 5, 12), dt.datetime(2021, 9, 5, 11), -1),
        (dt.datetime(2020, 6, 1, 10), dt.datetime(2020, 6, 11, 9, 59, 59), 9),
        (dt.datetime(2018, 2, 1, 9), dt.datetime(2018, 2, 4, 9), 3),
    ]
    df = spark.createDataFrame([(a, b) for a, b, _ in pairs], "a timestamp, b timestamp")
    got = [r[0] for r in df.select(whole_days_between("a", "b")).collect()]
    assert got == [d for _, _, d in pairs]
