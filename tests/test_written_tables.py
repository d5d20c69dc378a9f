"""Jobs that write tables: catalog contents, reruns and failing reports."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from stayflow import jobs, schemas
from stayflow.plans import refresh
from stayflow.plans.stays import StayMart
from stayflow.streaming.keyed import run_latest_pairing


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_mart_jobs_replace_their_catalog_tables(spark, sf0001, odd):
    for data_dir in (odd, sf0001):
        m = StayMart.from_dir(spark, data_dir)
        jobs.fact_animal(spark, data_dir)
        assert _same(spark.table("fact_animal"), m.fact)
        jobs.dim_animal_type(spark, data_dir)
        types = [r.animal_type for r in spark.table("dim_animal_type").orderBy("animal_type_id").collect()]
        assert types == sorted(r.animal_type for r in m.fact.select("animal_type").na.drop().distinct().collect())


def test_full_refresh_again_without_the_catalog(spark, sf0001, scratch):
    out = os.path.join(scratch, "run")
    m = StayMart.from_dir(spark, sf0001)
    first = refresh.full_refresh(spark, m, out).collect()
    # A new session's catalog knows none of the tables, but their files are there.
    again = spark.newSession()
    database = refresh.database_name(out)
    for t in spark.catalog.listTables(database):
        if not t.isTemporary:
            spark.sql(f"DROP TABLE {database}.{t.name}")
    assert refresh.full_refresh(again, StayMart.from_dir(again, sf0001), out).collect() == first
    assert open(os.path.join(out, "reports", "named_vs_unnamed.csv")).readline().startswith("has_name,")


def test_broken_report_is_recorded_and_the_rest_run(spark, sf0001, scratch):
    m = StayMart.from_dir(spark, sf0001)
    m.__dict__["fact"] = m.fact.drop("intake_season")
    result = refresh.run_reports(m.report_builders(), os.path.join(scratch, "reports"))
    assert set(result.errors) == {"seasonal_intake"} and len(result.files) == 7
    refresh.write_errors(spark, result, scratch)
    assert [r.report for r in spark.read.parquet(os.path.join(scratch, "report_errors")).collect()] == ["seasonal_intake"]


def test_returning_animal_leaves_the_stay_table(spark, scratch):
    # Made-up events: A1 leaves after two days, then comes back.
    def land(name, schema, *events):
        rows = spark.createDataFrame(events, "animal_id string, datetime string, source_seq bigint")
        folder = os.path.join(scratch, name)
        rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                      for f in schema.fields]).coalesce(1).write.mode("append").parquet(folder)
        return spark.readStream.schema(schema).parquet(folder)

    outcomes = land("o", schemas.OUTCOME_RAW, ("A1", "2020-01-03T00:00:00", 1), ("A2", "2020-01-09T00:00:00", 2))
    intakes = land("i", schemas.INTAKE_RAW, ("A1", "2020-01-01T00:00:00", 1), ("A2", "2020-01-02T00:00:00", 2))
    out = os.path.join(scratch, "out")
    got = run_latest_pairing(spark, intakes, outcomes, out)
    assert sorted((r.animal_id, r.length_of_stay_days) for r in got.collect()) == [("A1", 2), ("A2", 7)]
    intakes = land("i", schemas.INTAKE_RAW, ("A1", "2020-02-01T00:00:00", 3))
    got = run_latest_pairing(spark, intakes, outcomes, out)
    assert [r.animal_id for r in got.collect()] == ["A2"]
