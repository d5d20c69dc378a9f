"""Rounding, rolling and group-size rules of the reports (made-up rows)."""

from __future__ import annotations

from stayflow.plans import mart, reports

FACT_DDL = ("animal_id string, animal_type string, outcome_category string, length_of_stay_days int, "
            "has_name int, intake_type string")


def test_two_rounding_rules(spark):
    rows = [(f"A{i}", "Dog", "Adoption", s, 1, "Stray") for i, s in enumerate([2, 2, 2, 3])]
    fact = spark.createDataFrame(rows, FACT_DDL)
    assert mart.agg_outcome_summary(fact).first().avg_los_days == 2.2
    assert reports.named_vs_unnamed(fact).first().avg_los_days == 2.3


def test_rolling_counts_rows_not_months(spark):
    agg = spark.createDataFrame([(2018, 1, "Livestock", 1), (2018, 4, "Livestock", 1), (2018, 8, "Livestock", 2),
                                 (2017, 12, "Livestock", 9)],
                                "year int, month int, animal_type string, intake_count bigint")
    got = [r.rolling_3mo_avg for r in reports.monthly_intake_rolling(agg).collect()]
    assert got == [1, 2, 4]
    avg = [r.rolling_avg for r in reports.monthly_intake_rolling_avg(agg).collect()]
    assert avg == [1.0, 1.0, 4 / 3]


def test_minimum_group_size(spark):
    rows = [(f"A{i}", "Dog", "Adoption", 1, 1, "Stray") for i in range(50)]
    rows += [(f"B{i}", "Cat", "Adoption", 1, 1, "Stray") for i in range(49)]
    fact = spark.createDataFrame(rows, FACT_DDL)
    got = {(r.intake_type, r.animal_type): r.animal_count for r in reports.los_by_intake_type(fact).collect()}
    assert got == {("Stray", "Dog"): 50}


def test_fact_with_matches_full_fact(spark, sf0001):
    from stayflow.plans.stays import StayMart
    m = StayMart.from_dir(spark, sf0001)
    cols = ["animal_id", "animal_type", "outcome_year", "is_live_outcome", "length_of_stay_days"]
    narrow = m.fact_with("animal_type", "outcome_year", "is_live_outcome").select(*cols)
    full = m.fact.select(*cols)
    assert narrow.exceptAll(full).count() == 0 and full.exceptAll(narrow).count() == 0


def test_named_sql_records_failures_and_continues(spark):
    from stayflow.plans.refresh import run_named_sql
    spark.createDataFrame([(1,), (2,)], "x int").createOrReplaceTempView("tiny_mart")
    results, errors = run_named_sql(spark, {
        "ok": "SELECT sum(x) AS s FROM tiny_mart",
        "missing_table": "SELECT * FROM no_such_table",
        "also_ok": "SELECT count(*) AS n FROM tiny_mart",
    })
    assert set(results) == {"ok", "also_ok"} and set(errors) == {"missing_table"}
    assert results["ok"].first().s == 3
