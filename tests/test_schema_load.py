"""Declared mart tables: profiles of their columns, reruns, and rows that break a key."""

from __future__ import annotations

import pytest

from stayflow import jobs
from stayflow.plans.schema_load import DECLARED, BrokenTable, load_mart, load_table


def test_profiles_match_the_tables_and_a_second_run(spark, odd, scratch):
    m = jobs._mart(spark, odd)
    fact, monthly = m.fact.cache(), m.agg_monthly.cache()
    first, second = (sorted(map(tuple, load_mart(spark, fact, monthly, scratch, "declared_test").collect())) for _ in range(2))
    assert first == second and {r[0] for r in first} == set(DECLARED)
    got = {(r[0], r[1]): r[2:] for r in first}
    rows = fact.toPandas()
    for column in rows:
        assert got["fact_animal", column][1:] == (len(rows), rows[column].isna().sum(), rows[column].nunique())
    assert got["dim_breed", "breed_id"] == ("INT", *[rows["primary_breed"].nunique(), 0, rows["primary_breed"].nunique()])


def test_broken_keys_are_errors(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS broken_test")
    schema = "year int, month int, animal_type string, intake_count long"
    for rows in ([(2020, 1, "Dog", 1), (2020, 1, "Dog", 2)], [(2020, 1, None, 1)]):
        with pytest.raises(BrokenTable, match="animal_type is no key"):
            load_table(spark.createDataFrame(rows, schema), "agg_monthly_intake", scratch, "broken_test.agg_monthly_intake")
