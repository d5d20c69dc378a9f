"""Numbering in ranges against Python's own order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stayflow.operators.numbering import number_in_order
from stayflow.plans.mart import dim_breed

KEY = "spark.sql.adaptive.coalescePartitions.enabled"


@pytest.fixture
def many_ranges(spark):
    """Keep Spark from merging the small ranges of a test into one."""
    spark.conf.set(KEY, "false")
    yield spark
    spark.conf.unset(KEY)


def test_numbers_follow_the_order_across_ranges(many_ranges):
    values = sorted({f"{'zaéBñ 雪'[i % 7]}{i * 7919 % 1000}" for i in range(3000)} | {""}, key=str.encode)
    df = many_ranges.createDataFrame([(v, len(v)) for v in reversed(values)], "breed string, size int").repartition(5)
    got = number_in_order(df, "breed", "breed_id")
    assert got.columns == ["breed_id", "breed", "size"]
    assert [(r.breed_id, r.breed) for r in got.orderBy("breed_id").collect()] == list(enumerate(values, 1))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange SinglePartition") == 1, "only the ranges' counts meet in one task"


def test_breeds_are_numbered_once_each(many_ranges):
    fact = many_ranges.range(500).select(F.when(F.col("id") % 9 > 0, F.concat(F.lit("Breed "), F.col("id") % 37)).alias("primary_breed"))
    got = dim_breed(fact)
    assert got.schema.simpleString() == "struct<breed_id:int,primary_breed:string>"
    assert [tuple(r) for r in got.orderBy("breed_id").collect()] == list(enumerate(sorted(f"Breed {i}" for i in range(37)), 1))


def test_a_table_without_rows(spark):
    assert number_in_order(spark.createDataFrame([], "breed string"), "breed", "breed_id").count() == 0
