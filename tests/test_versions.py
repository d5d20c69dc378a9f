"""Versioned tables: an empty version replaces the one before, and broken tables are errors."""

from __future__ import annotations

import os

import pytest

from stayflow.streaming.common import VersionedTable, append_batch, read_appended


def test_an_empty_version_empties_the_table(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "t"), "a long")
    assert table.read_latest().count() == 0
    table.write(spark.range(3).toDF("a"), 0)
    table.write(spark.range(0).toDF("a"), 1)
    assert table.versions() == [0, 1] and table.read_latest().count() == 0
    assert table.read_before(1).count() == 3
    table.write(spark.range(2).toDF("a"), 1)
    assert table.read_latest().count() == 2


def test_batches_add_up_and_unreadable_ones_raise(spark, scratch):
    path = os.path.join(scratch, "log")
    assert read_appended(spark, path, "a long").count() == 0
    append_batch(spark.range(3).toDF("a"), path, 0)
    append_batch(spark.range(0).toDF("a"), path, 1)
    append_batch(spark.range(3).toDF("a"), path, 0)
    assert read_appended(spark, path, "a long").count() == 3
    broken = os.path.join(scratch, "broken")
    os.makedirs(broken)
    # Deliberately no Parquet, made up for this test.
    with open(os.path.join(broken, "part-0.parquet"), "w") as file:
        file.write("not a table")
    with pytest.raises(Exception):
        read_appended(spark, broken, "a long").count()
