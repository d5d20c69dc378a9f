"""Every job with reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import pytest

from stayflow import jobs
from stayflow.oracle import oracle_queries

from .compare import duckdb_result, rows_of_result, rows_of_spark, same_rows

NAMES = sorted(oracle_queries())


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, data_dir)
    ref = duckdb_result(data_dir, oracle_queries()[name])
    assert list(df.columns) == list(ref.columns)
    ok, msg = same_rows(rows_of_spark(df), rows_of_result(ref))
    assert ok, msg
