"""The intake forecast against counts that it has not seen."""

from __future__ import annotations

import pytest

from stayflow import jobs
from stayflow.plans.trends import intake_forecast


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
def test_forecast_beats_last_years_counts_and_ignores_later_ones(spark, request, folder):
    monthly = jobs._mart(spark, request.getfixturevalue(folder)).agg_monthly.cache()
    got = {(r.year, r.month, r.animal_type): r.expected_intakes for r in intake_forecast(monthly).collect()}
    counts = {(r.year, r.month, r.animal_type): r.intake_count for r in monthly.collect()}
    types = {t for year, _, t in counts if year < 2024}
    assert set(got) == {(2024, m, t) for m in range(1, 13) for t in types} and min(got.values()) >= 0
    error = sum(abs(counts.get(k, 0) - v) for k, v in got.items())
    plain = sum(abs(counts.get((y, m, t), 0) - counts.get((y - 1, m, t), 0)) for y, m, t in got)
    assert error <= plain
    assert {tuple(r) for r in intake_forecast(monthly.where("year < 2024")).collect()} == {(*k, v) for k, v in got.items()}
