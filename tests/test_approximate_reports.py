"""Estimated counts against the exact ones."""

from __future__ import annotations

from stayflow.plans.reports import approx_distinct_animals_monthly


def test_distinct_animals_are_within_five_percent(spark):
    sizes = {1: 1, 2: 40, 3: 900, 4: 20_000}
    rows = [(2020, month, "Dog", f"A{i}") for month, n in sizes.items() for i in range(n)] * 2
    rows += [(2020, 1, None, "A1"), (2020, 1, "Dog", None), (2020, 5, "Cat", None)]
    intakes = spark.createDataFrame(rows, "intake_year int, intake_month int, animal_type string, animal_id string")
    got = {(r.month, r.animal_type): r.distinct_animals for r in approx_distinct_animals_monthly(intakes).collect()}
    assert got.keys() == {(month, "Dog") for month in sizes}
    for month, n in sizes.items():
        assert abs(got[month, "Dog"] - n) <= 0.05 * n
