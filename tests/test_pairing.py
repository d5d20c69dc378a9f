"""Latest-with-latest pairing on a made-up set of animals."""

from __future__ import annotations

from stayflow.plans import clean, mart, pairing

INTAKES = [  # animal, time text, source_seq
    ("A1", "2019-01-10T08:00:00", 1), ("A1", "2020-06-01T10:00:00", 2),
    ("A2", "2020-03-01T23:00:00", 3), ("A3", "2021-09-05T12:00:00", 4),
    ("A4", "junk", 5), ("A5", "2022-12-31T23:30:00-05:00", 6), ("A6", "2023-04-01T09:00:00", 7),
    ("A7", "2018-02-01T09:00:00", 8), ("A7", "2024-02-01T09:00:00", 9),
    ("A8", "2021-01-01T00:00:00", 10), ("A8", "2021-01-01T00:00:00", 10),
]
OUTCOMES = [  # animal, time text, type, source_seq
    ("A1", "2019-01-15T09:00:00", "Adoption", 1), ("A1", "2020-06-11T09:59:59", "Adoption", 2),
    ("A2", "2020-03-02T01:00:00", "Transfer", 3), ("A3", "2021-09-05T00:00:00", "Adoption", 4),
    ("A4", "2021-10-01T00:00:00", "Adoption", 5), ("A5", "2023-01-03T04:30:00", "Died", 6),
    ("A7", "2018-02-04T09:00:00", "Adoption", 7),
    ("A8", "2022-01-02T00:00:00", "Adoption", 8), ("A8", "2022-01-02T00:00:00", "Rto-Adopt", 9),
    ("A9", "2020-01-01T00:00:00", "Adoption", 10),
]


def _feeds(spark):
    i = spark.createDataFrame(INTAKES, "animal_id string, datetime string, source_seq long")
    o = spark.createDataFrame(OUTCOMES, "animal_id string, datetime string, outcome_type string, source_seq long")
    return clean.clean_intakes(i), clean.clean_outcomes(o)


def test_pairing_traps(spark):
    ci, co = _feeds(spark)
    stays = {r.animal_id: r.length_of_stay_days for r in pairing.pair_latest_stays(ci, co).collect()}
    assert stays == {"A1": 9, "A2": 0, "A5": 2, "A8": 366}
    drops = {r.animal_id: r.length_of_stay_days for r in pairing.negative_stay_drops(ci, co).collect()}
    assert drops == {"A3": -1, "A7": -2188}


def test_fact_rows_and_correction_wins(spark):
    ci, co = _feeds(spark)
    fact = {r.animal_id: r for r in mart.fact_animal(pairing.paired_animals(ci, co)).collect()}
    assert fact["A8"].outcome_type == "Rto-Adopt" and fact["A8"].outcome_category == "Adoption"
    assert fact["A5"].intake_date == "2023-01-01" and fact["A5"].intake_dow == "Sunday"
    assert fact["A2"].name is None and fact["A2"].has_name == 0
