"""The merged fact table against the full build after every delivery."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stayflow.plans.merge import FactMerger
from stayflow.plans.stays import StayMart
from stayflow.schemas import INTAKE_RAW, OUTCOME_RAW
from stayflow.sources import feeds


def rows(df):
    return {r.animal_id: tuple(r) for r in df.collect()}


def test_late_repeated_and_interrupted_deliveries(spark, odd, scratch, monkeypatch):
    cut = [df.withColumn("part", F.pmod(F.hash("source_seq"), F.lit(3))) for df in (feeds.read_intakes(spark, odd), feeds.read_outcomes(spark, odd))]
    merger, seen, before, log = FactMerger(spark, scratch, buckets=5), set(), {}, []
    for application, delivery in enumerate((2, 0, 0, 1, 2), 1):
        parts = [df.where(F.col("part") == delivery).drop("part") for df in cut]
        if application == 4:
            # Stopped after the buckets were set aside: the next call finishes, and finds the delivery applied.
            with monkeypatch.context() as stopped:
                stopped.setattr(FactMerger, "_finish", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
                with pytest.raises(KeyboardInterrupt):
                    merger.apply(delivery, *parts)
            assert rows(merger.current()) == before
        is_new = merger.apply(delivery, *parts)
        assert is_new == (delivery not in seen and application != 4)
        seen.add(delivery)
        now = rows(StayMart(*(df.where(F.col("part").isin(*seen)).drop("part") for df in cut)).fact)
        assert rows(merger.current()) == now
        log += [(application, delivery, a, "insert" if a not in before else "delete" if a not in now else "update")
                for a in before.keys() | now.keys() if before.get(a) != now.get(a)]
        before = now
    assert sorted(tuple(r)[:4] for r in merger.changes().collect()) == sorted(log)
    assert {change for *_, change in log} == {"insert", "update", "delete"}


def test_a_delivery_writes_only_the_animals_it_names(spark, scratch, capsys):
    # Made-up animals: 200 come in and leave, then one of them comes back.
    def feed(schema, ids, day):
        rows = ({"animal_id": f"A{i}", "datetime": f"2020-01-{day}T10:00:00", "source_seq": i + 1000 * day} for i in ids)
        return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)

    merger = FactMerger(spark, scratch, buckets=3)
    merger.apply(1, feed(INTAKE_RAW, range(200), 10), feed(OUTCOME_RAW, range(200), 12))
    files = set(spark.read.parquet(merger.animals).inputFiles())
    merger.apply(2, feed(INTAKE_RAW, [7], 15), feed(OUTCOME_RAW, [], 16))
    now = spark.read.parquet(merger.animals)
    assert files < set(now.inputFiles()) and now.count() == 201
    assert [tuple(r)[1:4] for r in merger.changes().where("application = 2").collect()] == [(2, "A7", "delete")]
    # Late and outdated: nothing to write.
    merger.apply(3, feed(INTAKE_RAW, range(50), 9), feed(OUTCOME_RAW, range(50), 11))
    assert spark.read.parquet(merger.animals).count() == 201 and merger.changes().where("application = 3").count() == 0
    current = merger.current()
    assert current.count() == 199
    capsys.readouterr()
    current.explain()
    assert "Exchange" not in capsys.readouterr().out
