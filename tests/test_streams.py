"""Streams fed in several deliveries, with a stop and restart in between."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from stayflow import schemas
from stayflow.plans import clean, pairing
from stayflow.sources import feeds
from stayflow.streaming.feeds import run_dedup, run_monthly_intake_counts
from stayflow.streaming.keyed import run_latest_pairing, run_outcome_category_counts
from stayflow.plans import mart


def _deliver(df, folder, parts, upto):
    """Write the rows of the first ``upto`` of ``parts`` source_seq ranges as files."""
    b = df.agg(F.min("source_seq"), F.max("source_seq")).first()
    width = (b[1] - b[0]) // parts + 1
    for i in range(upto):
        lo, hi = b[0] + i * width, b[0] + (i + 1) * width
        path = os.path.join(folder, f"part-{i:03d}")
        if not os.path.exists(path):
            df.where((F.col("source_seq") >= lo) & (F.col("source_seq") < hi)).coalesce(1).write.parquet(path)


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder + "/*")


def test_pairing_stream_survives_restart(spark, sf001, scratch):
    intakes = feeds.read_intakes(spark, sf001)
    outcomes = feeds.read_outcomes(spark, sf001)
    fi, fo, out = (os.path.join(scratch, n) for n in ("i", "o", "out"))
    _deliver(intakes, fi, 3, 2)
    _deliver(outcomes, fo, 3, 1)
    run_latest_pairing(spark, _stream(spark, fi, schemas.INTAKE_RAW), _stream(spark, fo, schemas.OUTCOME_RAW), out)
    _deliver(intakes, fi, 3, 3)
    _deliver(outcomes, fo, 3, 3)
    got = run_latest_pairing(spark, _stream(spark, fi, schemas.INTAKE_RAW),
                             _stream(spark, fo, schemas.OUTCOME_RAW), out)
    want = pairing.pair_latest_stays(clean.clean_intakes(intakes), clean.clean_outcomes(outcomes))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_dedup_and_counts_across_batches(spark, sf001, scratch):
    intakes = feeds.read_intakes(spark, sf001)
    fi = os.path.join(scratch, "i")
    _deliver(intakes, fi, 4, 4)
    # Replay the first delivery later on: every record in it is a repeat.
    intakes.where(F.col("source_seq") < 50).coalesce(1).write.parquet(os.path.join(fi, "part-999"))
    passed = run_dedup(spark, _stream(spark, fi, schemas.INTAKE_RAW), os.path.join(scratch, "d"))
    assert passed.count() == intakes.distinct().count()
    assert passed.exceptAll(intakes.distinct()).count() == 0
    counts, late = run_monthly_intake_counts(spark, _stream(spark, fi, schemas.INTAKE_RAW),
                                             os.path.join(scratch, "c"))
    late_back = late.where(F.col("animal_type").isNotNull()).groupBy(
        F.year("intake_datetime").alias("year"), F.month("intake_datetime").alias("month"),
        "animal_type").agg(F.count(F.lit(1)).alias("intake_count"))
    total = counts.unionByName(late_back).groupBy("year", "month", "animal_type").agg(
        F.sum("intake_count").alias("intake_count"))
    want = mart.agg_monthly_intake(clean.clean_intakes(intakes.distinct()))
    assert total.exceptAll(want).count() == 0 and want.exceptAll(total).count() == 0


def test_outcome_counts_batching_does_not_matter(spark, sf001, scratch):
    outcomes = feeds.read_outcomes(spark, sf001)
    fo = os.path.join(scratch, "o")
    _deliver(outcomes, fo, 3, 3)
    many = run_outcome_category_counts(spark, _stream(spark, fo, schemas.OUTCOME_RAW), os.path.join(scratch, "m"))
    one = run_outcome_category_counts(spark, spark.readStream.schema(schemas.OUTCOME_RAW).parquet(fo + "/*"),
                                      os.path.join(scratch, "s"))
    assert many.exceptAll(one).count() == 0 and one.exceptAll(many).count() == 0
