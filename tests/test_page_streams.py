"""Crawls landed from streamed responses: the same records and facts for every batching."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from stayflow.plans import clean, mart, pairing
from stayflow.schemas import API_PAGES
from stayflow.sources import feeds, pages
from stayflow.streaming.pages import FEED_COLUMNS, run_api_to_fact, run_page_ingest

START = dt.datetime(2025, 7, 1)


def deliver(spark, rows, folder, i):
    spark.createDataFrame(rows, API_PAGES).coalesce(1).write.parquet(os.path.join(folder, f"part-{i:03d}"))


def stream(spark, folder):
    return spark.readStream.schema(API_PAGES).parquet(folder + "/*")


def made_up_responses():
    """Two crawls with second answers, before and after they are complete, and one that never is."""
    def body(name, n):
        return json.dumps([{"animal_id": f"{name}{i}"} for i in range(n)])

    asked = [(1, 0, 200, body("old", 2)), (1, 2, 200, body("b", 1)), (1, 0, 200, body("late", 2)),
             (2, 0, 200, body("old", 2)), (2, 0, 200, body("new", 3)), (2, 2, 200, body("unused", 1)), (2, 3, 500, None), (2, 3, 200, "[]"),
             (2, 3, 200, body("late", 1)), (3, 0, 200, body("x", 2)), (3, 4, 200, "[]")]
    return [(i, crawl, 1, offset, 2, START + dt.timedelta(seconds=i), status, text) for i, (crawl, offset, status, text) in enumerate(asked)]


@pytest.mark.parametrize("cuts", [[11], [3, 5, 11]])
def test_late_second_answers_change_nothing(spark, scratch, cuts):
    endpoints = spark.createDataFrame([(1, "intakes")], "endpoint_id long, feed string")
    rows, done, arrived = made_up_responses(), 0, os.path.join(scratch, "arrived")
    for cut in cuts:
        deliver(spark, rows[done:cut], arrived, cut)
        done = cut
        got = run_page_ingest(spark, stream(spark, arrived), endpoints, os.path.join(scratch, "out"))
    landed = sorted((r.crawl_id, r.source_seq, r.fields["animal_id"], r.completed_by) for r in got.collect())
    assert landed == [(1, 0, "old0", 1), (1, 1, "old1", 1), (1, 2, "b0", 1), (2, 0, "new0", 7), (2, 1, "new1", 7), (2, 2, "new2", 7)]
    flat = spark.read.parquet(os.path.join(scratch, "out", "feeds", "intakes"))
    assert sorted(r.animal_id for r in flat.collect()) == sorted(x[2] for x in landed)


def test_api_to_fact_equals_the_batch_build_after_a_restart(spark, odd, scratch):
    source, endpoints = feeds.read_api_pages(spark, odd), feeds.read_endpoints(spark, odd)
    rows, arrived = sorted(map(tuple, source.select(*API_PAGES.names).collect()), key=lambda r: (r[5], r[0])), os.path.join(scratch, "arrived")
    for i, part in enumerate((rows[:len(rows) // 2], rows[len(rows) // 2:])):
        deliver(spark, part, arrived, i)
        got = run_api_to_fact(spark, stream(spark, arrived), endpoints, os.path.join(scratch, "out"))
    landed = spark.read.parquet(pages.land_crawled_feeds(source, endpoints, os.path.join(scratch, "batch"))["records"])
    raw = [pages.flatten_feed(landed.where(F.col("feed") == feed), list(columns)).withColumn("source_seq", F.struct("crawl_id", "source_seq"))
           for feed, columns in FEED_COLUMNS.items()]
    want = mart.fact_animal(pairing.paired_animals(clean.clean_intakes(raw[0]), clean.clean_outcomes(raw[1])))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect())) and want.count() > 0
