"""Streaming ingest of API responses: land each crawl at the response that completes it.

Responses arrive in request order, in any batching. Each micro-batch

1. archives its page rows, and their metadata apart from the bodies;
2. goes through the responses of every crawl that it touches and that hasn't landed, one by one, up to the
   one that completes the crawl. Later responses change nothing, whether they come in
   the same batch or another, so the result doesn't depend on the batching;
3. lands the records of the pages that the completed crawls use, as one table with all
   keys and as one flat table per feed.

Everything is written under the batch's number, so a batch that runs again after a stop replaces
its own output and lands nothing twice.
"""

from __future__ import annotations

from bisect import bisect_left

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.plans.merge import FactMerger
from stayflow.schemas import INTAKE_TEXT_COLUMNS, OUTCOME_TEXT_COLUMNS
from stayflow.session import join_path, ship_library
from stayflow.sources import pages as page_source
from stayflow.streaming.common import BATCH, append_batch, foreach_batch, read_appended

PAGE_COLUMNS = ("page_id", "crawl_id", "endpoint_id", "page_offset", "page_limit", "requested_at")
USED_SCHEMA = "crawl_id long, endpoint_id long, page_id long, page_offset long, page_batch long, completed_by long"
RECORD_SCHEMA = ("feed string, crawl_id long, page_offset long, position int, source_seq long, "
                 "fields map<string,string>, completed_by long")
#: The columns of each feed's flat table; other keys of a record are only in the common table.
FEED_COLUMNS = {"intakes": INTAKE_TEXT_COLUMNS, "outcomes": OUTCOME_TEXT_COLUMNS}


def completing_pages(responses: pd.DataFrame) -> pd.DataFrame:
    """The pages of one crawl that count when it first is complete; none if it never is.

    ``chain`` holds the offsets followed so far. A response only matters where the chain ends or, as a second answer,
    within it; following then goes on from there.
    """
    names = [c.split()[0] for c in USED_SCHEMA.split(", ")]
    at, chain, end = {}, [], 0
    for r in responses.sort_values(["requested_at", "page_id"]).itertuples(index=False):
        at[r.page_offset] = r
        place = bisect_left(chain, r.page_offset)
        if r.page_offset != end and (place == len(chain) or chain[place] != r.page_offset):
            continue
        del chain[place:]
        end = r.page_offset
        while end in at:
            page = at[end]
            chain.append(end)
            if page.n_records < page.page_limit or not page.n_records:
                used = [at[offset] for offset in chain]
                return pd.DataFrame([(p.crawl_id, p.endpoint_id, p.page_id, p.page_offset, p.page_batch, r.page_id) for p in used], columns=names)
            end += page.n_records
    return pd.DataFrame([], columns=names)


class PageIngest:
    """Crawls landed under ``folder``, batch by batch."""

    def __init__(self, spark: SparkSession, endpoints: DataFrame, folder: str):
        self.spark = spark
        self.endpoints = endpoints.select("endpoint_id", "feed")
        self.archive, self.meta, self.used, self.landed, self.feeds = (
            join_path(folder, name) for name in ("archive", "page_metadata", "used_pages", "records", "feeds"))
        ship_library(spark)

    def process(self, batch: DataFrame, batch_id: int) -> bool:
        """Take in one batch of responses; returns whether a crawl landed."""
        append_batch(batch.select(*PAGE_COLUMNS, "http_status", "body"), self.archive, batch_id)
        responses = self._batch(self.archive, batch_id).where(F.col("http_status") == page_source.OK)
        append_batch(responses.select(*PAGE_COLUMNS, F.coalesce(F.json_array_length("body"), F.lit(0)).alias("n_records"),
                                      F.lit(batch_id).cast("long").alias("page_batch")), self.meta, batch_id)
        touched = self._batch(self.meta, batch_id).select("crawl_id").distinct()
        landed = read_appended(self.spark, self.used, USED_SCHEMA, before=batch_id).select("crawl_id").distinct()
        still_open = self.spark.read.parquet(self.meta).where(F.col(BATCH) <= batch_id).drop(BATCH).join(
            touched, "crawl_id", "left_semi").join(landed, "crawl_id", "left_anti")
        append_batch(still_open.groupBy("crawl_id").applyInPandas(completing_pages, USED_SCHEMA), self.used, batch_id)
        used = self._batch(self.used, batch_id)
        batches = [r["page_batch"] for r in used.select("page_batch").distinct().collect()]
        self._land(used, batches, batch_id)
        return bool(batches)

    def _batch(self, path: str, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(join_path(path, f"{BATCH}={batch_id}"))

    def _land(self, used: DataFrame, batches: list[int], batch_id: int) -> None:
        bodies = self.spark.read.parquet(self.archive).where(F.col(BATCH).isin(batches))
        records = page_source.page_records(bodies).join(used, "page_id").join(self.endpoints, "endpoint_id", "left").select(
            "feed", "crawl_id", "page_offset", "position", (F.col("page_offset") + F.col("position")).alias("source_seq"),
            "fields", "completed_by")
        append_batch(records, self.landed, batch_id)
        for feed in FEED_COLUMNS:
            append_batch(self.feed_rows(feed, batch_id), join_path(self.feeds, feed), batch_id)

    def feed_rows(self, feed: str, batch_id: int) -> DataFrame:
        """The raw rows of a feed that a batch landed."""
        rows = self._batch(self.landed, batch_id).where(F.col("feed") == feed)
        return page_source.flatten_feed(rows, list(FEED_COLUMNS[feed]))

    def records(self) -> DataFrame:
        """All records landed so far; ``completed_by`` is the page that completed their crawl."""
        return read_appended(self.spark, self.landed, RECORD_SCHEMA)


def run_page_ingest(spark: SparkSession, stream: DataFrame, endpoints: DataFrame, out_dir: str) -> DataFrame:
    """Take in all responses that have arrived, and return all records landed so far."""
    ingest = PageIngest(spark, endpoints, out_dir)
    foreach_batch(stream, ingest.process, join_path(out_dir, "_checkpoint"))
    return ingest.records()


def run_api_to_fact(spark: SparkSession, stream: DataFrame, endpoints: DataFrame, out_dir: str) -> DataFrame:
    """From API responses to the fact table in one job, and return the table as it is after all that have arrived.

    Each batch's landed records are one delivery to the fact table. The stream's checkpoint is the only progress
    record: a batch stopped half-way runs again whole, lands the same records and is merged once. Of an
    animal's events at equal times, the one of the later crawl counts.
    """
    ingest, merger = PageIngest(spark, endpoints, join_path(out_dir, "pages")), FactMerger(spark, join_path(out_dir, "fact"))

    def process(batch: DataFrame, batch_id: int) -> None:
        if ingest.process(batch, batch_id):
            merger.apply(batch_id, *(ingest.feed_rows(feed, batch_id).withColumn("source_seq", F.struct("crawl_id", "source_seq"))
                                     for feed in FEED_COLUMNS))

    foreach_batch(stream, process, join_path(out_dir, "_checkpoint"))
    return merger.current()
