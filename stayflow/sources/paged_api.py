"""A Spark data source that pages a JSON API in parallel from executors.

``spark.read.format("paged_json_api")`` plans the offsets of a feed up front
(``$offset`` steps of ``page_limit`` up to ``total_records``, or to
``max_records`` rounded up to a whole page) and hands contiguous offset
ranges to executors as input partitions. Without either, a few requests for
single records find out how long the feed is. Each task requests its pages in
order, pausing between requests; an HTTP error fails the task and Spark's
task retry requests it again. Rows are ``source_seq`` (offset plus position)
and ``fields``, the record's keys and text values.

The number of partitions bounds the number of concurrent requests
(``max_concurrency``). Land the result once: each action over the
DataFrame would page the API again, and a live feed can move between runs.

Options: ``url`` (resource URL), ``page_limit`` (default 5000), ``order``
(default ``:id``), ``total_records`` or ``max_records``, ``timeout``
(seconds, default 30), ``pause`` (seconds between requests, default 0.2),
``max_concurrency`` (default 8) and ``fetcher``: ``http`` (default) or
``files``, which serves any offset from ``<url>/<offset>.json`` files, for
replaying landed pages without a network.
"""

from __future__ import annotations

import json
import os
import time
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "source_seq long, fields map<string,string>"


class OffsetRange(InputPartition):
    """Records from ``start`` up to ``end``; without an end, up to the end of the feed."""

    def __init__(self, start: int, end: int | None):
        super().__init__((start, end))
        self.start = start
        self.end = end


def _text(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return json.dumps(value)


def fetch_http(url: str, limit: int, offset: int, order: str, timeout: float) -> list:
    query = urllib.parse.urlencode({"$limit": limit, "$offset": offset, "$order": order})
    with urllib.request.urlopen(f"{url}?{query}", timeout=timeout) as response:
        return json.loads(response.read().decode("utf-8"))


def fetch_files(url: str, limit: int, offset: int, order: str, timeout: float) -> list:
    start = offset
    if not os.path.exists(os.path.join(url, f"{offset}.json")):
        starts = (int(name.removesuffix(".json")) for name in os.listdir(url) if name.endswith(".json"))
        start = max((at for at in starts if at < offset), default=None)
        if start is None:
            return []
    with open(os.path.join(url, f"{start}.json"), encoding="utf-8") as fh:
        return json.load(fh)[offset - start:][:limit]


FETCHERS = {"http": fetch_http, "files": fetch_files}


def count_pages(holds_records: Callable[[int], bool]) -> int:
    """The number of pages of a feed: page numbers double until one is past the end, then the gap is halved."""
    last, beyond = -1, 0
    while holds_records(beyond):
        last, beyond = beyond, 2 * beyond + 1
    while beyond - last > 1:
        middle = (last + beyond) // 2
        last, beyond = (middle, beyond) if holds_records(middle) else (last, middle)
    return beyond


def plan_ranges(page_limit: int, total: int | None, cap: int, concurrency: int) -> list[tuple[int, int | None]]:
    """Ranges of whole pages to read in parallel.

    A total only says how to share the work: the last range goes on to the
    feed's end, so records that came after the total was taken are read too. A cap stops at the end of the page that reaches it.
    """
    stop = -(-cap // page_limit) * page_limit if cap else None
    known = min((x for x in (total, stop) if x is not None), default=0)
    pages = -(-known // page_limit)
    size = max(1, -(-pages // max(1, concurrency))) * page_limit
    starts = list(range(0, known, size)) or [0]
    return list(zip(starts, [*starts[1:], stop], strict=True))


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.url = options["url"]
        self.limit = int(options.get("page_limit", 5000))
        self.order = options.get("order", ":id")
        self.timeout = float(options.get("timeout", 30))
        self.pause = float(options.get("pause", 0.2))
        self.concurrency = int(options.get("max_concurrency", 8))
        self.fetcher = options.get("fetcher", "http")
        self.total = int(options.get("total_records") or 0)
        self.cap = int(options.get("max_records") or 0)

    def holds_records(self, page: int) -> bool:
        if page and self.pause:
            time.sleep(self.pause)
        return bool(FETCHERS[self.fetcher](self.url, 1, page * self.limit, self.order, self.timeout))

    def partitions(self) -> list[InputPartition]:
        total = self.total or (None if self.cap else count_pages(self.holds_records) * self.limit)
        return [OffsetRange(start, end) for start, end in plan_ranges(self.limit, total, self.cap, self.concurrency)]

    def read(self, partition: OffsetRange) -> Iterator[tuple]:
        """Page on from the last record received, so a short page leaves no gap; only an empty page ends a feed."""
        fetch, offset = FETCHERS[self.fetcher], partition.start
        while partition.end is None or offset < partition.end:
            if offset > partition.start and self.pause:
                time.sleep(self.pause)
            page = fetch(self.url, self.limit, offset, self.order, self.timeout)
            if not page:
                break
            if partition.end is not None:
                page = page[:partition.end - offset]
            for position, record in enumerate(page):
                if isinstance(record, dict):
                    fields = {k: _text(v) for k, v in record.items() if v is not None}
                    yield (offset + position, fields)
            offset += len(page)


class PagedApiDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "paged_json_api"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedApiReader(self.options)


def register(spark) -> None:
    from stayflow.session import ship_library

    ship_library(spark)
    spark.dataSource.register(PagedApiDataSource)


def read_feed(spark, url: str, **options):
    """Page one feed; returns (source_seq, fields) rows."""
    register(spark)
    reader = spark.read.format("paged_json_api").option("url", url)
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()


def land_feeds(spark, base_url: str, endpoints, out_dir: str, **options) -> dict[str, str]:
    """Page every endpoint of the configuration and land each feed once, flat.

    ``endpoints`` is the endpoint table (feed, resource, page_limit,
    order_by); it is a handful of rows, so it is read on the driver.
    """
    from pyspark.sql import functions as F

    from stayflow.session import join_path
    from stayflow.sources.pages import record_keys
    landed = {}
    for row in endpoints.collect():
        df = read_feed(spark, base_url.rstrip("/") + row.resource, page_limit=row.page_limit,
                       order=row.order_by, **options)
        path = join_path(out_dir, row.feed)
        staged = join_path(out_dir, f"_{row.feed}_records")
        df.write.mode("overwrite").parquet(staged)
        records = spark.read.parquet(staged)
        keys = record_keys(records)
        flat = records.select(*[F.col("fields").getItem(k).alias(k) for k in keys], "source_seq")
        flat.write.mode("overwrite").parquet(path)
        landed[row.feed] = path
    return landed
