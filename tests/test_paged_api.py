"""The paged API source, driven offline by the file fetcher."""

from __future__ import annotations

import json
import os

from stayflow.sources.paged_api import FETCHERS, PagedApiReader, count_pages, plan_ranges, read_feed


def _pages(folder, records, limit):
    os.makedirs(folder, exist_ok=True)
    for offset in range(0, len(records) + 1, limit):
        with open(os.path.join(folder, f"{offset}.json"), "w") as fh:
            json.dump(records[offset:offset + limit], fh)


def test_ranges_share_the_known_pages():
    assert plan_ranges(5, None, 7, 1) == [(0, 10)]
    assert plan_ranges(5, 12, 0, 3) == [(0, 5), (5, 10), (10, None)]
    assert plan_ranges(5, 12, 7, 8) == [(0, 5), (5, 10)]
    assert plan_ranges(5, None, 0, 8) == [(0, None)] == plan_ranges(5, 0, 0, 8)


def test_short_pages_and_late_records_leave_no_gap(monkeypatch):
    feed = [{"k": str(i)} for i in range(14)]

    def serve(url, limit, offset, order, timeout):
        return feed[offset:offset + (limit - 1 if offset == 0 else limit)]

    monkeypatch.setitem(FETCHERS, "files", serve)
    for options in ({"total_records": "12"}, {}, {"max_records": "0"}):
        reader = PagedApiReader({"url": "", "page_limit": "3", "pause": "0", "fetcher": "files", **options})
        rows = [row for part in reader.partitions() for row in reader.read(part)]
        assert rows == [(i, {"k": str(i)}) for i in range(14)]


def test_reads_every_record_once_across_partitions(spark, scratch):
    records = [{"animal_id": f"A{i:03d}", "n": i, "gone": None} for i in range(12)]
    folder = os.path.join(scratch, "feed")
    _pages(folder, records, 5)
    df = read_feed(spark, folder, fetcher="files", page_limit=5, total_records=12,
                   max_concurrency=3, pause=0)
    rows = sorted(df.collect(), key=lambda r: r.source_seq)
    assert [r.source_seq for r in rows] == list(range(12))
    assert rows[3].fields == {"animal_id": "A003", "n": "3"}


def test_cap_returns_whole_pages(spark, scratch):
    records = [{"k": str(i)} for i in range(12)]
    folder = os.path.join(scratch, "capped")
    _pages(folder, records, 5)
    df = read_feed(spark, folder, fetcher="files", page_limit=5, max_records=7, pause=0)
    assert df.count() == 10


def test_the_end_of_a_feed_is_found_in_few_looks():
    for pages in [*range(40), 1_000_000]:
        looks = []
        assert count_pages(lambda page: looks.append(page) or page < pages) == pages
        assert len(looks) <= 2 * pages.bit_length() + 1


def test_a_feed_of_unknown_length_is_shared_among_tasks(spark, scratch):
    """Short pages in the middle of the landed files leave no gap either."""
    folder = os.path.join(scratch, "unknown")
    os.makedirs(folder)
    for start, end in [(0, 5), (5, 8), (8, 13), (13, 18), (18, 21), (21, 21)]:
        with open(os.path.join(folder, f"{start}.json"), "w") as fh:
            json.dump([{"k": str(i)} for i in range(start, end)], fh)
    feed = read_feed(spark, folder, fetcher="files", page_limit=5, max_concurrency=4, pause=0)
    assert sorted((r.source_seq, r.fields["k"]) for r in feed.collect()) == [(i, str(i)) for i in range(21)]
    assert feed.rdd.getNumPartitions() > 1
