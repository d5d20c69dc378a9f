"""Crawls followed range by range, against a plain walk from offset 0."""

from __future__ import annotations

import random

import pytest

from stayflow.sources.crawl_chains import used_pages
from stayflow.sources.pages import crawl_ends

SCHEMA = "crawl_id long, page_offset long, page_limit int, page_id long, n_records int"


def made_up_crawls():
    """Crawls of up to 400 pages of 5 records, some with missing pages, overfull pages or answers at other offsets."""
    rng, rows = random.Random(3), []
    for crawl, length in enumerate([0, 1, 2, 3, 7, 20, 33, 64, 150, 400]):
        pages, offset = {}, 0
        for _ in range(length):
            pages[offset] = rng.choice([5, 5, 5, 5, 6])
            offset += pages[offset]
        pages[offset] = rng.choice([0, 3])
        for _ in range(length // 3):
            pages.setdefault(rng.randrange(offset + 9), rng.choice([0, 2, 5, 5, 5]))
        for gone in ([], [0], [rng.choice(sorted(pages))]):
            number = 10 * crawl + len(gone) + (gone == [0])
            rows += [(number, at, 5, len(rows) + i, n) for i, (at, n) in enumerate(pages.items()) if at not in gone]
    return rows


def walked(rows, cap):
    crawls, used, ends = {}, set(), set()
    for crawl, offset, _, page, n in rows:
        crawls.setdefault(crawl, {})[offset] = (page, n)
    for crawl, pages in crawls.items():
        offset, ended, count = 0, None, 0
        while offset in pages and not ended:
            page, n = pages[offset]
            used.add((crawl, page))
            offset, count = offset + n, count + 1
            ended = "empty" if n == 0 else "short" if n < 5 else "cap" if cap and offset >= cap else None
        if count:
            ends.add((crawl, ended is not None, None if ended else offset, ended, offset, count))
    return used, ends


@pytest.mark.parametrize(("span", "cap"), [(40, None), (1_000_000, 300)])
def test_every_crawl_is_followed_to_its_end(spark, span, cap):
    rows = made_up_crawls()
    got = used_pages(spark.createDataFrame(rows, SCHEMA), cap, span)
    used, ends = walked(rows, cap)
    listed = [(r.crawl_id, r.page_id) for r in got.collect()]
    assert len(listed) == len(used) and set(listed) == used
    assert set(map(tuple, crawl_ends(got).collect())) == ends


def test_no_responses(spark):
    assert used_pages(spark.createDataFrame([], SCHEMA)).count() == 0
