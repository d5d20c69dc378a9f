"""Crawl walking and record decoding, checked against a plain-Python walk."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest

from stayflow import jobs


def _python_landing(data_dir):
    pages = pd.read_parquet(os.path.join(data_dir, "api_pages.parquet"))
    ends = pd.read_parquet(os.path.join(data_dir, "endpoints.parquet")).set_index("endpoint_id")["feed"]
    out = set()
    for crawl, grp in pages.groupby("crawl_id"):
        ok = grp[grp.http_status == 200].sort_values(["requested_at", "page_id"])
        latest = {int(r.page_offset): r for r in ok.itertuples()}
        offset, used, complete = 0, [], True
        while True:
            r = latest.get(offset)
            if r is None:
                complete = False
                break
            records = json.loads(r.body)
            used.append((offset, records))
            if len(records) < r.page_limit:
                break
            offset += len(records)
        if complete:
            feed = ends[int(grp.endpoint_id.iloc[0])]
            for off, records in used:
                for pos, rec in enumerate(records):
                    if isinstance(rec, dict):
                        fields = tuple(sorted((k, v if isinstance(v, str) else json.dumps(v))
                                              for k, v in rec.items() if v is not None))
                        out.add((feed, int(crawl), off, pos, off + pos, fields))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_landed_records_match_python_walk(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {(r.feed, r.crawl_id, r.page_offset, r.position, r.source_seq, tuple(sorted(r.fields.items())))
           for r in jobs.ingest_feed_pages(spark, data_dir).collect()}
    assert got == _python_landing(data_dir)


def _landed_set(df):
    return sorted((r.feed, r.crawl_id, r.page_offset, r.position, r.source_seq,
                   tuple(sorted(r.fields.items()))) for r in df.collect())


def test_stream_ingest_equals_batch_ingest(spark, sf001):
    assert _landed_set(jobs.stream_page_ingest(spark, sf001)) == _landed_set(jobs.ingest_feed_pages(spark, sf001))


def test_crawl_audit_counts(spark, sf001):
    pages = pd.read_parquet(os.path.join(sf001, "api_pages.parquet"))
    audit = {r.crawl_id: r for r in jobs.crawl_audit(spark, sf001).collect()}
    for crawl, grp in pages.groupby("crawl_id"):
        row = audit[int(crawl)]
        assert row.requests == len(grp)
        assert row.failed_requests == int((grp.http_status.fillna(0) != 200).sum())
        ok = grp[grp.http_status == 200]
        assert row.records_received == sum(len(json.loads(b)) for b in ok.body)


def test_cap_rounds_up_to_whole_page(spark, sf001):
    capped = {r.crawl_id: r for r in jobs.paged_feed_scan_capped(spark, sf001, 700).collect()}
    full = {r.crawl_id: r for r in jobs.paged_feed_scan_capped(spark, sf001).collect()}
    for crawl, row in capped.items():
        if row.ended_by == "cap":
            assert row.records == 1000 and row.pages == 2
        else:
            assert row.records == full[crawl].records


def test_land_crawled_feeds_writes_flat_tables(spark, sf001, scratch):
    from stayflow.sources import feeds, pages
    paths = pages.land_crawled_feeds(feeds.read_api_pages(spark, sf001), feeds.read_endpoints(spark, sf001), scratch)
    intakes = spark.read.parquet(paths["intakes"])
    assert {"animal_id", "datetime", "source_seq", "crawl_id"} <= set(intakes.columns)
    landed = jobs.ingest_feed_pages(spark, sf001)
    assert intakes.count() + spark.read.parquet(paths["outcomes"]).count() == landed.count()


def test_landed_incomplete_crawls_match_audit(spark, odd, scratch):
    from stayflow.sources import feeds, pages
    paths = pages.land_crawled_feeds(feeds.read_api_pages(spark, odd), feeds.read_endpoints(spark, odd), scratch)
    listed = {r.crawl_id for r in spark.read.parquet(paths["incomplete_crawls"]).collect()}
    audit = {r.crawl_id for r in jobs.crawl_audit(spark, odd).collect() if not r.complete}
    assert listed == audit


def test_values_keep_their_text_and_only_objects_are_records(spark):
    from stayflow.sources.pages import page_records
    # Made-up bodies with every kind of element and value.
    body = (r'[{"a": 1.10, "b": 1e5, "c": -0, "d": true, "e": null, "f": "1.10", "g": "say \"7\" {8}"}, "{\"a\": 1}", "text", 12.50,'
            r' null, [{"a": 1}], {"{k": "{\"n\": 2.0}", "at": {"lat": 30.10, "names": ["x 1", "{y"]}, "s": " \\ 5", "1": ""}, {}]')
    rows = [(1, 200, body), (2, 200, '{"a": 1}'), (3, 200, "[]"), (4, 500, body), (5, 200, None), (6, 200, "not json 5")]
    rows.append((7, 200, json.dumps([{"long": "word " * 100_000, "n": 1}] + [{"k": str(i)} for i in range(20_000)])))
    got = {(r.page_id, r.position): (r.n_keys, r.fields)
           for r in page_records(spark.createDataFrame(rows, "page_id long, http_status int, body string")).collect()}
    assert {k: v for k, v in got.items() if k[0] < 7} == {
        (1, 0): (7, {"a": "1.10", "b": "1e5", "c": "-0", "d": "true", "f": "1.10", "g": 'say "7" {8}'}),
        (1, 6): (4, {"{k": '{"n": 2.0}', "at": '{"lat":30.10,"names":["x 1","{y"]}', "s": " \\ 5", "1": ""}),
        (1, 7): (0, {})}
    assert len(got) == 3 + 20_001 and got[7, 0] == (2, {"long": "word " * 100_000, "n": "1"})
