-- paged_feed_scan_capped (no cap: the default)
SELECT s.crawl_id, ep.feed, CAST(s.records AS BIGINT) AS records, CAST(s.pages AS INTEGER) AS pages,
  CASE WHEN s.last_n = 0 THEN 'empty' ELSE 'short' END AS ended_by
FROM crawl_state s
JOIN (SELECT DISTINCT crawl_id, endpoint_id FROM api_pages) c USING (crawl_id)
LEFT JOIN endpoints ep USING (endpoint_id)
WHERE s.complete
