-- ingest_feed_pages
, used AS (
  SELECT w.crawl_id, w.page_offset, w.page_id FROM walk w JOIN crawl_state s USING (crawl_id) WHERE s.complete
),
elements AS (
  SELECT u.crawl_id, u.page_offset, p.endpoint_id, generate_subscripts(json_extract(p.body, '$[*]'), 1) AS i,
    unnest(json_extract(p.body, '$[*]')) AS e
  FROM used u JOIN api_pages p USING (page_id)
)
SELECT ep.feed, crawl_id, page_offset, CAST(i - 1 AS INTEGER) AS position, page_offset + i - 1 AS source_seq,
  map_from_entries(list_filter(
    list_transform(json_keys(e), lambda k: {'k': k, 'v': json_extract_string(e, '$."' || k || '"')}),
    lambda x: x.v IS NOT NULL)) AS fields
FROM elements JOIN endpoints ep USING (endpoint_id)
WHERE json_type(e) = 'OBJECT'
