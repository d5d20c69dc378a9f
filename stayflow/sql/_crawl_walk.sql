-- Shared crawl walk over the page table (DuckDB): the latest status-200
-- response per crawl and offset, followed from offset 0.
WITH RECURSIVE
responses AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT crawl_id, endpoint_id, page_offset, page_limit, page_id, body,
      CAST(coalesce(json_array_length(body), 0) AS BIGINT) AS n,
      row_number() OVER (PARTITION BY crawl_id, page_offset ORDER BY requested_at DESC, page_id DESC) AS rn
    FROM api_pages WHERE http_status = 200) WHERE rn = 1
),
walk(crawl_id, page_offset, n, page_limit, page_id, step) AS (
  SELECT crawl_id, page_offset, n, page_limit, page_id, 0 FROM responses WHERE page_offset = 0
  UNION ALL
  SELECT r.crawl_id, r.page_offset, r.n, r.page_limit, r.page_id, w.step + 1
  FROM walk w JOIN responses r ON r.crawl_id = w.crawl_id AND r.page_offset = w.page_offset + w.n
  WHERE w.n >= w.page_limit
),
crawl_end AS (
  SELECT crawl_id, arg_max(n, step) AS last_n, arg_max(page_limit, step) AS last_limit,
    sum(n) AS records, count(*) AS pages
  FROM walk GROUP BY crawl_id
),
crawl_state AS (
  SELECT c.crawl_id, coalesce(e.last_n < e.last_limit, false) AS complete, e.last_n, e.records, e.pages
  FROM (SELECT DISTINCT crawl_id FROM api_pages) c LEFT JOIN crawl_end e USING (crawl_id)
)
