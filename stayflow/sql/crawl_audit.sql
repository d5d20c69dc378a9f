-- crawl_audit
SELECT a.crawl_id, a.endpoint_id, ep.feed, a.requests, a.failed_requests, a.records_received,
  a.first_request, a.last_request, s.complete
FROM (
  SELECT crawl_id, first(endpoint_id) AS endpoint_id, CAST(count(*) AS BIGINT) AS requests,
    CAST(count_if(http_status IS NULL OR http_status <> 200) AS BIGINT) AS failed_requests,
    CAST(coalesce(sum(CASE WHEN http_status = 200 THEN coalesce(json_array_length(body), 0) ELSE 0 END), 0) AS BIGINT) AS records_received,
    min(requested_at) AS first_request, max(requested_at) AS last_request
  FROM api_pages GROUP BY crawl_id) a
JOIN crawl_state s USING (crawl_id)
LEFT JOIN endpoints ep USING (endpoint_id)
