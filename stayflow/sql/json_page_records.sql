-- json_page_records
-- standalone: reads the raw tables directly
SELECT page_id, CAST(i - 1 AS INTEGER) AS position, CAST(len(json_keys(e)) AS INTEGER) AS n_keys,
  map_from_entries(list_filter(
    list_transform(json_keys(e), lambda k: {'k': k, 'v': json_extract_string(e, '$."' || k || '"')}),
    lambda x: x.v IS NOT NULL)) AS fields
FROM (
  SELECT page_id, generate_subscripts(els, 1) AS i, unnest(els) AS e
  FROM (
    SELECT page_id, json_extract(body, '$[*]') AS els FROM api_pages
    WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'))
WHERE json_type(e) = 'OBJECT'
