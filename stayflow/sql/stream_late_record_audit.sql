-- stream_late_record_audit
SELECT 'intake' AS feed, source_seq, animal_id, event_time,
  CAST(((epoch_us(max_before) - epoch_us(event_time)) - (((epoch_us(max_before) - epoch_us(event_time)) % 86400000000) + 86400000000) % 86400000000) // 86400000000 AS INTEGER) AS lag_days
FROM (
  SELECT *, max(event_time) OVER (ORDER BY source_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM (SELECT DISTINCT ON (source_seq) source_seq, animal_id, event_time FROM intake_records_t WHERE event_time IS NOT NULL ORDER BY source_seq))
WHERE event_time < max_before - INTERVAL 30 DAY
UNION ALL
SELECT 'outcome' AS feed, source_seq, animal_id, event_time,
  CAST(((epoch_us(max_before) - epoch_us(event_time)) - (((epoch_us(max_before) - epoch_us(event_time)) % 86400000000) + 86400000000) % 86400000000) // 86400000000 AS INTEGER) AS lag_days
FROM (
  SELECT *, max(event_time) OVER (ORDER BY source_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM (SELECT DISTINCT ON (source_seq) source_seq, animal_id, event_time FROM outcome_records_t WHERE event_time IS NOT NULL ORDER BY source_seq))
WHERE event_time < max_before - INTERVAL 30 DAY
