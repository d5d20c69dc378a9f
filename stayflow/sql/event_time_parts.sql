-- event_time_parts
SELECT 'intake' AS feed, source_seq, animal_id, event_time, CAST(event_time AS DATE) AS event_date,
  CAST(year(event_time) AS INTEGER) AS event_year, CAST(month(event_time) AS INTEGER) AS event_month,
  dayname(event_time) AS event_dow, CASE WHEN month(event_time) IN (12, 1, 2) THEN 'Winter' WHEN month(event_time) IN (3, 4, 5) THEN 'Spring' WHEN month(event_time) IN (6, 7, 8) THEN 'Summer' WHEN month(event_time) IN (9, 10, 11) THEN 'Fall' END AS season
FROM intake_records_t WHERE event_time IS NOT NULL
UNION ALL
SELECT 'outcome', source_seq, animal_id, event_time, CAST(event_time AS DATE),
  CAST(year(event_time) AS INTEGER), CAST(month(event_time) AS INTEGER), dayname(event_time), CASE WHEN month(event_time) IN (12, 1, 2) THEN 'Winter' WHEN month(event_time) IN (3, 4, 5) THEN 'Spring' WHEN month(event_time) IN (6, 7, 8) THEN 'Summer' WHEN month(event_time) IN (9, 10, 11) THEN 'Fall' END
FROM outcome_records_t WHERE event_time IS NOT NULL
