,
records AS (
  SELECT 'intake' AS feed, source_seq, count(*) AS copies, any_value(r.animal_id) AS animal_id FROM intake_records r GROUP BY source_seq
  UNION ALL
  SELECT 'outcome', source_seq, count(*), any_value(r.animal_id) FROM outcome_records r GROUP BY source_seq
),
timed AS (
  SELECT DISTINCT 'intake' AS feed, source_seq, animal_id AS id FROM clean_intakes
  UNION ALL
  SELECT DISTINCT 'outcome', source_seq, animal_id FROM clean_outcomes
),
last_in AS (
  SELECT animal_id, arg_max(source_seq, (intake_datetime, source_seq)) AS seq, max(intake_datetime) AS at
  FROM clean_intakes WHERE animal_id IS NOT NULL GROUP BY ALL
),
last_out AS (
  SELECT animal_id, arg_max(source_seq, (outcome_datetime, source_seq)) AS seq, max(outcome_datetime) AS at
  FROM clean_outcomes WHERE animal_id IS NOT NULL GROUP BY ALL
),
joined AS (
  SELECT r.*, t.source_seq IS NOT NULL AS valid, t.id, CASE WHEN r.feed = 'intake' THEN i.seq ELSE o.seq END AS own,
    CASE WHEN r.feed = 'intake' THEN o.seq ELSE i.seq END AS other, o.at < i.at AS negative
  FROM records r LEFT JOIN timed t ON t.feed = r.feed AND t.source_seq = r.source_seq
  LEFT JOIN last_in i ON i.animal_id = t.id LEFT JOIN last_out o ON o.animal_id = t.id
),
fates AS (
  SELECT *, CASE WHEN NOT valid THEN 'invalid_time' WHEN id IS NULL THEN 'no_id' WHEN source_seq <> own THEN 'superseded'
    WHEN other IS NULL THEN 'no_partner' WHEN negative THEN 'negative_stay' ELSE 'in_fact' END AS fate
  FROM joined
)
SELECT feed, source_seq, animal_id, copies, fate,
  CASE WHEN fate = 'superseded' THEN own WHEN fate IN ('negative_stay', 'in_fact') THEN other END AS related_seq
FROM fates
