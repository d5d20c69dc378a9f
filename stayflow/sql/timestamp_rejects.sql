-- timestamp_rejects
SELECT 'intake' AS feed, r.source_seq, r.animal_id, r.datetime
FROM intake_records r JOIN (SELECT source_seq FROM intake_records_t WHERE event_time IS NULL GROUP BY 1) b USING (source_seq)
UNION ALL
SELECT 'outcome', r.source_seq, r.animal_id, r.datetime
FROM outcome_records r JOIN (SELECT source_seq FROM outcome_records_t WHERE event_time IS NULL GROUP BY 1) b USING (source_seq)
