-- mart_row_counts
SELECT 'raw_intakes' AS stage, CAST(count(*) AS BIGINT) AS rows FROM intake_records
UNION ALL SELECT 'raw_outcomes', count(*) FROM outcome_records
UNION ALL SELECT 'clean_intakes', count(*) FROM clean_intakes
UNION ALL SELECT 'clean_outcomes', count(*) FROM clean_outcomes
UNION ALL SELECT 'paired', count(*) FROM paired
UNION ALL SELECT 'fact_animal', count(*) FROM fact_animal
UNION ALL SELECT 'agg_monthly_intake', count(*) FROM agg_monthly_intake
UNION ALL SELECT 'agg_outcome_summary', count(*) FROM agg_outcome_summary
