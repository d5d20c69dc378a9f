-- outcome_distribution
SELECT animal_type, outcome_category, outcome_count,
  round(100.0 * outcome_count / sum(outcome_count) OVER (PARTITION BY animal_type), 1) AS pct_of_type
FROM agg_outcome_summary
