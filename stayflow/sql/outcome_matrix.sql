-- outcome_matrix
SELECT t.animal_type, c.outcome_category, CAST(coalesce(d.outcome_count, 0) AS BIGINT) AS outcome_count, c.column_rank
FROM (SELECT DISTINCT animal_type FROM (SELECT animal_type, outcome_category, outcome_count,
  round(100.0 * outcome_count / sum(outcome_count) OVER (PARTITION BY animal_type), 1) AS pct_of_type
FROM agg_outcome_summary) WHERE animal_type IN ('Dog', 'Cat')) t
CROSS JOIN (
  SELECT outcome_category, CAST(row_number() OVER (ORDER BY sum(outcome_count) DESC, outcome_category) AS INTEGER) AS column_rank
  FROM agg_outcome_summary WHERE animal_type IN ('Dog', 'Cat') GROUP BY outcome_category) c
LEFT JOIN agg_outcome_summary d ON d.animal_type = t.animal_type AND d.outcome_category = c.outcome_category
