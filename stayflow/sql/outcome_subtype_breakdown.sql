-- outcome_subtype_breakdown
SELECT outcome_category, outcome_subtype, CAST(count(*) AS BIGINT) AS outcome_count,
  round(100.0 * count(*) / sum(count(*)) OVER (PARTITION BY outcome_category), 1) AS pct_of_category
FROM fact_animal GROUP BY outcome_category, outcome_subtype
