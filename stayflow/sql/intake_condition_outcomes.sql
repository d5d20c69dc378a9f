-- intake_condition_outcomes
SELECT intake_condition, outcome_category, CAST(count(*) AS BIGINT) AS outcome_count,
  round(100.0 * count(*) / sum(count(*)) OVER (PARTITION BY intake_condition), 1) AS pct_of_condition
FROM fact_animal GROUP BY intake_condition, outcome_category
