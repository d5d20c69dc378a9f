-- live_outcome_rate_by_month
SELECT outcome_year AS year, outcome_month AS month, animal_type, CAST(count(*) AS BIGINT) AS total_outcomes,
  CAST(sum(is_live_outcome) AS BIGINT) AS live_outcomes, round(100.0 * sum(is_live_outcome) / count(*), 1) AS live_outcome_rate_pct
FROM fact_animal WHERE animal_type IS NOT NULL AND outcome_year IS NOT NULL GROUP BY ALL
