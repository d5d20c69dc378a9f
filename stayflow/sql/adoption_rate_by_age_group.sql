-- adoption_rate_by_age_group
SELECT age_group, animal_type, CAST(count(*) AS BIGINT) AS total,
  CAST(count_if(outcome_category = 'Adoption') AS BIGINT) AS adoptions, round(100.0 * count_if(outcome_category = 'Adoption') / count(*), 1) AS adoption_rate_pct
FROM fact_animal WHERE animal_type IN ('Dog', 'Cat') GROUP BY ALL
