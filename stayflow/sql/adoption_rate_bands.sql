-- adoption_rate_bands
SELECT *, adoption_rate_pct < 50 AS below_half FROM (
SELECT primary_breed, CAST(count(*) AS BIGINT) AS total,
  CAST(count_if(outcome_category = 'Adoption') AS BIGINT) AS adoptions,
  round(100.0 * count_if(outcome_category = 'Adoption') / count(*), 1) AS adoption_rate_pct
FROM fact_animal WHERE animal_type = 'Dog' AND primary_breed IS NOT NULL AND primary_breed NOT IN ('Unknown', '')
GROUP BY primary_breed HAVING count(*) >= 100
ORDER BY adoption_rate_pct DESC, primary_breed LIMIT 15)
