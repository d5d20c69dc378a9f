-- monthly_intake_rolling
SELECT year, month, animal_type, intake_count,
  CAST(sum(intake_count) OVER (PARTITION BY animal_type ORDER BY year, month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_3mo_avg
FROM agg_monthly_intake WHERE year >= 2018
