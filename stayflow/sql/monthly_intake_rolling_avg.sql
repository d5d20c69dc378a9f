-- monthly_intake_rolling_avg
SELECT year, month, animal_type, intake_count,
  avg(intake_count) OVER (PARTITION BY animal_type ORDER BY year, month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_avg
FROM agg_monthly_intake WHERE year >= 2018
