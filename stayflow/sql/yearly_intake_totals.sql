-- yearly_intake_totals
SELECT year, animal_type, CAST(sum(intake_count) AS BIGINT) AS intake_count,
  round(100.0 * sum(intake_count) / sum(sum(intake_count)) OVER (PARTITION BY year), 1) AS pct_of_year
FROM agg_monthly_intake GROUP BY year, animal_type
