-- monthly_intake_trend
SELECT year, month, animal_type, intake_count FROM agg_monthly_intake WHERE year >= 2018
