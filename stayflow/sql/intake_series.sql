-- intake_series
SELECT animal_type, make_date(year, month, 1) AS month_start, intake_count
FROM agg_monthly_intake WHERE year >= 2018 AND animal_type IN ('Dog', 'Cat')
