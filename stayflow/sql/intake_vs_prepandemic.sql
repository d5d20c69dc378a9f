,
baselines AS (
  SELECT animal_type, month, sum(intake_count) / 2.0::DOUBLE AS baseline
  FROM agg_monthly_intake WHERE year IN (2018, 2019) GROUP BY ALL
),
months AS (
  SELECT CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month
  FROM (SELECT unnest(generate_series(DATE '2020-01-01', (SELECT max(make_date(year, month, 1)) FROM agg_monthly_intake), INTERVAL 1 MONTH)) AS m)
)
SELECT m.year, m.month, b.animal_type, coalesce(a.intake_count, 0) AS intake_count, b.baseline,
  round(100.0 * coalesce(a.intake_count, 0) / b.baseline, 1) AS pct_of_baseline
FROM months m JOIN baselines b ON b.month = m.month
LEFT JOIN agg_monthly_intake a ON a.year = m.year AND a.month = m.month AND a.animal_type = b.animal_type
