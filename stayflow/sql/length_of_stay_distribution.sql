-- length_of_stay_distribution
SELECT animal_type, stay_band, band_order, CAST(count(*) AS BIGINT) AS animals,
  round(100.0 * count(*) / sum(count(*)) OVER (PARTITION BY animal_type), 1) AS pct_of_type
FROM (
  SELECT animal_type,
    CASE WHEN length_of_stay_days = 0 THEN 'same day' WHEN length_of_stay_days <= 7 THEN '1-7 days'
      WHEN length_of_stay_days <= 30 THEN '8-30 days' WHEN length_of_stay_days <= 90 THEN '31-90 days'
      WHEN length_of_stay_days <= 365 THEN '91-365 days' ELSE 'over a year' END AS stay_band,
    CAST(CASE WHEN length_of_stay_days = 0 THEN 1 WHEN length_of_stay_days <= 7 THEN 2
      WHEN length_of_stay_days <= 30 THEN 3 WHEN length_of_stay_days <= 90 THEN 4
      WHEN length_of_stay_days <= 365 THEN 5 ELSE 6 END AS INTEGER) AS band_order
  FROM fact_animal)
GROUP BY animal_type, stay_band, band_order
