-- adoption_return_rate
SELECT CAST(year(outcome_datetime) AS INTEGER) AS year, animal_type, count(*) AS adoptions,
  count(*) FILTER (next_intake <= outcome_datetime + INTERVAL 90 DAY) AS returned,
  round(100.0 * count(*) FILTER (next_intake <= outcome_datetime + INTERVAL 90 DAY) / count(*), 1) AS return_rate_pct
FROM visits
WHERE outcome_category = 'Adoption' AND outcome_datetime + INTERVAL 90 DAY <= (SELECT max(intake_datetime) FROM visits)
GROUP BY ALL
