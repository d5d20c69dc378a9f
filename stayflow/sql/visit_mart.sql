,
by_visit AS (
  SELECT CAST(year(outcome_datetime) AS INTEGER) AS year, animal_type, count(*) AS visits,
    count(*) FILTER (is_live_outcome) AS live_visits
  FROM visits WHERE status = 'ended' GROUP BY ALL
),
by_animal AS (
  SELECT outcome_year AS year, animal_type, count(*) AS animals, count(*) FILTER (is_live_outcome = 1) AS live_animals
  FROM fact_animal GROUP BY ALL
)
SELECT coalesce(v.year, a.year) AS year, coalesce(v.animal_type, a.animal_type) AS animal_type,
  coalesce(visits, 0) AS visits, coalesce(live_visits, 0) AS live_visits, round(100.0 * live_visits / visits, 1) AS visit_live_rate_pct,
  coalesce(animals, 0) AS animals, coalesce(live_animals, 0) AS live_animals, round(100.0 * live_animals / animals, 1) AS animal_live_rate_pct
FROM by_visit v FULL JOIN by_animal a ON a.year = v.year AND a.animal_type IS NOT DISTINCT FROM v.animal_type
