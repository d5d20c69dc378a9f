,
segments AS (
  SELECT *, n::DOUBLE / sum(n) OVER (PARTITION BY year) AS s
  FROM (SELECT outcome_year AS year, animal_type, intake_type, age_group, count(*) AS n, avg(is_live_outcome::DOUBLE) AS r
        FROM fact_animal GROUP BY ALL)
),
years AS (SELECT DISTINCT a.year FROM segments a JOIN segments b ON b.year = a.year - 1),
grid AS (
  SELECT DISTINCT y.year, animal_type, intake_type, age_group FROM years y JOIN segments s ON s.year IN (y.year, y.year - 1)
),
pairs AS (
  SELECT g.*, coalesce(a.n, 0) AS animals_before, coalesce(b.n, 0) AS animals, coalesce(a.s, 0) AS s0, coalesce(b.s, 0) AS s1,
    coalesce(a.r, b.r) AS r0, coalesce(b.r, a.r) AS r1
  FROM grid g
  LEFT JOIN segments a ON a.year = g.year - 1 AND (a.animal_type, a.intake_type, a.age_group) IS NOT DISTINCT FROM (g.animal_type, g.intake_type, g.age_group)
  LEFT JOIN segments b ON b.year = g.year AND (b.animal_type, b.intake_type, b.age_group) IS NOT DISTINCT FROM (g.animal_type, g.intake_type, g.age_group)
)
SELECT year, animal_type, intake_type, age_group, animals_before, animals,
  50 * (s1 - s0) * (r0 + r1) AS mix_effect, 50 * (r1 - r0) * (s0 + s1) AS rate_effect
FROM pairs
