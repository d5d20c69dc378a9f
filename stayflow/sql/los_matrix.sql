-- los_matrix
SELECT intake_type,
  coalesce(max(avg_los_days) FILTER (WHERE animal_type = 'Cat'), 0.0) AS Cat,
  coalesce(max(avg_los_days) FILTER (WHERE animal_type = 'Dog'), 0.0) AS Dog
FROM (SELECT intake_type, animal_type, CAST(count(*) AS BIGINT) AS animal_count, round(avg(length_of_stay_days), 1) AS avg_los_days
FROM fact_animal WHERE length_of_stay_days BETWEEN 0 AND 730 AND intake_type IS NOT NULL
GROUP BY intake_type, animal_type HAVING count(*) >= 50) WHERE animal_type IN ('Dog', 'Cat') GROUP BY intake_type
