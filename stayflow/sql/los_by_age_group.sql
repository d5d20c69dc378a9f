-- los_by_age_group
SELECT age_group, animal_type, CAST(count(*) AS BIGINT) AS animal_count, round(avg(length_of_stay_days), 1) AS avg_los_days,
  CAST(min(length_of_stay_days) AS INTEGER) AS min_los_days, CAST(max(length_of_stay_days) AS INTEGER) AS max_los_days
FROM fact_animal WHERE length_of_stay_days BETWEEN 0 AND 730 GROUP BY age_group, animal_type HAVING count(*) >= 50
