-- los_by_intake_type
SELECT intake_type, animal_type, CAST(count(*) AS BIGINT) AS animal_count, round(avg(length_of_stay_days), 1) AS avg_los_days
FROM fact_animal WHERE length_of_stay_days BETWEEN 0 AND 730 AND intake_type IS NOT NULL
GROUP BY intake_type, animal_type HAVING count(*) >= 50
