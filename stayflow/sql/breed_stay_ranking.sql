-- breed_stay_ranking
SELECT primary_breed, animal_type, CAST(count(*) AS BIGINT) AS animal_count, round(avg(length_of_stay_days), 1) AS avg_los_days
FROM fact_animal WHERE animal_type IN ('Dog', 'Cat') AND primary_breed IS NOT NULL AND primary_breed NOT IN ('Unknown', '')
  AND length_of_stay_days BETWEEN 0 AND 730
GROUP BY primary_breed, animal_type HAVING count(*) >= 50
ORDER BY avg_los_days DESC, primary_breed, animal_type LIMIT 20
