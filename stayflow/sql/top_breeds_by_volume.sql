-- top_breeds_by_volume
SELECT primary_breed, animal_type, CAST(count(*) AS BIGINT) AS total_intakes
FROM fact_animal WHERE animal_type IN ('Dog', 'Cat') AND primary_breed IS NOT NULL AND primary_breed NOT IN ('Unknown', '')
GROUP BY ALL ORDER BY total_intakes DESC, primary_breed, animal_type LIMIT 20
