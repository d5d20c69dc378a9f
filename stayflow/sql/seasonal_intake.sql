-- seasonal_intake
SELECT intake_season, intake_month, animal_type, CAST(count(*) AS BIGINT) AS intake_count
FROM fact_animal WHERE intake_season IS NOT NULL AND animal_type IN ('Dog', 'Cat') GROUP BY ALL
