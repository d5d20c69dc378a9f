-- dim_breed
SELECT CAST(row_number() OVER (ORDER BY primary_breed) AS INTEGER) AS breed_id, primary_breed FROM (SELECT DISTINCT primary_breed FROM fact_animal WHERE primary_breed IS NOT NULL)
