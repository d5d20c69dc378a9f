-- dim_animal_type
SELECT CAST(row_number() OVER (ORDER BY animal_type) AS INTEGER) AS animal_type_id, animal_type FROM (SELECT DISTINCT animal_type FROM fact_animal WHERE animal_type IS NOT NULL)
