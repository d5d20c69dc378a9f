-- repeat_intake_animals
SELECT animal_id, CAST(count(DISTINCT source_seq) AS BIGINT) AS intakes, min(intake_datetime) AS first_intake, max(intake_datetime) AS last_intake
FROM clean_intakes WHERE animal_id IS NOT NULL GROUP BY animal_id HAVING count(DISTINCT source_seq) >= 2
