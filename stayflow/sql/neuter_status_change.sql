-- neuter_status_change
SELECT animal_type, neuter_status_intake, neuter_status_outcome, CAST(count(*) AS BIGINT) AS animals
FROM fact_animal GROUP BY ALL
