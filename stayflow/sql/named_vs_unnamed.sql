-- named_vs_unnamed
SELECT has_name, outcome_category, CAST(count(*) AS BIGINT) AS count, round(avg(length_of_stay_days), 1) AS avg_los_days
FROM fact_animal WHERE length_of_stay_days BETWEEN 0 AND 365 GROUP BY has_name, outcome_category
