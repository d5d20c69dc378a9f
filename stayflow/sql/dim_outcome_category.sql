-- dim_outcome_category
SELECT CAST(row_number() OVER (ORDER BY outcome_category) AS INTEGER) AS outcome_category_id, outcome_category, CAST(outcome_category IN ('Adoption', 'Transfer', 'Return to Owner') AS INTEGER) AS is_live_outcome FROM (SELECT DISTINCT outcome_category FROM fact_animal WHERE outcome_category IS NOT NULL)
