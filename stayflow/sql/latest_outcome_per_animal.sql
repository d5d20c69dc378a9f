-- latest_outcome_per_animal
SELECT animal_id, source_seq, outcome_datetime, outcome_type, outcome_category FROM latest_outcomes
