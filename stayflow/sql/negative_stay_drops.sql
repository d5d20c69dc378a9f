-- negative_stay_drops
SELECT animal_id, intake_datetime, outcome_datetime, length_of_stay_days FROM matched WHERE length_of_stay_days < 0
