-- stay_history
SELECT animal_id, visit_no, intake_source_seq, intake_datetime, animal_type, outcome_source_seq, outcome_datetime,
  outcome_category, length_of_stay_days, status
FROM visits
