-- pair_latest_stays
SELECT animal_id, intake_source_seq, outcome_source_seq, intake_datetime, outcome_datetime, length_of_stay_days FROM paired
