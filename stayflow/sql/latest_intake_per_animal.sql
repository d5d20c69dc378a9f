-- latest_intake_per_animal
SELECT animal_id, source_seq, intake_datetime FROM latest_intakes
