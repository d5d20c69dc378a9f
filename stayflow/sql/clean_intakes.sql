-- clean_intakes
SELECT * FROM clean_intakes
