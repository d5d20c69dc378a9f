-- clean_outcomes
SELECT * FROM clean_outcomes
