-- agg_outcome_summary
SELECT * FROM agg_outcome_summary
