-- agg_monthly_intake
SELECT * FROM agg_monthly_intake
