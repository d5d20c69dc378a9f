-- monthly_net_flow
SELECT year, month, animal_type, CAST(coalesce(i.intake_count, 0) AS BIGINT) AS intakes,
  CAST(coalesce(o.outcomes, 0) AS BIGINT) AS outcomes, CAST(coalesce(i.intake_count, 0) - coalesce(o.outcomes, 0) AS BIGINT) AS net
FROM agg_monthly_intake i FULL OUTER JOIN (
  SELECT outcome_year AS year, outcome_month AS month, CASE WHEN animal_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE animal_type END AS animal_type, count(*) AS outcomes
  FROM clean_outcomes WHERE CASE WHEN animal_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE animal_type END IS NOT NULL GROUP BY ALL) o USING (year, month, animal_type)
