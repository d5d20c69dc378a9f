-- month_end_census
SELECT CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month, animal_type,
  CAST(count(*) AS BIGINT) AS animals_in_care
FROM (
  SELECT CASE WHEN animal_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE animal_type END AS animal_type,
    intake_datetime, outcome_datetime,
    unnest(generate_series(date_trunc('month', intake_datetime), date_trunc('month', outcome_datetime), INTERVAL 1 MONTH)) AS m
  FROM paired)
WHERE intake_datetime <= m + INTERVAL 1 MONTH AND outcome_datetime > m + INTERVAL 1 MONTH
GROUP BY ALL
