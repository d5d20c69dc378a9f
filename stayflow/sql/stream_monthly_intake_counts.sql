-- stream_monthly_intake_counts
, once AS (SELECT DISTINCT ON (source_seq) * FROM clean_intakes ORDER BY source_seq),
marked AS (
  SELECT *, max(intake_datetime) OVER (ORDER BY source_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM once)
SELECT intake_year AS year, intake_month AS month, CASE WHEN animal_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE animal_type END AS animal_type, CAST(count(*) AS BIGINT) AS intake_count
FROM marked
WHERE NOT coalesce(intake_datetime < max_before - INTERVAL 30 DAY, false) AND CASE WHEN animal_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE animal_type END IS NOT NULL
GROUP BY ALL
