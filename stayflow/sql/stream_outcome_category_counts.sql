-- stream_outcome_category_counts
, once AS (SELECT DISTINCT ON (source_seq) * FROM clean_outcomes ORDER BY source_seq),
versions AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY animal_id, outcome_datetime ORDER BY source_seq DESC) AS rn
    FROM once WHERE animal_id IS NOT NULL) WHERE rn = 1
  UNION ALL SELECT * FROM once WHERE animal_id IS NULL)
SELECT outcome_year AS year, outcome_month AS month, CASE WHEN animal_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE animal_type END AS animal_type, outcome_category,
  CAST(count(*) AS BIGINT) AS outcome_count
FROM versions WHERE CASE WHEN animal_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE animal_type END IS NOT NULL GROUP BY ALL
