-- sex_status_split
-- standalone: reads the raw tables directly
SELECT feed, source_seq, CASE WHEN (sex_s IS NULL OR sex_s = '' OR sex_s = 'Unknown') THEN 'Unknown' WHEN len(sex_t) = 2 THEN sex_t[1] ELSE 'Unknown' END AS neuter_status,
    CASE WHEN (sex_s IS NULL OR sex_s = '' OR sex_s = 'Unknown') THEN 'Unknown' WHEN len(sex_t) = 2 THEN sex_t[2] WHEN len(sex_t) = 1 THEN sex_t[1] ELSE 'Unknown' END AS sex
FROM (
  SELECT feed, source_seq, regexp_replace(v, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS sex_s, string_split_regex(regexp_replace(v, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+') AS sex_t FROM (
    SELECT 'intake' AS feed, source_seq, CASE WHEN sex_upon_intake IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE sex_upon_intake END AS v FROM intake_records
    UNION ALL SELECT 'outcome', source_seq, CASE WHEN sex_upon_outcome IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE sex_upon_outcome END FROM outcome_records))
