-- intake_age_features
-- standalone: reads the raw tables directly
SELECT source_seq, age_days_intake, round_even(age_days_intake / 365.0 * 10, 0) / 10 AS age_years_intake,
  CASE WHEN age_days_intake IS NULL THEN 'Unknown' WHEN age_days_intake < 90 THEN '< 3 months' WHEN age_days_intake < 365 THEN '3-12 months' WHEN age_days_intake < 1095 THEN '1-3 years' WHEN age_days_intake < 2555 THEN '3-7 years' ELSE '7+ years' END AS age_group
FROM (
  SELECT source_seq, CASE WHEN len(age_tokens) >= 2 AND regexp_full_match(age_tokens[1], '^[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?$')
    THEN TRY_CAST(age_tokens[1] AS DOUBLE) * CASE age_tokens[2] WHEN 'year' THEN 365 WHEN 'years' THEN 365 WHEN 'month' THEN 30 WHEN 'months' THEN 30 WHEN 'week' THEN 7 WHEN 'weeks' THEN 7 WHEN 'day' THEN 1 WHEN 'days' THEN 1 END END AS age_days_intake
  FROM (SELECT source_seq, string_split_regex(regexp_replace(lower(CASE WHEN age_upon_intake IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE age_upon_intake END), '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+') AS age_tokens FROM intake_records))
