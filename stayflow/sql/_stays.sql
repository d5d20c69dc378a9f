-- Shared stages of the stay analysis in DuckDB SQL: clean feeds, latest
-- rows per animal, the paired table, the fact table and the two rollups.
WITH
intake_records_n AS (
  SELECT CASE WHEN animal_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE animal_id END AS animal_id,
    CASE WHEN datetime IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE datetime END AS datetime,
    CASE WHEN monthyear IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE monthyear END AS monthyear,
    CASE WHEN name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE name END AS name,
    CASE WHEN found_location IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE found_location END AS found_location,
    CASE WHEN intake_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE intake_type END AS intake_type,
    CASE WHEN intake_condition IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE intake_condition END AS intake_condition,
    CASE WHEN animal_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE animal_type END AS animal_type,
    CASE WHEN sex_upon_intake IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE sex_upon_intake END AS sex_upon_intake,
    CASE WHEN age_upon_intake IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE age_upon_intake END AS age_upon_intake,
    CASE WHEN breed IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE breed END AS breed,
    CASE WHEN color IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE color END AS color,
    source_seq
  FROM intake_records
),
intake_records_p AS (
  SELECT *, regexp_replace(datetime, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS dt_s FROM intake_records_n
),
intake_records_r AS (
  SELECT *, regexp_extract(dt_s, '^(\d{4})-(\d{2})-(\d{2})[T ]([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(?:\.(\d+))?(Z|[+-](?:0\d|1[0-8]):[0-5]\d)?$', ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z']) AS iso_parts,
    regexp_full_match(dt_s, '^(\d{4})-(\d{2})-(\d{2})[T ]([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(?:\.(\d+))?(Z|[+-](?:0\d|1[0-8]):[0-5]\d)?$') AS is_iso,
    regexp_full_match(dt_s, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):([0-5]\d):([0-5]\d) (AM|PM)$') AS is_us
  FROM intake_records_p
),
intake_records_t AS (
  SELECT *,
    CASE
      WHEN is_iso AND TRY_CAST(iso_parts.y AS INTEGER) BETWEEN 1678 AND 2261 THEN
        try_strptime(iso_parts.y || '-' || iso_parts.mo || '-' || iso_parts.d || ' ' || iso_parts.h || ':' || iso_parts.mi || ':' || iso_parts.s
          || '.' || rpad(left(iso_parts.f, 6), 6, '0') || CASE WHEN iso_parts.z IN ('', 'Z') THEN '+00:00' ELSE iso_parts.z END,
          '%Y-%m-%d %H:%M:%S.%f%z') AT TIME ZONE 'UTC'
      WHEN is_us AND TRY_CAST(regexp_extract(dt_s, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):([0-5]\d):([0-5]\d) (AM|PM)$', 3) AS INTEGER) BETWEEN 1678 AND 2261 THEN
        try_strptime(dt_s, '%m/%d/%Y %I:%M:%S %p')
    END AS event_time
  FROM intake_records_r
),
clean_intakes AS (
  SELECT animal_id, event_time AS intake_datetime, monthyear AS intake_monthyear,
    array_to_string(list_transform(regexp_extract_all(regexp_replace(coalesce(name, ''), '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda w: CASE WHEN regexp_matches(w, '^\p{L}') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '') AS name, found_location,
    array_to_string(list_transform(regexp_extract_all(regexp_replace(intake_type, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda w: CASE WHEN regexp_matches(w, '^\p{L}') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '') AS intake_type, array_to_string(list_transform(regexp_extract_all(regexp_replace(intake_condition, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda w: CASE WHEN regexp_matches(w, '^\p{L}') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '') AS intake_condition,
    array_to_string(list_transform(regexp_extract_all(regexp_replace(animal_type, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda w: CASE WHEN regexp_matches(w, '^\p{L}') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '') AS animal_type, sex_upon_intake, age_upon_intake, breed, color, source_seq,
    CAST(event_time AS DATE) AS intake_date, CAST(year(event_time) AS INTEGER) AS intake_year,
    CAST(month(event_time) AS INTEGER) AS intake_month, dayname(event_time) AS intake_dow,
    CASE WHEN month(event_time) IN (12, 1, 2) THEN 'Winter' WHEN month(event_time) IN (3, 4, 5) THEN 'Spring' WHEN month(event_time) IN (6, 7, 8) THEN 'Summer' WHEN month(event_time) IN (9, 10, 11) THEN 'Fall' END AS intake_season,
    CASE WHEN (sex_s IS NULL OR sex_s = '' OR sex_s = 'Unknown') THEN 'Unknown' WHEN len(sex_t) = 2 THEN sex_t[1] ELSE 'Unknown' END AS neuter_status_intake,
    CASE WHEN (sex_s IS NULL OR sex_s = '' OR sex_s = 'Unknown') THEN 'Unknown' WHEN len(sex_t) = 2 THEN sex_t[2] WHEN len(sex_t) = 1 THEN sex_t[1] ELSE 'Unknown' END AS sex,
    age_days_intake,
    round_even(age_days_intake / 365.0 * 10, 0) / 10 AS age_years_intake,
    CASE WHEN age_days_intake IS NULL THEN 'Unknown' WHEN age_days_intake < 90 THEN '< 3 months' WHEN age_days_intake < 365 THEN '3-12 months' WHEN age_days_intake < 1095 THEN '1-3 years' WHEN age_days_intake < 2555 THEN '3-7 years' ELSE '7+ years' END AS age_group,
    coalesce(nullif(regexp_replace(replace(split_part(breed, '/', 1), ' Mix', ''), '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), ''), 'Unknown') AS primary_breed, coalesce(contains(breed, 'Mix') OR contains(breed, '/'), false) AS is_mix,
    array_to_string(list_transform(regexp_extract_all(regexp_replace(coalesce(name, ''), '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda w: CASE WHEN regexp_matches(w, '^\p{L}') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '') <> '' AS has_name
  FROM (
    SELECT *, regexp_replace(sex_upon_intake, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS sex_s, string_split_regex(regexp_replace(sex_upon_intake, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+') AS sex_t,
      CASE WHEN len(age_tokens) >= 2 AND regexp_full_match(age_tokens[1], '^[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?$')
        THEN TRY_CAST(age_tokens[1] AS DOUBLE) * CASE age_tokens[2] WHEN 'year' THEN 365 WHEN 'years' THEN 365 WHEN 'month' THEN 30 WHEN 'months' THEN 30 WHEN 'week' THEN 7 WHEN 'weeks' THEN 7 WHEN 'day' THEN 1 WHEN 'days' THEN 1 END END AS age_days_intake
    FROM (SELECT *, string_split_regex(regexp_replace(lower(age_upon_intake), '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+') AS age_tokens FROM intake_records_t)
    WHERE event_time IS NOT NULL
  )
),
outcome_records_n AS (
  SELECT CASE WHEN animal_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE animal_id END AS animal_id,
    CASE WHEN datetime IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE datetime END AS datetime,
    CASE WHEN monthyear IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE monthyear END AS monthyear,
    CASE WHEN date_of_birth IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE date_of_birth END AS date_of_birth,
    CASE WHEN outcome_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE outcome_type END AS outcome_type,
    CASE WHEN outcome_subtype IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE outcome_subtype END AS outcome_subtype,
    CASE WHEN animal_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE animal_type END AS animal_type,
    CASE WHEN sex_upon_outcome IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE sex_upon_outcome END AS sex_upon_outcome,
    CASE WHEN age_upon_outcome IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE age_upon_outcome END AS age_upon_outcome,
    CASE WHEN breed IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE breed END AS breed,
    CASE WHEN color IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE color END AS color,
    source_seq
  FROM outcome_records
),
outcome_records_p AS (
  SELECT *, regexp_replace(datetime, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS dt_s FROM outcome_records_n
),
outcome_records_r AS (
  SELECT *, regexp_extract(dt_s, '^(\d{4})-(\d{2})-(\d{2})[T ]([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(?:\.(\d+))?(Z|[+-](?:0\d|1[0-8]):[0-5]\d)?$', ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z']) AS iso_parts,
    regexp_full_match(dt_s, '^(\d{4})-(\d{2})-(\d{2})[T ]([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(?:\.(\d+))?(Z|[+-](?:0\d|1[0-8]):[0-5]\d)?$') AS is_iso,
    regexp_full_match(dt_s, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):([0-5]\d):([0-5]\d) (AM|PM)$') AS is_us
  FROM outcome_records_p
),
outcome_records_t AS (
  SELECT *,
    CASE
      WHEN is_iso AND TRY_CAST(iso_parts.y AS INTEGER) BETWEEN 1678 AND 2261 THEN
        try_strptime(iso_parts.y || '-' || iso_parts.mo || '-' || iso_parts.d || ' ' || iso_parts.h || ':' || iso_parts.mi || ':' || iso_parts.s
          || '.' || rpad(left(iso_parts.f, 6), 6, '0') || CASE WHEN iso_parts.z IN ('', 'Z') THEN '+00:00' ELSE iso_parts.z END,
          '%Y-%m-%d %H:%M:%S.%f%z') AT TIME ZONE 'UTC'
      WHEN is_us AND TRY_CAST(regexp_extract(dt_s, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):([0-5]\d):([0-5]\d) (AM|PM)$', 3) AS INTEGER) BETWEEN 1678 AND 2261 THEN
        try_strptime(dt_s, '%m/%d/%Y %I:%M:%S %p')
    END AS event_time
  FROM outcome_records_r
),
clean_outcomes AS (
  SELECT animal_id, event_time AS outcome_datetime, monthyear AS outcome_monthyear, date_of_birth,
    array_to_string(list_transform(regexp_extract_all(regexp_replace(outcome_type, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda w: CASE WHEN regexp_matches(w, '^\p{L}') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '') AS outcome_type, array_to_string(list_transform(regexp_extract_all(regexp_replace(outcome_subtype, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda w: CASE WHEN regexp_matches(w, '^\p{L}') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '') AS outcome_subtype,
    array_to_string(list_transform(regexp_extract_all(regexp_replace(animal_type, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda w: CASE WHEN regexp_matches(w, '^\p{L}') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '') AS animal_type, sex_upon_outcome, age_upon_outcome, breed, color, source_seq,
    CAST(event_time AS DATE) AS outcome_date, CAST(year(event_time) AS INTEGER) AS outcome_year,
    CAST(month(event_time) AS INTEGER) AS outcome_month, dayname(event_time) AS outcome_dow,
    CASE WHEN month(event_time) IN (12, 1, 2) THEN 'Winter' WHEN month(event_time) IN (3, 4, 5) THEN 'Spring' WHEN month(event_time) IN (6, 7, 8) THEN 'Summer' WHEN month(event_time) IN (9, 10, 11) THEN 'Fall' END AS outcome_season,
    CASE WHEN (sex_s IS NULL OR sex_s = '' OR sex_s = 'Unknown') THEN 'Unknown' WHEN len(sex_t) = 2 THEN sex_t[1] ELSE 'Unknown' END AS neuter_status_outcome,
    CASE WHEN (sex_s IS NULL OR sex_s = '' OR sex_s = 'Unknown') THEN 'Unknown' WHEN len(sex_t) = 2 THEN sex_t[2] WHEN len(sex_t) = 1 THEN sex_t[1] ELSE 'Unknown' END AS sex_outcome,
    CASE WHEN contains(lower(regexp_replace(outcome_type, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), 'adopt') THEN 'Adoption' WHEN contains(lower(regexp_replace(outcome_type, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), 'transfer') THEN 'Transfer' WHEN contains(lower(regexp_replace(outcome_type, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), 'return') THEN 'Return to Owner' WHEN contains(lower(regexp_replace(outcome_type, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), 'euthan') THEN 'Euthanasia' WHEN contains(lower(regexp_replace(outcome_type, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), 'died') THEN 'Died' WHEN contains(lower(regexp_replace(outcome_type, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), 'rto') THEN 'Return to Owner' ELSE 'Other' END AS outcome_category,
    CASE WHEN contains(lower(regexp_replace(outcome_type, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), 'adopt') THEN 'Adoption' WHEN contains(lower(regexp_replace(outcome_type, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), 'transfer') THEN 'Transfer' WHEN contains(lower(regexp_replace(outcome_type, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), 'return') THEN 'Return to Owner' WHEN contains(lower(regexp_replace(outcome_type, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), 'euthan') THEN 'Euthanasia' WHEN contains(lower(regexp_replace(outcome_type, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), 'died') THEN 'Died' WHEN contains(lower(regexp_replace(outcome_type, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), 'rto') THEN 'Return to Owner' ELSE 'Other' END IN ('Adoption', 'Transfer', 'Return to Owner') AS is_live_outcome,
    coalesce(nullif(regexp_replace(replace(split_part(breed, '/', 1), ' Mix', ''), '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), ''), 'Unknown') AS primary_breed
  FROM (
    SELECT *, regexp_replace(sex_upon_outcome, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS sex_s, string_split_regex(regexp_replace(sex_upon_outcome, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+') AS sex_t
    FROM outcome_records_t WHERE event_time IS NOT NULL
  )
),
latest_intakes AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY animal_id ORDER BY intake_datetime DESC, source_seq DESC) AS rn
    FROM clean_intakes WHERE animal_id IS NOT NULL) WHERE rn = 1
),
latest_outcomes AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY animal_id ORDER BY outcome_datetime DESC, source_seq DESC) AS rn
    FROM clean_outcomes WHERE animal_id IS NOT NULL) WHERE rn = 1
),
matched AS (
  SELECT i.*, i.source_seq AS intake_source_seq, o.source_seq AS outcome_source_seq,
    o.outcome_datetime, o.outcome_date, o.outcome_year, o.outcome_month, o.outcome_season, o.outcome_dow,
    o.outcome_type, o.outcome_subtype, o.outcome_category, o.is_live_outcome, o.neuter_status_outcome,
    CAST(((epoch_us(o.outcome_datetime) - epoch_us(i.intake_datetime))
      - (((epoch_us(o.outcome_datetime) - epoch_us(i.intake_datetime)) % 86400000000) + 86400000000) % 86400000000)
      // 86400000000 AS INTEGER) AS length_of_stay_days
  FROM latest_intakes i JOIN latest_outcomes o USING (animal_id)
),
paired AS (
  SELECT * FROM matched WHERE length_of_stay_days >= 0
),
fact_animal AS (
  SELECT
    CASE WHEN animal_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE animal_id END AS animal_id, CASE WHEN name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE name END AS name, CAST(has_name AS INTEGER) AS has_name,
    strftime(intake_date, '%Y-%m-%d') AS intake_date, intake_year, intake_month,
    CASE WHEN intake_season IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE intake_season END AS intake_season, CASE WHEN intake_dow IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE intake_dow END AS intake_dow,
    CASE WHEN intake_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE intake_type END AS intake_type, CASE WHEN intake_condition IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE intake_condition END AS intake_condition,
    CASE WHEN found_location IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE found_location END AS found_location, CASE WHEN animal_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE animal_type END AS animal_type,
    CASE WHEN primary_breed IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE primary_breed END AS primary_breed, CAST(is_mix AS INTEGER) AS is_mix, CASE WHEN color IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE color END AS color,
    CASE WHEN sex IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE sex END AS sex, CASE WHEN neuter_status_intake IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE neuter_status_intake END AS neuter_status_intake, CASE WHEN age_group IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE age_group END AS age_group,
    age_years_intake, age_days_intake,
    strftime(outcome_date, '%Y-%m-%d') AS outcome_date, outcome_year, outcome_month,
    CASE WHEN outcome_season IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE outcome_season END AS outcome_season, CASE WHEN outcome_dow IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE outcome_dow END AS outcome_dow,
    CASE WHEN outcome_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE outcome_type END AS outcome_type, CASE WHEN outcome_subtype IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE outcome_subtype END AS outcome_subtype,
    CASE WHEN outcome_category IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE outcome_category END AS outcome_category, CAST(is_live_outcome AS INTEGER) AS is_live_outcome,
    CASE WHEN neuter_status_outcome IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE neuter_status_outcome END AS neuter_status_outcome, length_of_stay_days
  FROM paired
),
agg_monthly_intake AS (
  SELECT intake_year AS year, intake_month AS month, CASE WHEN animal_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE animal_type END AS animal_type, CAST(count(*) AS BIGINT) AS intake_count
  FROM clean_intakes WHERE CASE WHEN animal_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE animal_type END IS NOT NULL
  GROUP BY ALL
),
agg_outcome_summary AS (
  SELECT animal_type, outcome_category, CAST(count(animal_id) AS BIGINT) AS outcome_count,
    round_even(avg(length_of_stay_days) * 10, 0) / 10 AS avg_los_days
  FROM fact_animal WHERE animal_type IS NOT NULL AND outcome_category IS NOT NULL
  GROUP BY ALL
)
