-- intake_labels
-- standalone: reads the raw tables directly
SELECT source_seq, array_to_string(list_transform(regexp_extract_all(regexp_replace(CASE WHEN intake_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE intake_type END, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda w: CASE WHEN regexp_matches(w, '^\p{L}') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '') AS intake_type, array_to_string(list_transform(regexp_extract_all(regexp_replace(CASE WHEN intake_condition IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE intake_condition END, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda w: CASE WHEN regexp_matches(w, '^\p{L}') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '') AS intake_condition,
  array_to_string(list_transform(regexp_extract_all(regexp_replace(CASE WHEN animal_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE animal_type END, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda w: CASE WHEN regexp_matches(w, '^\p{L}') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '') AS animal_type, array_to_string(list_transform(regexp_extract_all(regexp_replace(coalesce(CASE WHEN name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE name END, ''), '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda w: CASE WHEN regexp_matches(w, '^\p{L}') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '') AS name,
  array_to_string(list_transform(regexp_extract_all(regexp_replace(coalesce(CASE WHEN name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE name END, ''), '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '\p{L}+|\P{L}+'), lambda w: CASE WHEN regexp_matches(w, '^\p{L}') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '') <> '' AS has_name
FROM intake_records
