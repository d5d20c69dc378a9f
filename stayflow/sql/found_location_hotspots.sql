-- found_location_hotspots
SELECT location, CAST(strays AS BIGINT) AS strays, CAST(row_number() OVER (ORDER BY strays DESC, location) AS INTEGER) AS rank
FROM (
  SELECT location, count(*) AS strays FROM (
    SELECT DISTINCT source_seq, lower(regexp_replace(regexp_replace(found_location, '^[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '[\t\n\x0B\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g')) AS location
    FROM clean_intakes WHERE intake_type = 'Stray' AND found_location IS NOT NULL)
  WHERE location <> '' GROUP BY location)
ORDER BY strays DESC, location LIMIT 20
