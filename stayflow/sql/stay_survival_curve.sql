,
times AS (
  SELECT animal_type, status, CASE WHEN status = 'ended' THEN length_of_stay_days ELSE CAST(floor(epoch(
    (SELECT greatest(max(intake_datetime), max(outcome_datetime)) FROM visits) - intake_datetime) / 86400) AS INTEGER) END AS day
  FROM visits WHERE status <> 'lost'
),
days AS (
  SELECT d.animal_type, d.day, count(*) AS at_risk, count(*) FILTER (t.status = 'ended' AND t.day = d.day) AS ended
  FROM (SELECT DISTINCT animal_type, day FROM times WHERE status = 'ended') d
  JOIN times t ON t.animal_type IS NOT DISTINCT FROM d.animal_type AND t.day >= d.day
  GROUP BY ALL
)
SELECT a.animal_type, a.day, a.at_risk, a.ended, product(1.0::DOUBLE - b.ended::DOUBLE / b.at_risk) AS share_in_care
FROM days a JOIN days b ON b.animal_type IS NOT DISTINCT FROM a.animal_type AND b.day <= a.day
GROUP BY ALL
