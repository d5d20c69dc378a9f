,
-- Every visit with the first outcome between its intake and the animal's next intake.
intake_events AS (
  SELECT *, row_number() OVER (PARTITION BY animal_id ORDER BY intake_datetime) AS visit_no,
    lead(intake_datetime) OVER (PARTITION BY animal_id ORDER BY intake_datetime) AS next_intake
  FROM (SELECT * FROM clean_intakes WHERE animal_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY animal_id, intake_datetime ORDER BY source_seq DESC) = 1)
),
outcome_events AS (
  SELECT * FROM clean_outcomes WHERE animal_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY animal_id, outcome_datetime ORDER BY source_seq DESC) = 1
),
endings AS (
  SELECT i.animal_id, i.visit_no, min(o.outcome_datetime) AS outcome_datetime
  FROM intake_events i JOIN outcome_events o ON o.animal_id = i.animal_id AND o.outcome_datetime >= i.intake_datetime
    AND (i.next_intake IS NULL OR o.outcome_datetime < i.next_intake)
  GROUP BY ALL
),
visits AS (
  SELECT i.animal_id, CAST(i.visit_no AS INTEGER) AS visit_no, i.source_seq AS intake_source_seq, i.intake_datetime,
    CASE WHEN i.animal_type = '' THEN NULL ELSE i.animal_type END AS animal_type,
    o.source_seq AS outcome_source_seq, o.outcome_datetime, o.outcome_category,
    CAST(floor(epoch(o.outcome_datetime - i.intake_datetime) / 86400) AS INTEGER) AS length_of_stay_days,
    CASE WHEN o.animal_id IS NOT NULL THEN 'ended' WHEN i.next_intake IS NOT NULL THEN 'lost' ELSE 'open' END AS status,
    i.next_intake, o.is_live_outcome
  FROM intake_events i LEFT JOIN endings e ON e.animal_id = i.animal_id AND e.visit_no = i.visit_no
  LEFT JOIN outcome_events o ON o.animal_id = e.animal_id AND o.outcome_datetime = e.outcome_datetime
)
