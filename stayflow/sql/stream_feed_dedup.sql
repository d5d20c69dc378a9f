-- stream_feed_dedup
-- standalone: reads the raw tables directly
SELECT DISTINCT * FROM intake_records
