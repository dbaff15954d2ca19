-- The first ten delivered rows by subscriber_id, then extracted_at, as delivered.
SELECT * FROM subscriber_extract
ORDER BY subscriber_id ASC NULLS FIRST, extracted_at ASC NULLS FIRST
LIMIT 10
