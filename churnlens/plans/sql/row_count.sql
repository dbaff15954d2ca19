-- Rows delivered in the extract, every copy counted.
SELECT CAST(count(*) AS BIGINT) AS row_count FROM subscriber_extract
