-- Delivered rows with no billed total: NULL, empty or blank.
SELECT * FROM subscriber_extract
WHERE total_charges IS NULL OR trim(total_charges) = ''
