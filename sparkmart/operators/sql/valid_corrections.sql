-- The corrections that break no rule, cleaned like any other update.
WITH feed_updates AS (FROM line_corrections)
SELECT DISTINCT * FROM $screened_rows WHERE update_id IS NOT NULL AND reasons = ''
