-- The kept feed lines, with their numbers as written.
SELECT * EXCLUDE (update_id, changed_at, raw_order_id, reasons)
FROM $screened_rows
WHERE update_id IS NULL AND reasons = ''
