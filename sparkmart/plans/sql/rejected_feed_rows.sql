SELECT row_id, raw_order_id AS order_id, reasons
FROM $screened_rows
WHERE update_id IS NULL AND reasons <> ''
