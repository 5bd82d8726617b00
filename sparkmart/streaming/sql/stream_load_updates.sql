SELECT * EXCLUDE (raw_order_id, reasons,
                  written_sales, written_quantity, written_discount, written_profit)
FROM $screened_rows
WHERE update_id IS NOT NULL AND reasons = ''
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, update_id DESC) = 1
