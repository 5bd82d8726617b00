SELECT * EXCLUDE (written_sales, written_quantity, written_discount, written_profit)
FROM $source_lines
