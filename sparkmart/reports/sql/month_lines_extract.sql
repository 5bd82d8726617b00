SELECT source_row_id, sales, profit FROM $dated_lines WHERE month_start = DATE '2015-06-01'
