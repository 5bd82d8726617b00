SELECT source_row_id, order_id, sales, profit FROM $sales_detail WHERE order_id = 'SO-1000000020'
