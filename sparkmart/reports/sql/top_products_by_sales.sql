SELECT * FROM $product_totals ORDER BY total_sales DESC, product_key LIMIT 10
