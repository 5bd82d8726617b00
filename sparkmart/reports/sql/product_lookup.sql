SELECT product_key, product_id, product_name, total_sales, total_profit
FROM $product_totals
WHERE product_id = 'SKU-100000000'
