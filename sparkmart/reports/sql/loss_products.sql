SELECT * EXCLUDE (total_sales, order_lines), total_sales, order_lines
FROM $product_totals
WHERE total_profit < 0
ORDER BY total_profit, product_key LIMIT 15
