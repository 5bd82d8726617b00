SELECT * EXCLUDE (total_sales, order_lines), total_sales,
       (100 * total_profit / nullif(total_sales, 0))::DECIMAL(28,9)::DECIMAL(24,2)
           AS profit_margin_percent
FROM $product_totals
ORDER BY total_profit DESC, product_key LIMIT 10
