SELECT * EXCLUDE (total_sales, order_lines),
       (avg(total_profit) OVER peers)::DECIMAL(28,9)::DECIMAL(24,2)
           AS category_average_product_profit
FROM $product_totals
WINDOW peers AS (PARTITION BY category)
QUALIFY total_profit * count(*) OVER peers < sum(total_profit) OVER peers
ORDER BY total_profit, product_key LIMIT 20
