SELECT category, rank() OVER by_profit AS profit_rank,
       dense_rank() OVER by_profit AS dense_profit_rank,
       row_number() OVER by_profit_and_key AS row_in_category,
       product_key, product_id, product_name, total_profit, total_sales
FROM $product_totals
WINDOW by_profit AS (PARTITION BY category ORDER BY total_profit DESC),
       by_profit_and_key AS (PARTITION BY category ORDER BY total_profit DESC, product_key)
QUALIFY profit_rank <= 3
