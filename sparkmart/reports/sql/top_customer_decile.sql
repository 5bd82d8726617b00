SELECT customer_id, customer_name, segment, orders AS order_count,
       sales AS total_sales, profit AS total_profit, 1 AS sales_decile,
       (100 * percent_rank() OVER (ORDER BY sales DESC))::DECIMAL(28,9)::DECIMAL(24,2)
           AS percent_rank_percent,
       row_number() OVER (ORDER BY sales DESC, customer_key) AS sales_row_number
FROM $customer_totals
QUALIFY sales_row_number <= ceil(count(*) OVER () / 10)
