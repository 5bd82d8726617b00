SELECT customer_id, customer_name, segment, sum(sales) AS total_sales, sum(profit) AS total_profit,
       count(DISTINCT (customer_key, order_id)) AS number_of_orders,
       (total_sales / number_of_orders)::DECIMAL(28,9)::DECIMAL(24,2) AS average_order_value
FROM fact_sales JOIN dim_customer USING (customer_key)
GROUP BY customer_id, customer_name, segment
ORDER BY total_sales DESC, customer_id, customer_name, segment LIMIT 10
