SELECT customer_id, customer_name, segment, count(DISTINCT order_id) AS number_of_orders,
       sum(sales) AS total_sales, sum(profit) AS total_profit
FROM fact_sales JOIN dim_customer USING (customer_key)
GROUP BY ALL
ORDER BY number_of_orders DESC, total_sales DESC, customer_id, customer_name, segment LIMIT 10
