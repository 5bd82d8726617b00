-- One row per customer key with lines.
SELECT customer_key, customer_id, customer_name, segment,
       count(DISTINCT order_id) AS orders, sum(sales) AS sales, sum(profit) AS profit
FROM fact_sales JOIN dim_customer USING (customer_key)
GROUP BY ALL
