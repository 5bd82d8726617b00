SELECT segment, sum(sales) AS total_sales, sum(profit) AS total_profit,
       count(DISTINCT order_id) AS number_of_orders,
       count(DISTINCT customer_id) AS number_of_customers,
       (100 * total_profit / nullif(total_sales, 0))::DECIMAL(28,9)::DECIMAL(24,2)
           AS profit_margin_percent
FROM fact_sales JOIN dim_customer USING (customer_key)
GROUP BY segment
