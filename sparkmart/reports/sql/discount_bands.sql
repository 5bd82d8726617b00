SELECT CASE WHEN discount = 0 THEN 'No discount'
            WHEN discount <= 0.20 THEN 'Low (0.01-0.20)'
            WHEN discount <= 0.40 THEN 'Medium (0.21-0.40)'
            ELSE 'High (over 0.40)' END AS discount_band,
       count(*) AS order_lines, count(DISTINCT order_id) AS number_of_orders,
       count(DISTINCT product_key) AS product_members,
       sum(sales) AS total_sales, sum(profit) AS total_profit,
       (100 * total_profit / nullif(total_sales, 0))::DECIMAL(28,9)::DECIMAL(24,2)
           AS profit_margin_percent
FROM fact_sales SEMI JOIN dim_product USING (product_key)
GROUP BY 1
