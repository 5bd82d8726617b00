-- One row per product member with lines.
SELECT product_key, product_id, product_name, category, sub_category,
       sum(sales) AS total_sales, sum(profit) AS total_profit, count(*) AS order_lines
FROM fact_sales JOIN dim_product USING (product_key)
GROUP BY ALL
