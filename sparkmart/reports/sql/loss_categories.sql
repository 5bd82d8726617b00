SELECT category, sum(sales) AS total_sales, sum(profit) AS total_profit,
       count(*) FILTER (profit < 0) AS negative_profit_lines,
       (100 * total_profit / nullif(total_sales, 0))::DECIMAL(28,9)::DECIMAL(24,2)
           AS profit_margin_percent
FROM fact_sales JOIN dim_product USING (product_key)
GROUP BY category HAVING total_profit < 0
