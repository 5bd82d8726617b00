SELECT region, state, sum(sales) AS total_sales, sum(profit) AS total_profit,
       sum(quantity)::BIGINT AS total_quantity,
       (100 * total_profit / nullif(total_sales, 0))::DECIMAL(28,9)::DECIMAL(24,2)
           AS profit_margin_percent
FROM fact_sales JOIN dim_location USING (location_key)
GROUP BY region, state
