SELECT region, state, city, sum(sales) AS total_sales, sum(profit) AS total_profit,
       count(*) FILTER (profit < 0) AS negative_profit_lines
FROM fact_sales JOIN dim_location USING (location_key)
GROUP BY ALL HAVING total_profit < 0
ORDER BY total_profit, state, city, region LIMIT 20
