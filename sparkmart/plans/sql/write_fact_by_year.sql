SELECT coalesce(year(full_date), 0)::INT AS order_year, count(*) AS order_lines,
       min(sales_key) AS first_sales_key, max(sales_key) AS last_sales_key,
       sum(sales) AS total_sales, sum(profit) AS total_profit
FROM fact_sales LEFT JOIN dim_date ON date_key = order_date_key
GROUP BY ALL
