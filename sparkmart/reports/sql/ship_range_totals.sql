SELECT count(*) AS order_lines, sum(sales) AS total_sales
FROM fact_sales JOIN dim_date ON date_key = ship_date_key
WHERE year(full_date) = 2016 AND quarter(full_date) = 4
