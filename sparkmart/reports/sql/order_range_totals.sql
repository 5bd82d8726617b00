SELECT count(*) AS order_lines, sum(sales) AS total_sales, sum(profit) AS total_profit
FROM $dated_lines
WHERE year(full_date) = 2015
