-- One row per order month with lines.
SELECT month_start, sum(sales) AS month_sales, sum(profit) AS month_profit
FROM $dated_lines
GROUP BY ALL
