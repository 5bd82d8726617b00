SELECT calendar_year::INT AS calendar_year, calendar_month::INT AS calendar_month, month_name,
       sum(sales) AS total_sales, sum(profit) AS total_profit,
       count(DISTINCT order_id) AS number_of_orders
FROM $dated_lines
GROUP BY ALL
