SELECT calendar_year::INT AS calendar_year, sum(sales) AS total_sales, sum(profit) AS total_profit,
       sum(quantity)::BIGINT AS total_quantity, count(DISTINCT order_id) AS number_of_orders,
       (100 * total_profit / nullif(total_sales, 0))::DECIMAL(28,9)::DECIMAL(24,2)
           AS profit_margin_percent
FROM $dated_lines
GROUP BY 1
