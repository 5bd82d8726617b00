SELECT min(full_date) AS first_order_date, max(full_date) AS last_order_date,
       sum(sales) AS total_sales, sum(profit) AS total_profit,
       sum(quantity)::BIGINT AS total_quantity, count(DISTINCT order_id) AS total_orders,
       (SELECT sum(sales) / count(DISTINCT order_id) FROM fact_sales)::DECIMAL(28,9)::DECIMAL(24,2)
           AS average_order_value,
       (100 * total_profit / nullif(total_sales, 0))::DECIMAL(28,9)::DECIMAL(24,2)
           AS profit_margin_percent,
       count(*) FILTER (profit < 0) AS negative_profit_lines
FROM $dated_lines
