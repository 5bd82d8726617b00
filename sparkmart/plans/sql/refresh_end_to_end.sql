SELECT year(opened)::INT AS order_year, month(opened)::INT AS order_month,
       monthname(opened) AS month_name, sum(sales) AS total_sales, sum(profit) AS total_profit,
       (100 * total_profit / nullif(total_sales, 0))::DECIMAL(28,9)::DECIMAL(24,2)
           AS profit_margin_percent,
       sum(quantity)::BIGINT AS total_quantity, count(DISTINCT order_id) AS number_of_orders,
       (total_sales / number_of_orders)::DECIMAL(28,9)::DECIMAL(24,2) AS average_order_value
FROM (SELECT *, min(order_date) OVER (PARTITION BY order_id) AS opened FROM $clean_feed)
GROUP BY 1, 2, 3
