SELECT order_id, min(COLUMNS(['order_date', 'ship_date'])),
       date_diff('day', min(order_date), min(ship_date))::INT AS shipping_delay_days,
       min(COLUMNS('^customer_')), min(COLUMNS(['ship_mode', 'region', 'state'])),
       sum(sales) AS total_sales, sum(profit) AS total_profit,
       sum(quantity)::BIGINT AS total_quantity, count(*) AS number_of_lines
FROM $sales_detail
GROUP BY order_id
