SELECT state, count(*) AS negative_profit_lines, sum(sales) AS sales_on_loss_lines,
       sum(profit) AS profit_on_loss_lines, count(DISTINCT order_id) AS orders_with_loss_lines
FROM fact_sales JOIN dim_location USING (location_key)
WHERE profit < 0
GROUP BY ALL
