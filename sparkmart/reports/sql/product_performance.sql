SELECT product_key, product_id, product_name, product_category, product_subcategory,
       sum(sales) AS total_sales, sum(profit) AS total_profit,
       (100 * total_profit / nullif(total_sales, 0))::DECIMAL(28,9)::DECIMAL(24,2)
           AS profit_margin_percent,
       sum(quantity)::BIGINT AS total_quantity, count(*) AS number_of_lines,
       count(*) FILTER (profit < 0) AS negative_profit_lines, total_profit < 0 AS is_loss_making
FROM $sales_detail
GROUP BY 1, 2, 3, 4, 5
