SELECT region, state, product_category, sum(sales) AS total_sales, sum(profit) AS total_profit,
       (100 * total_profit / nullif(total_sales, 0))::DECIMAL(28,9)::DECIMAL(24,2)
           AS profit_margin_percent,
       count(*) AS number_of_lines, count(*) FILTER (profit < 0) AS negative_profit_lines,
       (100 * negative_profit_lines / number_of_lines)::DECIMAL(28,9)::DECIMAL(24,2)
           AS negative_profit_line_share_percent
FROM $sales_detail
GROUP BY 1, 2, 3
