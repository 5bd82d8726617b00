WITH winners AS (
    FROM $valid_corrections
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, update_id DESC) = 1
), current_lines AS (
    SELECT region, state, product_category, sales, profit
    FROM $sales_detail ANTI JOIN winners ON row_id = source_row_id
    UNION ALL
    SELECT region, state, category, sales, profit FROM winners
)
SELECT region, state, product_category, sum(sales) AS total_sales, sum(profit) AS total_profit,
       (100 * total_profit / nullif(total_sales, 0))::DECIMAL(28,9)::DECIMAL(24,2)
           AS profit_margin_percent,
       count(*) AS number_of_lines, count(*) FILTER (profit < 0) AS negative_profit_lines,
       (100 * negative_profit_lines / number_of_lines)::DECIMAL(28,9)::DECIMAL(24,2)
           AS negative_profit_line_share_percent
FROM current_lines
GROUP BY 1, 2, 3
