WITH months AS (
    SELECT product_key, month_start, sum(sales) AS month_sales
    FROM $dated_lines JOIN dim_product USING (product_key)
    GROUP BY ALL
)
SELECT m.*, p.month_sales AS previous_month_sales,
       (100 * m.month_sales / nullif(p.month_sales, 0) - 100)::DECIMAL(28,9)::DECIMAL(24,2)
           AS mom_growth_percent,
       y.month_sales AS same_month_last_year_sales,
       (100 * m.month_sales / nullif(y.month_sales, 0) - 100)::DECIMAL(28,9)::DECIMAL(24,2)
           AS yoy_growth_percent,
       sum(m.month_sales) OVER (PARTITION BY m.product_key ORDER BY m.month_start) AS running_sales
FROM months m
LEFT JOIN months p
    ON p.product_key = m.product_key AND p.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN months y
    ON y.product_key = m.product_key AND y.month_start = m.month_start - INTERVAL 1 YEAR
