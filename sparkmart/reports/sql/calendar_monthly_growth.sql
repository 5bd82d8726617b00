WITH months AS $month_totals
SELECT m.month_start, m.month_sales, p.month_sales AS previous_month_sales,
       (100 * m.month_sales / nullif(p.month_sales, 0) - 100)::DECIMAL(28,9)::DECIMAL(24,2)
           AS mom_growth_percent,
       y.month_sales AS same_month_last_year_sales,
       (100 * m.month_sales / nullif(y.month_sales, 0) - 100)::DECIMAL(28,9)::DECIMAL(24,2)
           AS yoy_growth_percent
FROM months m
LEFT JOIN months p ON p.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN months y ON y.month_start = m.month_start - INTERVAL 1 YEAR
