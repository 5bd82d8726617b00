SELECT month_start, month_sales,
       lag(month_sales) OVER months AS previous_month_sales,
       (100 * month_sales / nullif(previous_month_sales, 0) - 100)::DECIMAL(28,9)::DECIMAL(24,2)
           AS mom_growth_percent,
       lag(month_sales, 12) OVER months AS same_month_last_year_sales,
       (100 * month_sales / nullif(same_month_last_year_sales, 0) - 100)
           ::DECIMAL(28,9)::DECIMAL(24,2) AS yoy_growth_percent,
       lead(month_sales) OVER months AS next_month_sales
FROM $month_totals
WINDOW months AS (ORDER BY month_start)
