SELECT *, (count(*) OVER recent)::INT AS months_in_average,
       (avg(month_sales) OVER recent)::DECIMAL(28,7)::DECIMAL(24,2) AS sales_3_month_average,
       (avg(month_profit) OVER recent)::DECIMAL(28,7)::DECIMAL(24,2) AS profit_3_month_average
FROM $month_totals
WINDOW recent AS (ORDER BY month_start ROWS 2 PRECEDING)
