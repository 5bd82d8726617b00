-- Fact lines with a known order date.
SELECT *, date_trunc('month', full_date)::DATE AS month_start
FROM fact_sales JOIN dim_date ON date_key = order_date_key
