WITH figures(view_name, row_count, distinct_keys, sales, profit) AS (
    SELECT 'view_sales_detail', count(*), count(DISTINCT sales_key), sum(sales), sum(profit)
    FROM $sales_detail
    UNION ALL
    SELECT 'view_order_summary', count(*), count(DISTINCT order_id),
           sum(total_sales), sum(total_profit)
    FROM $order_summary
    UNION ALL
    SELECT 'view_monthly_kpis', count(*), count(DISTINCT (order_year, order_month)),
           sum(total_sales), sum(total_profit)
    FROM $monthly_kpis
    UNION ALL
    SELECT 'view_customer_kpis', count(*), count(DISTINCT customer_key),
           sum(total_sales), sum(total_profit)
    FROM $customer_kpis
    UNION ALL
    SELECT 'view_product_performance', count(*), count(DISTINCT product_key),
           sum(total_sales), sum(total_profit)
    FROM $product_performance
    UNION ALL
    SELECT 'view_category_region', count(*), count(DISTINCT (region, state, product_category)),
           sum(total_sales), sum(total_profit)
    FROM $category_region
), gaps AS (
    SELECT view_name, row_count, distinct_keys,
           coalesce(sales, 0) AS total_sales, coalesce(profit, 0) AS total_profit,
           total_sales - (SELECT coalesce(sum(f.sales), 0) FROM fact_sales f) AS sales_gap,
           total_profit - (SELECT coalesce(sum(f.profit), 0) FROM fact_sales f) AS profit_gap
    FROM figures
)
SELECT *,
       if(row_count = distinct_keys AND sales_gap = 0 AND profit_gap = 0, 'PASS', 'FAIL') AS status
FROM gaps
