WITH lines AS (
    SELECT *, min(month_start) OVER (PARTITION BY customer_id) AS cohort_month
    FROM $dated_lines JOIN dim_customer USING (customer_key)
), grid AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_customers,
           unnest(generate_series(cohort_month, (SELECT max(month_start) FROM lines),
                                  INTERVAL 1 MONTH))::DATE AS month_start
    FROM lines
    GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, month_start) AS months_since,
       cohort_customers, count(DISTINCT customer_id) AS active_customers,
       (100 * active_customers / cohort_customers)::DECIMAL(28,9)::DECIMAL(24,2)
           AS retention_percent,
       coalesce(sum(sales), 0) AS total_sales, coalesce(sum(profit), 0) AS total_profit,
       (sum(total_profit) OVER (PARTITION BY cohort_month ORDER BY month_start) / cohort_customers)
           ::DECIMAL(28,9)::DECIMAL(24,2) AS cumulative_profit_per_customer
FROM grid LEFT JOIN lines USING (cohort_month, month_start)
GROUP BY cohort_month, month_start, cohort_customers
