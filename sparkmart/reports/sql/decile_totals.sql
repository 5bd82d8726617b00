SELECT decile, count(*) AS customers, sum(orders)::BIGINT AS customer_orders,
       min(sales) AS lowest_spend, max(sales) AS highest_spend,
       sum(sales) AS total_sales, sum(profit) AS total_profit,
       (100 * total_profit / nullif(total_sales, 0))::DECIMAL(28,9)::DECIMAL(24,2)
           AS profit_margin_percent
FROM (
    SELECT *, (ntile(10) OVER (ORDER BY sales DESC, customer_key))::INT AS decile
    FROM $customer_totals
)
GROUP BY decile
