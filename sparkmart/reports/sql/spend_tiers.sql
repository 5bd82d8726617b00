SELECT CASE WHEN sales >= 5000 THEN 'High (>= 5000)'
            WHEN sales >= 1000 THEN 'Medium (1000-4999.99)'
            ELSE 'Low (< 1000)' END AS spend_tier,
       count(*) AS customers, sum(orders)::BIGINT AS customer_orders,
       sum(sales) AS tier_sales, sum(profit) AS tier_profit,
       avg(sales)::DECIMAL(28,9)::DECIMAL(24,2) AS average_customer_sales
FROM $customer_totals
GROUP BY ALL
