SELECT if(orders = 1, 'One-time', 'Repeat') AS customer_type,
       count(*) AS customers, sum(orders)::BIGINT AS customer_orders,
       sum(sales) AS total_sales, sum(profit) AS total_profit,
       avg(sales)::DECIMAL(28,9)::DECIMAL(24,2) AS average_customer_sales
FROM $customer_totals
GROUP BY ALL
