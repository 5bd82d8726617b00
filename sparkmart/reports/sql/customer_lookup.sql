SELECT customer_id, sum(sales) AS total_sales, sum(profit) AS total_profit
FROM $customer_totals
WHERE customer_id = 'C-100000000'
GROUP BY ALL
