SELECT region, state, product_category, sum(sales) AS total_sales, sum(profit) AS total_profit
FROM $sales_detail
WHERE state = 'Brenmark' AND product_category = 'Workshop'
GROUP BY ALL
