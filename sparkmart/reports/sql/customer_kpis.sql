WITH lines AS (
    SELECT order_id, sales, profit, min(customer_key) OVER whole_order AS customer_key,
           min(order_date) OVER whole_order AS opened
    FROM $sales_detail
    WINDOW whole_order AS (PARTITION BY order_id)
)
SELECT customer_key, customer_id, customer_name, segment AS customer_segment,
       sum(sales) AS total_sales, sum(profit) AS total_profit,
       count(DISTINCT order_id) AS number_of_orders,
       (total_sales / number_of_orders)::DECIMAL(28,9)::DECIMAL(24,2) AS average_order_value,
       min(opened) AS first_order_date, max(opened) AS last_order_date,
       CASE WHEN total_sales >= 5000 THEN 'High (>= 5000)'
            WHEN total_sales >= 1000 THEN 'Medium (1000-4999.99)'
            ELSE 'Low (< 1000)' END AS customer_value_tier
FROM lines JOIN dim_customer USING (customer_key)
GROUP BY 1, 2, 3, 4
