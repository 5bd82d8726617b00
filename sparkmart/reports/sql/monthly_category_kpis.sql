WITH lines AS (
    SELECT *, date_trunc('month', min(order_date) OVER whole_order)::DATE AS period_start,
           min(customer_id) OVER whole_order AS buyer
    FROM $sales_detail
    WHERE product_category = 'Bedding' AND year(order_date) = 2015
    WINDOW whole_order AS (PARTITION BY order_id)
)
SELECT period_start, year(period_start)::INT AS period_year,
       quarter(period_start)::INT AS period_quarter, month(period_start)::INT AS period_month,
       sum(sales) AS total_sales, sum(profit) AS total_profit,
       (100 * total_profit / nullif(total_sales, 0))::DECIMAL(28,9)::DECIMAL(24,2)
           AS profit_margin_percent,
       sum(quantity)::BIGINT AS total_quantity,
       count(DISTINCT order_id) AS number_of_orders, count(DISTINCT buyer) AS number_of_customers,
       (total_sales / number_of_orders)::DECIMAL(28,9)::DECIMAL(24,2) AS average_order_value,
       count(*) FILTER (profit < 0) AS loss_making_lines
FROM lines
GROUP BY period_start
