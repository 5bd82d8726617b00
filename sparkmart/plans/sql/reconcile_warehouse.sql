WITH sent AS (
    SELECT count(*) AS fact_rows, count(DISTINCT customer_id) AS customers,
           count(DISTINCT product_id) AS product_ids,
           count(DISTINCT (product_id, product_name)) AS product_members,
           count(DISTINCT (country, state, city, postal_code)) AS locations,
           count(DISTINCT order_id) AS orders, sum(written_sales) AS total_sales,
           sum(written_profit) AS total_profit, sum(quantity) AS total_quantity
    FROM $source_lines
), stored AS (
    SELECT count(*) AS fact_rows,
           (SELECT count(DISTINCT customer_id) FROM dim_customer) AS customers,
           (SELECT count(DISTINCT product_id) FROM dim_product) AS product_ids,
           (SELECT count(*) FROM dim_product) AS product_members,
           (SELECT count(*) FROM dim_location) AS locations,
           count(DISTINCT order_id) AS orders, sum(sales) AS total_sales,
           sum(profit) AS total_profit, sum(quantity) AS total_quantity
    FROM fact_sales
)
SELECT name AS check_name, s.value AS source_value, w.value AS warehouse_value,
       w.value - s.value AS difference, if(abs(difference) <= 0.0001, 'PASS', 'FAIL') AS status
FROM (UNPIVOT (SELECT coalesce(COLUMNS(*), 0)::DECIMAL(38,18) FROM sent) ON COLUMNS(*)) s
JOIN (UNPIVOT (SELECT coalesce(COLUMNS(*), 0)::DECIMAL(38,18) FROM stored) ON COLUMNS(*)) w
USING (name)
