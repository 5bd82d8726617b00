WITH tested AS (
    SELECT 'fact_sales' AS table_name, sales_key AS row_key,
           count(*) OVER (PARTITION BY source_row_id) > 1 AS duplicate_natural_key,
           len(order_id) > 30 OR len(ship_mode) > 30 AS too_long,
           count(*) OVER (PARTITION BY order_id, product_key) > 1 AS duplicate_order_product,
           order_date_key NOT IN (SELECT date_key FROM dim_date) AS unknown_order_date_key,
           ship_date_key NOT IN (SELECT date_key FROM dim_date) AS unknown_ship_date_key,
           customer_key NOT IN (SELECT customer_key FROM dim_customer) AS unknown_customer_key,
           product_key NOT IN (SELECT product_key FROM dim_product) AS unknown_product_key,
           location_key NOT IN (SELECT location_key FROM dim_location) AS unknown_location_key,
           quantity <= 0 AS quantity_not_positive, sales < 0 AS sales_negative,
           discount NOT BETWEEN 0 AND 1 AS discount_out_of_range
    FROM fact_sales
), dimensions(table_name, row_key, duplicate_natural_key, too_long) AS (
    SELECT 'dim_date', date_key, count(*) OVER (PARTITION BY full_date) > 1,
           len(month_name) > 12 OR len(day_of_week) > 12
    FROM dim_date
    UNION ALL
    SELECT 'dim_customer', customer_key, count(*) OVER (PARTITION BY customer_id) > 1,
           len(customer_id) > 20 OR len(segment) > 30
    FROM dim_customer
    UNION ALL
    SELECT 'dim_product', product_key, count(*) OVER (PARTITION BY product_id, product_name) > 1,
           len(product_id) > 30 OR len(category) > 50 OR len(sub_category) > 50
    FROM dim_product
    UNION ALL
    SELECT 'dim_location', location_key,
           count(*) OVER (PARTITION BY country, state, city, postal_code) > 1,
           greatest(len(country), len(state), len(city)) > 100
               OR len(postal_code) > 20 OR len(region) > 50
    FROM dim_location
)
SELECT table_name, row_key, name AS rule
FROM (
    UNPIVOT (FROM tested UNION ALL BY NAME FROM dimensions)
    ON COLUMNS(* EXCLUDE (table_name, row_key))
)
WHERE value
