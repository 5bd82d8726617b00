WITH gaps AS (
    SELECT full_date, strftime(full_date, '%Y%m%d')::BIGINT AS number,
           number IN (SELECT date_key FROM dim_date) AS taken
    FROM (SELECT unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY))::DATE
          FROM dim_date EXCEPT SELECT full_date FROM dim_date) missing(full_date)
), all_days AS (
    SELECT date_key, full_date FROM dim_date
    UNION ALL
    SELECT if(taken, greatest((SELECT max(date_key) FROM dim_date), max(number) OVER ())
                     + row_number() OVER (PARTITION BY taken ORDER BY full_date), number), full_date
    FROM gaps
), days AS (
    SELECT date_key AS old, min(date_key) OVER (PARTITION BY full_date) AS new, full_date
    FROM all_days
), customers AS (
    SELECT customer_key AS old, min(customer_key) OVER (PARTITION BY customer_id) AS new
    FROM dim_customer
), products AS (
    SELECT product_key AS old, min(product_key) OVER (PARTITION BY product_id, product_name) AS new
    FROM dim_product
), places AS (
    SELECT location_key AS old,
           min(location_key) OVER (PARTITION BY country, state, city, postal_code) AS new
    FROM dim_location
), tested AS (
    SELECT sales_key, source_row_id, order_id,
           [order_date_key, ship_date_key, customer_key, product_key, location_key] AS stored,
           [o.new, s.new, c.new, p.new, l.new] AS mended,
           CASE WHEN list_count(mended) < 5 THEN 'unknown_key'
                WHEN quantity <= 0 OR sales < 0 OR discount NOT BETWEEN 0 AND 1
                     OR greatest(length(order_id), length(ship_mode)) > 30 THEN 'bad_value'
                WHEN s.full_date < o.full_date THEN 'ship_before_order' END AS fault
    FROM fact_sales
    LEFT JOIN days o ON o.old = order_date_key
    LEFT JOIN days s ON s.old = ship_date_key
    LEFT JOIN customers c ON c.old = customer_key
    LEFT JOIN products p ON p.old = product_key
    LEFT JOIN places l ON l.old = location_key
), single AS (
    SELECT * REPLACE (coalesce(fault, if(
        sales_key > min(sales_key) OVER (PARTITION BY fault, source_row_id), 'repeated_row', NULL
    )) AS fault)
    FROM tested
)
SELECT sales_key,
       coalesce(mended[1], stored[1]) AS order_date_key,
       coalesce(mended[2], stored[2]) AS ship_date_key,
       coalesce(mended[3], stored[3]) AS customer_key,
       coalesce(mended[4], stored[4]) AS product_key,
       coalesce(mended[5], stored[5]) AS location_key,
       CASE WHEN fault NOT NULL THEN fault
            WHEN sales_key > min(sales_key) OVER (PARTITION BY fault, order_id, mended[4])
                THEN 'repeated_order_product'
            WHEN mended <> stored THEN 'rekeyed'
            ELSE 'kept' END AS action
FROM single
