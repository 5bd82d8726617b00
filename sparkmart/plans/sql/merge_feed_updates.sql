WITH found AS (
    SELECT *, row_id IN (SELECT source_row_id FROM fact_sales) AS stored,
           (SELECT min(date_key) FROM dim_date WHERE full_date = order_date) AS ordered,
           (SELECT min(date_key) FROM dim_date WHERE full_date = ship_date) AS shipped,
           (SELECT min(customer_key) FROM dim_customer d WHERE d.customer_id = w.customer_id)
               AS customer,
           (SELECT min(product_key) FROM dim_product d
            WHERE d.product_id = w.product_id AND d.product_name = w.product_name) AS product,
           (SELECT min(location_key) FROM dim_location d
            WHERE d.country = w.country AND d.state = w.state AND d.city = w.city
              AND d.postal_code = w.postal_code) AS place
    FROM $stream_load_updates w
), new_days AS (
    SELECT day, strftime(day, '%Y%m%d')::BIGINT AS number,
           number IN (SELECT date_key FROM dim_date) AS taken
    FROM (SELECT order_date FROM found WHERE ordered IS NULL
          UNION SELECT ship_date FROM found WHERE shipped IS NULL) unknown(day)
), day_keys AS (
    SELECT day, if(taken, greatest((SELECT max(date_key) FROM dim_date), max(number) OVER ())
                          + row_number() OVER (PARTITION BY taken ORDER BY day), number) AS key
    FROM new_days
), keyed AS (
    SELECT row_id AS source_row_id, order_id,
           coalesce(ordered, (SELECT key FROM day_keys WHERE day = order_date)) AS order_date_key,
           coalesce(shipped, (SELECT key FROM day_keys WHERE day = ship_date)) AS ship_date_key,
           coalesce(customer, (SELECT coalesce(max(customer_key), 0) FROM dim_customer)
               + dense_rank() OVER (PARTITION BY customer ORDER BY customer_id)) AS customer_key,
           coalesce(product, (SELECT coalesce(max(product_key), 0) FROM dim_product)
               + dense_rank() OVER (PARTITION BY product ORDER BY product_id, product_name))
               AS product_key,
           coalesce(place, (SELECT coalesce(max(location_key), 0) FROM dim_location)
               + dense_rank() OVER (PARTITION BY place ORDER BY country, state, city, postal_code))
               AS location_key,
           ship_mode, sales, quantity, discount, profit, stored
    FROM found
)
SELECT *, 'kept' AS action FROM fact_sales ANTI JOIN keyed USING (source_row_id)
UNION ALL
SELECT sales_key, keyed.* EXCLUDE stored, 'updated' FROM keyed JOIN fact_sales USING (source_row_id)
UNION ALL
SELECT (SELECT coalesce(max(sales_key), 0) FROM fact_sales)
           + row_number() OVER (ORDER BY source_row_id),
       * EXCLUDE stored, 'inserted'
FROM keyed
WHERE NOT stored
