SELECT row_number() OVER (ORDER BY row_id) AS sales_key, row_id AS source_row_id, order_id,
       strftime(order_date, '%Y%m%d')::BIGINT AS order_date_key,
       strftime(ship_date, '%Y%m%d')::BIGINT AS ship_date_key,
       dense_rank() OVER (ORDER BY customer_id) AS customer_key,
       dense_rank() OVER (ORDER BY product_id, product_name) AS product_key,
       dense_rank() OVER (ORDER BY country, state, city, postal_code) AS location_key,
       ship_mode, sales, quantity, discount, profit
FROM $clean_feed
