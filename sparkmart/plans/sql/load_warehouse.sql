WITH calendar AS $build_calendar
SELECT (SELECT count(*) FROM order_feed) AS feed_rows,
       (SELECT count(*) FROM order_feed) - count(*) AS rejected_rows,
       (SELECT count(*) FROM calendar) AS date_rows,
       count(DISTINCT customer_id) AS customer_rows,
       count(DISTINCT (product_id, product_name)) AS product_rows,
       count(DISTINCT (country, state, city, postal_code)) AS location_rows,
       count(*) AS fact_rows, 0::BIGINT AS unresolved_keys,
       min(order_date) AS first_date, max(ship_date) AS last_date,
       (SELECT count(*) FROM calendar WHERE is_weekend) AS weekend_days,
       coalesce(sum(sales), 0) AS total_sales, coalesce(sum(profit), 0) AS total_profit,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       coalesce(sum(written_sales), 0) AS raw_sales, coalesce(sum(written_profit), 0) AS raw_profit
FROM $source_lines
