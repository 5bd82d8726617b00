WITH kept AS $clean_feed,
broken AS $constraint_violations,
expected AS (
    SELECT count(*) AS rows_fact, coalesce(max(ship_date) - min(order_date) + 1, 0) AS rows_date,
           count(DISTINCT customer_id) AS rows_customer, rows_customer AS distinct_customer_ids,
           count(DISTINCT (product_id, product_name)) AS rows_product,
           count(DISTINCT product_id) AS distinct_product_ids,
           count(DISTINCT (country, state, city, postal_code)) AS rows_location,
           rows_location AS distinct_locations,
           count(DISTINCT product_id) FILTER (names > 1) AS product_ids_with_several_names,
           count(DISTINCT order_id) AS distinct_orders, count(*) FILTER (profit < 0) AS loss_lines,
           coalesce(sum(sales), 0) AS total_sales, coalesce(sum(profit), 0) AS total_profit,
           coalesce(sum(quantity), 0) AS total_quantity
    FROM (SELECT *, count(DISTINCT product_name) OVER (PARTITION BY product_id) AS names FROM kept)
), facts AS (
    SELECT count(*) AS rows_fact, count(DISTINCT order_id) AS distinct_orders,
           count(*) FILTER (profit < 0) AS loss_lines,
           coalesce(sum(sales), 0) AS total_sales, coalesce(sum(profit), 0) AS total_profit,
           coalesce(sum(quantity), 0) AS total_quantity,
           count(DISTINCT source_row_id) FILTER (copies > 1) AS duplicate_fact,
           count(DISTINCT (order_id, product_key)) FILTER (pairs > 1) AS duplicate_order_product,
           count(*) FILTER (shipped.full_date < ordered.full_date) AS ship_before_order
    FROM (
        SELECT *, count(*) OVER (PARTITION BY source_row_id) AS copies,
               count(*) OVER (PARTITION BY order_id, product_key) AS pairs
        FROM fact_sales
    )
    LEFT JOIN dim_date ordered ON ordered.date_key = order_date_key
    LEFT JOIN dim_date shipped ON shipped.date_key = ship_date_key
), dates AS (
    SELECT count(*) AS rows_date, count(DISTINCT full_date) FILTER (copies > 1) AS duplicate_date,
           greatest(date_diff('day', min(full_date), max(full_date)) + 1 - rows_date, 0)
               AS missing_days,
           count(*) FILTER (is_weekend <> (isodow(full_date) > 5)) AS weekend_mismatches
    FROM (SELECT *, count(*) OVER (PARTITION BY full_date) AS copies FROM dim_date)
), customers AS (
    SELECT count(*) AS rows_customer, count(DISTINCT customer_id) AS distinct_customer_ids,
           count(DISTINCT customer_id) FILTER (copies > 1) AS duplicate_customer,
           count(*) FILTER (customer_key NOT IN (SELECT customer_key FROM fact_sales))
               AS unused_customer
    FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) AS copies FROM dim_customer)
), products AS (
    SELECT count(*) AS rows_product, count(DISTINCT product_id) AS distinct_product_ids,
           count(DISTINCT product_id) FILTER (names > 1) AS product_ids_with_several_names,
           count(DISTINCT (product_id, product_name)) FILTER (copies > 1) AS duplicate_product,
           count(*) FILTER (product_key NOT IN (SELECT product_key FROM fact_sales))
               AS unused_product
    FROM (
        SELECT *, count(*) OVER (PARTITION BY product_id, product_name) AS copies,
               count(DISTINCT product_name) OVER (PARTITION BY product_id) AS names
        FROM dim_product
    )
), locations AS (
    SELECT count(*) AS rows_location, count(DISTINCT place) AS distinct_locations,
           count(DISTINCT place) FILTER (copies > 1) AS duplicate_location,
           count(*) FILTER (location_key NOT IN (SELECT location_key FROM fact_sales))
               AS unused_location
    FROM (
        SELECT location_key, [country, state, city, postal_code] AS place,
               count(*) OVER (PARTITION BY country, state, city, postal_code) AS copies
        FROM dim_location
    )
), actual AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM facts, dates, customers, products, locations)
    ON COLUMNS(*)
), rule_counts AS (
    SELECT name, (SELECT count(*) FROM broken WHERE rule = counted)::VARCHAR AS value
    FROM (VALUES ('orphan_order_date_key', 'unknown_order_date_key'),
                 ('orphan_ship_date_key', 'unknown_ship_date_key'),
                 ('orphan_customer_key', 'unknown_customer_key'),
                 ('orphan_product_key', 'unknown_product_key'),
                 ('orphan_location_key', 'unknown_location_key'),
                 ('invalid_quantity', 'quantity_not_positive'),
                 ('invalid_sales', 'sales_negative'),
                 ('invalid_discount', 'discount_out_of_range')) pairs(name, counted)
), null_counts(name, per_column) AS (
    SELECT 'nulls_fact', [UNPACK(count(*) - count(COLUMNS(*)))] FROM fact_sales
    UNION ALL SELECT 'nulls_date', [UNPACK(count(*) - count(COLUMNS(*)))] FROM dim_date
    UNION ALL SELECT 'nulls_customer', [UNPACK(count(*) - count(COLUMNS(*)))] FROM dim_customer
    UNION ALL SELECT 'nulls_product', [UNPACK(count(*) - count(COLUMNS(*)))] FROM dim_product
    UNION ALL SELECT 'nulls_location', [UNPACK(count(*) - count(COLUMNS(*)))] FROM dim_location
)
SELECT name AS check_name, coalesce(wanted.value, '0') AS expected, found.value AS actual,
       if(coalesce(wanted.value, '0') = found.value, 'PASS', 'FAIL') AS status
FROM (
    FROM actual
    UNION ALL FROM rule_counts
    UNION ALL SELECT name, list_sum(per_column)::VARCHAR FROM null_counts
) found
LEFT JOIN (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM expected) ON COLUMNS(*)) wanted USING (name)
