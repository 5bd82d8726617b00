WITH stored_lines AS (
    SELECT f.*, o.full_date AS order_date, s.full_date AS ship_date, customer_id,
           product_id, product_name, country, state, city, postal_code
    FROM fact_sales f
    LEFT JOIN dim_date o ON o.date_key = order_date_key
    LEFT JOIN dim_date s ON s.date_key = ship_date_key
    LEFT JOIN dim_customer USING (customer_key)
    LEFT JOIN dim_product USING (product_key)
    LEFT JOIN dim_location USING (location_key)
), described (table_name, is_new, parts, cells, sales) AS (
    SELECT 'fact_sales', is_new, [source_row_id::VARCHAR], MAP {
        'order_id': order_id,
        'order_date_key': order_date::VARCHAR, 'ship_date_key': ship_date::VARCHAR,
        'customer_key': customer_id, 'product_key': product_id || chr(0) || product_name,
        'location_key': country || chr(0) || state || chr(0) || city || chr(0) || postal_code,
        'ship_mode': ship_mode, 'sales': sales::VARCHAR, 'quantity': quantity::VARCHAR,
        'discount': discount::VARCHAR, 'profit': profit::VARCHAR}, sales
    FROM (SELECT *, false AS is_new FROM stored_lines
          UNION ALL BY NAME SELECT *, row_id AS source_row_id, true AS is_new FROM $clean_feed)
    UNION ALL
    SELECT 'dim_date', is_new, [full_date::VARCHAR], MAP {
        'calendar_year': calendar_year::VARCHAR, 'calendar_quarter': calendar_quarter::VARCHAR,
        'calendar_month': calendar_month::VARCHAR, 'month_name': month_name,
        'day_of_month': day_of_month::VARCHAR, 'day_of_week': day_of_week,
        'is_weekend': is_weekend::VARCHAR}, NULL
    FROM (SELECT *, false AS is_new FROM dim_date UNION ALL SELECT *, true FROM $build_calendar)
    UNION ALL
    SELECT 'dim_customer', is_new, [customer_id],
           MAP {'customer_name': customer_name, 'segment': segment}, NULL
    FROM (SELECT *, false AS is_new FROM dim_customer
          UNION ALL BY NAME SELECT *, true AS is_new FROM $build_customer_dimension)
    UNION ALL
    SELECT 'dim_product', is_new, [product_id, product_name],
           MAP {'category': category, 'sub_category': sub_category}, NULL
    FROM (SELECT *, false AS is_new FROM dim_product
          UNION ALL BY NAME SELECT *, true AS is_new FROM $build_product_dimension)
    UNION ALL
    SELECT 'dim_location', is_new, [country, state, city, postal_code], MAP {'region': region}, NULL
    FROM (SELECT *, false AS is_new FROM dim_location
          UNION ALL BY NAME SELECT *, true AS is_new FROM $build_location_dimension)
), sides AS (
    SELECT table_name, parts, any_value(map_keys(cells)) AS names,
           coalesce(list(cells) FILTER (NOT is_new), []) AS olds,
           coalesce(list(cells) FILTER (is_new), []) AS news,
           sum(if(is_new, sales, -sales)) AS sales_change
    FROM described
    GROUP BY table_name, parts
)
SELECT table_name, array_to_string(parts, '|') AS natural_key,
       CASE WHEN olds = [] THEN 'added' WHEN news = [] THEN 'removed' ELSE 'changed' END AS change,
       len(olds) AS old_rows, len(news) AS new_rows, changed_columns, sales_change
FROM (
    SELECT *, coalesce(array_to_string([c FOR c IN names IF true IN flatten(
        [[coalesce(o[c] <> n[c], true) FOR n IN news] FOR o IN olds])], ','), '') AS changed_columns
    FROM sides
)
WHERE old_rows <> new_rows OR changed_columns <> ''
