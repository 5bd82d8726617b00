WITH marked AS (
    SELECT source_row_id, order_id, product_key,
           CASE WHEN filled < 12 THEN 'null_value'
                WHEN len(order_id) > 30 OR len(ship_mode) > 30 THEN 'too_long'
                WHEN quantity <= 0 OR sales < 0 OR discount NOT BETWEEN 0 AND 1 THEN 'out_of_range'
                WHEN count(*) OVER (PARTITION BY source_row_id) > 1
                  OR source_row_id IN (SELECT source_row_id FROM fact_sales) THEN 'duplicate_row_id'
                WHEN count(*) OVER (PARTITION BY order_id, product_key) > 1
                  OR (order_id, product_key) IN (SELECT order_id, product_key FROM fact_sales)
                    THEN 'duplicate_order_product'
                WHEN order_date_key IN (SELECT date_key FROM dim_date)
                 AND ship_date_key IN (SELECT date_key FROM dim_date)
                 AND customer_key IN (SELECT customer_key FROM dim_customer)
                 AND product_key IN (SELECT product_key FROM dim_product)
                 AND location_key IN (SELECT location_key FROM dim_location) THEN 'inserted'
                ELSE 'unknown_key' END AS status
    FROM (SELECT *, list_count([UNPACK(COLUMNS(*)::VARCHAR)]) AS filled FROM fact_inserts)
)
SELECT *,
       if(status = 'inserted',
          (SELECT coalesce(max(sales_key), 0) FROM fact_sales)
              + row_number() OVER (PARTITION BY status ORDER BY source_row_id),
          NULL) AS sales_key
FROM marked
