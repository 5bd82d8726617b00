WITH stored AS (
    SELECT row_id, order_date, ship_date, sales, quantity, discount, profit,
           regexp_replace(COLUMNS(* EXCLUDE (sales_key, row_id, order_date, ship_date,
                                             sales, quantity, discount, profit)),
                          '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    FROM $export_flat_feed
), ids AS (
    SELECT row_id, count(s.order_id) AS source_rows, count(w.order_id) AS warehouse_rows,
           concat_ws(',',
               max('order_id') FILTER (s.order_id <> w.order_id),
               max('order_date') FILTER (s.order_date <> w.order_date),
               max('ship_date') FILTER (s.ship_date <> w.ship_date),
               max('ship_mode') FILTER (s.ship_mode <> w.ship_mode),
               max('customer_id') FILTER (s.customer_id <> w.customer_id),
               max('customer_name') FILTER (s.customer_name <> w.customer_name),
               max('segment') FILTER (s.segment <> w.segment),
               max('country') FILTER (s.country <> w.country),
               max('city') FILTER (s.city <> w.city),
               max('state') FILTER (s.state <> w.state),
               max('postal_code') FILTER (s.postal_code <> w.postal_code),
               max('region') FILTER (s.region <> w.region),
               max('product_id') FILTER (s.product_id <> w.product_id),
               max('category') FILTER (s.category <> w.category),
               max('sub_category') FILTER (s.sub_category <> w.sub_category),
               max('product_name') FILTER (s.product_name <> w.product_name),
               max('sales') FILTER (abs(written_sales - w.sales) > 0.0001),
               max('quantity') FILTER (s.quantity <> w.quantity),
               max('discount') FILTER (abs(written_discount - w.discount) > 0.0001),
               max('profit') FILTER (abs(written_profit - w.profit) > 0.0001)) AS differing_columns
    FROM $source_lines s FULL JOIN stored w USING (row_id)
    GROUP BY row_id
)
SELECT row_id,
       CASE WHEN warehouse_rows = 0 THEN 'missing_in_warehouse'
            WHEN source_rows = 0 THEN 'missing_in_source'
            WHEN warehouse_rows > 1 THEN 'repeated'
            WHEN differing_columns <> '' THEN 'different' END AS status,
       warehouse_rows, differing_columns
FROM ids
WHERE status IS NOT NULL
