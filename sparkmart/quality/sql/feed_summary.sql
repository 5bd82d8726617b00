WITH feed AS $data_rows,
cells AS MATERIALIZED $feed_cells
SELECT count(DISTINCT line) AS data_rows, count(*) - count(text) AS missing_cells,
       count(DISTINCT line) - (SELECT count(*) FROM (SELECT DISTINCT * FROM feed))
           AS duplicate_rows,
       (SELECT count(row_id) FROM (SELECT row_id FROM feed GROUP BY 1 HAVING count(*) > 1))
           AS duplicate_row_ids,
       count(*) FILTER (column_name = 'order_date' AND day IS NULL) AS bad_order_dates,
       count(*) FILTER (column_name = 'ship_date' AND day IS NULL) AS bad_ship_dates,
       min(day) FILTER (column_name = 'order_date') AS first_order_date,
       max(day) FILTER (column_name = 'order_date') AS last_order_date,
       min(day) FILTER (column_name = 'ship_date') AS first_ship_date,
       max(day) FILTER (column_name = 'ship_date') AS last_ship_date,
       (SELECT count(*) FROM cells o JOIN cells s USING (line)
        WHERE o.column_name = 'order_date' AND s.column_name = 'ship_date' AND s.day < o.day)
           AS ship_before_order,
       count(text) FILTER (column_name = 'quantity'
                           AND (number > 0 AND number = floor(number)) IS NOT TRUE)
           AS invalid_quantities,
       count(*) FILTER (column_name = 'sales' AND number <= 0) AS nonpositive_sales,
       count(*) FILTER (column_name = 'discount' AND number NOT BETWEEN 0 AND 1)
           AS invalid_discounts,
       count(*) FILTER (column_name = 'profit' AND number < 0) AS loss_rows,
       count(*) FILTER (raw_value <> coalesce(text, '')) AS padded_cells
FROM cells
