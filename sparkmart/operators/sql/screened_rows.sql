-- Feed rows and updates, converted, with every rule they break. Feed rows have no update_id.
WITH sent AS (
    SELECT *, row_id IS NOT NULL AND count(*) OVER (PARTITION BY row_id) > 1 AS repeated
    FROM order_feed
    UNION ALL BY NAME
    SELECT *, false AS repeated FROM feed_updates
), trimmed AS (
    SELECT update_id, changed_at, repeated, row_id, order_id AS raw_order_id,
           nullif(regexp_replace(COLUMNS(* EXCLUDE (update_id, changed_at, repeated, row_id)),
                                 '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '')
    FROM sent
), parsed AS (
    SELECT *,
           if(regexp_full_match(COLUMNS('^(.*_date)$'),
                                '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                  AND COLUMNS('^(.*_date)$') >= '0001',
              try_cast(left(COLUMNS('^(.*_date)$'), 10) AS DATE), NULL) AS 'read_\1',
           try_cast(regexp_extract(COLUMNS('^(sales|quantity|discount|profit)$'),
                                   '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
                    AS DECIMAL(38,18)) AS 'written_\1'
    FROM trimmed
), converted AS (
    SELECT *, try_cast(trunc(written_quantity) AS INT) AS read_quantity,
           try_cast(if(abs(COLUMNS('written_(sales|discount|profit)')) % 0.0002 = 0.00005,
                       trunc(COLUMNS('written_(sales|discount|profit)'), 4),
                       round(COLUMNS('written_(sales|discount|profit)'), 4))
                    AS DECIMAL(14,4)) AS 'read_\1'
    FROM parsed
)
SELECT row_id, order_id, read_order_date AS order_date, read_ship_date AS ship_date, ship_mode,
       customer_id, customer_name, segment, country, city, state,
       regexp_replace(postal_code, '^(\d+)\.0$', '\1') AS postal_code, region,
       product_id, category, sub_category, product_name,
       read_sales AS sales, read_quantity AS quantity,
       try_cast(read_discount AS DECIMAL(5,4)) AS discount, read_profit AS profit,
       update_id, changed_at, raw_order_id, COLUMNS('written_'),
       concat_ws(',',
           if(row_id || order_id || c.order_date || c.ship_date || ship_mode || customer_id
              || customer_name || segment || country || city || state || c.postal_code || region
              || product_id || category || sub_category || product_name
              || c.sales || c.quantity || c.discount || c.profit IS NULL, 'missing_value', NULL),
           if(c.order_date NOT NULL AND read_order_date IS NULL
              OR c.ship_date NOT NULL AND read_ship_date IS NULL, 'bad_date', NULL),
           if(c.sales NOT NULL AND read_sales IS NULL
              OR c.quantity NOT NULL AND read_quantity IS NULL
              OR c.discount NOT NULL AND read_discount IS NULL
              OR c.profit NOT NULL AND read_profit IS NULL, 'bad_number', NULL),
           if(repeated, 'duplicate_row_id', NULL),
           if(read_quantity <= 0, 'quantity_not_positive', NULL),
           if(read_sales < 0, 'sales_negative', NULL),
           if(read_discount NOT BETWEEN 0 AND 1, 'discount_out_of_range', NULL),
           if(read_ship_date < read_order_date, 'ship_before_order', NULL)) AS reasons
FROM converted c
