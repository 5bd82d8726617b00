SELECT sales_key, source_row_id AS row_id, order_id, order_date, ship_date, ship_mode,
       customer_id, customer_name, customer_segment AS segment,
       country, city, state, postal_code, region,
       product_id, product_category AS category, product_subcategory AS sub_category, product_name,
       sales, quantity, discount, profit
FROM $sales_detail
