SELECT sales_key, source_row_id, order_id,
       ordered.full_date AS order_date, shipped.full_date AS ship_date, ship_mode,
       customer_key, customer_id, customer_name, segment AS customer_segment,
       product_key, product_id, product_name,
       category AS product_category, sub_category AS product_subcategory,
       location_key, country, region, state, city, postal_code, sales, profit, quantity, discount,
       ordered.calendar_year::INT AS order_year, ordered.calendar_quarter::INT AS order_quarter,
       ordered.calendar_month::INT AS order_month, ordered.month_name AS order_month_name,
       ordered.is_weekend AS order_is_weekend
FROM fact_sales
JOIN dim_date ordered ON ordered.date_key = order_date_key
JOIN dim_date shipped ON shipped.date_key = ship_date_key
JOIN dim_customer USING (customer_key)
JOIN dim_product USING (product_key)
JOIN dim_location USING (location_key)
