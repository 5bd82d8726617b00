SELECT access_path, count(row_id) AS order_lines,
       coalesce(sum(sales), 0) AS total_sales, coalesce(sum(profit), 0) AS total_profit
FROM unnest(['order_date', 'ship_date', 'customer', 'product', 'location']) paths(access_path)
LEFT JOIN $clean_feed ON CASE access_path
    WHEN 'order_date' THEN order_date BETWEEN '2015-01-01' AND '2015-12-31'
    WHEN 'ship_date' THEN ship_date BETWEEN '2016-10-01' AND '2016-12-31'
    WHEN 'customer' THEN customer_id = 'C-100000000'
    WHEN 'product' THEN product_id = 'SKU-100000000'
    WHEN 'location' THEN state = 'Brenmark' END
GROUP BY access_path
