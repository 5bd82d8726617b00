SELECT row_number() OVER (ORDER BY product_id, product_name) AS product_key,
       product_id, product_name,
       arg_min(category, row_id) AS category, arg_min(sub_category, row_id) AS sub_category,
       count(DISTINCT category) > 1 OR count(DISTINCT sub_category) > 1 AS has_conflict
FROM $clean_feed
GROUP BY product_id, product_name
