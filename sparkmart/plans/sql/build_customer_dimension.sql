SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, customer_id,
       arg_min(customer_name, row_id) AS customer_name, arg_min(segment, row_id) AS segment,
       count(DISTINCT customer_name) > 1 OR count(DISTINCT segment) > 1 AS has_conflict
FROM $clean_feed
GROUP BY customer_id
