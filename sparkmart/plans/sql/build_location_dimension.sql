SELECT row_number() OVER (ORDER BY country, state, city, postal_code) AS location_key,
       country, state, city, postal_code, arg_min(region, row_id) AS region
FROM $clean_feed
GROUP BY country, state, city, postal_code
