WITH first_shipments AS (
    SELECT DISTINCT ON (order_id, ship_mode) ship_mode, shipped.full_date - line.full_date AS days
    FROM $dated_lines line JOIN dim_date shipped ON shipped.date_key = ship_date_key
    ORDER BY days
)
SELECT ship_mode, count(*) AS number_of_orders,
       avg(days)::DECIMAL(28,9)::DECIMAL(24,2) AS average_shipping_days,
       min(days)::INT AS minimum_shipping_days, max(days)::INT AS maximum_shipping_days
FROM first_shipments
GROUP BY ALL
