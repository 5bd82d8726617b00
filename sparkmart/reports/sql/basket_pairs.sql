WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY product_key) AS orders
    FROM (SELECT DISTINCT order_id, product_key FROM fact_sales JOIN dim_product USING (product_key))
)
SELECT a.product_key AS product_key_a, b.product_key AS product_key_b, count(*) AS orders_together,
       a.orders AS orders_a, b.orders AS orders_b,
       orders_together / orders_a AS confidence_a, orders_together / orders_b AS confidence_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM held) / (orders_a * orders_b) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_key < b.product_key
GROUP BY 1, 2, 4, 5
HAVING orders_together >= 2
