WITH RECURSIVE links AS (
    SELECT a.product_key AS here, b.product_key AS there
    FROM dim_product a JOIN dim_product b USING (product_id)
    UNION
    SELECT a.product_key, b.product_key FROM dim_product a JOIN dim_product b USING (product_name)
), reached(origin, product_key) AS (
    SELECT here, here FROM links GROUP BY here HAVING here = min(there)
    UNION
    SELECT origin, there FROM reached JOIN links ON here = product_key AND there > origin
)
SELECT product_key, group_key, count(*) OVER members AS group_members,
       count(DISTINCT product_id) OVER members AS group_ids,
       count(DISTINCT product_name) OVER members AS group_names
FROM (SELECT product_key, min(origin) AS group_key FROM reached GROUP BY ALL)
JOIN dim_product USING (product_key)
WINDOW members AS (PARTITION BY group_key)
