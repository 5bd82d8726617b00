WITH amounts AS (
    SELECT category, true AS sent, written_sales AS sales, written_profit AS profit
    FROM $source_lines
    UNION ALL
    SELECT category, false, sales, profit FROM fact_sales JOIN dim_product USING (product_key)
)
SELECT category, name AS measure, coalesce(sum(value) FILTER (sent), 0) AS source_total,
       coalesce(sum(value) FILTER (NOT sent), 0) AS warehouse_total,
       warehouse_total - source_total AS difference,
       if(abs(difference) <= 0.0001, 'PASS', 'FAIL') AS status
FROM (UNPIVOT amounts ON sales, profit)
GROUP BY category, name
