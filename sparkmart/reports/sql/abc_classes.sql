WITH members AS (
    SELECT total_sales, sum(total_sales) OVER () AS everything,
           sum(total_sales) OVER (ORDER BY total_sales DESC, product_key) - total_sales AS ahead
    FROM $product_totals
)
SELECT CASE WHEN ahead < 0.80 * everything THEN 'A: first ~80%'
            WHEN ahead < 0.95 * everything THEN 'B: next ~15%'
            ELSE 'C: final ~5%' END AS abc_class,
       count(*) AS product_members, sum(total_sales) AS class_sales,
       (100 * class_sales / nullif(everything, 0))::DECIMAL(28,9)::DECIMAL(24,2)
           AS portfolio_sales_percent
FROM members
GROUP BY abc_class, everything
