WITH rolled AS (
    SELECT product_category AS category, product_subcategory AS sub_category,
           sum(sales) AS sales, sum(profit) AS profit, sum(quantity)::BIGINT AS quantity
    FROM $sales_detail
    GROUP BY ALL
)
SELECT category, sub_category, coalesce(sales, 0) AS total_sales,
       coalesce(profit, 0) AS total_profit, coalesce(quantity, 0) AS total_quantity,
       coalesce(sales, 0) = report.total_sales AND coalesce(profit, 0) = report.total_profit
           AND coalesce(quantity, 0) = report.total_quantity AS matches_fact
FROM $category_profit report LEFT JOIN rolled USING (category, sub_category)
