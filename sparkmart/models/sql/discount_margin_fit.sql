WITH fits AS (
    SELECT category, sub_category, count(*) AS order_lines,
           if(count(DISTINCT discount) > 1, regr_intercept(profit / sales, discount), NULL)
               AS intercept,
           if(count(DISTINCT discount) > 1, regr_slope(profit / sales, discount), NULL) AS slope,
           if(slope < -0.000001, -intercept / slope, NULL) AS break_even_discount
    FROM fact_sales JOIN dim_product USING (product_key)
    WHERE sales > 0 AND discount BETWEEN 0 AND 1
    GROUP BY category, sub_category
)
SELECT category, sub_category, order_lines,
       if(abs(intercept) <= 1e-9, 0, intercept) AS intercept,
       if(abs(slope) <= 1e-9, 0, slope) AS slope,
       if(abs(break_even_discount) <= 1e-9, 0, break_even_discount) AS break_even_discount
FROM fits
