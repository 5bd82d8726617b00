WITH rejected AS $rejected_feed_rows,
kept AS $clean_feed,
gates AS (
    SELECT gate, (SELECT count(*) FROM rejected WHERE contains(reasons, gate)) AS violations
    FROM unnest(['missing_value', 'bad_date', 'bad_number', 'duplicate_row_id',
                 'quantity_not_positive', 'sales_negative', 'discount_out_of_range',
                 'ship_before_order']) listed(gate)
    UNION ALL
    SELECT 'customer_conflict', count(*) FROM $build_customer_dimension WHERE has_conflict
    UNION ALL
    SELECT 'product_conflict', count(*) FROM $build_product_dimension WHERE has_conflict
    UNION ALL
    SELECT 'duplicate_order_product', count(*)
    FROM (SELECT 1 FROM kept GROUP BY order_id, product_id, product_name HAVING count(*) > 1)
    UNION ALL
    SELECT 'too_long', count(*)
    FROM kept
    WHERE greatest(len(customer_id), len(postal_code)) > 20
       OR greatest(len(order_id), len(ship_mode), len(segment), len(product_id)) > 30
       OR greatest(len(category), len(sub_category), len(region)) > 50
       OR greatest(len(country), len(state), len(city)) > 100
)
SELECT *, if(violations = 0, 'PASS', 'FAIL') AS status, sum(violations) OVER () = 0 AS published
FROM gates
