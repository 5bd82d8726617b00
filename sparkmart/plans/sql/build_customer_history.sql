WITH observed AS (
    (SELECT customer_id, customer_name, segment, changed_at
     FROM $valid_corrections
     QUALIFY update_id = max(update_id) OVER (PARTITION BY customer_id, changed_at))
    UNION ALL
    (SELECT customer_id, customer_name, segment, NULL
     FROM dim_customer
     QUALIFY customer_key = min(customer_key) OVER (PARTITION BY customer_id))
), opened AS (
    FROM observed
    QUALIFY [customer_name, segment] IS DISTINCT FROM
        lag([customer_name, segment]) OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
)
SELECT customer_id, row_number() OVER in_time AS version, customer_name, segment,
       changed_at AS valid_from, lead(changed_at) OVER in_time AS valid_to,
       valid_to IS NULL AS is_current
FROM opened
WINDOW in_time AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
