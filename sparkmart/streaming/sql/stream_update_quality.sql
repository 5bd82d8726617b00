SELECT change_day, sum(copies)::BIGINT AS deliveries, count(*) AS updates,
       count(*) FILTER (reasons <> '') AS rejected_updates,
       coalesce(sum(sales) FILTER (reasons = ''), 0) AS accepted_sales
FROM (
    SELECT update_id, make_timestamp(epoch_us(changed_at))::DATE AS change_day, reasons, sales,
           count(*) AS copies
    FROM $screened_rows
    WHERE update_id IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
