SELECT strftime(full_date, '%Y%m%d')::BIGINT AS date_key, full_date,
       year(full_date)::SMALLINT AS calendar_year, quarter(full_date)::SMALLINT AS calendar_quarter,
       month(full_date)::SMALLINT AS calendar_month, monthname(full_date) AS month_name,
       day(full_date)::SMALLINT AS day_of_month, dayname(full_date) AS day_of_week,
       isodow(full_date) > 5 AS is_weekend
FROM (
    SELECT unnest(generate_series(min(order_date), max(ship_date), INTERVAL 1 DAY))::DATE
               AS full_date
    FROM $clean_feed
)
