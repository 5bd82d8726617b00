-- Each request's matching lines, with the date and the customer of their order.
SELECT request_id, lower(trim(period_name, ' ')) AS period, order_id, sales, profit, quantity,
       min(order_date) OVER whole_order AS opened, min(customer_id) OVER whole_order AS buyer
FROM kpi_requests request JOIN $sales_detail line
  ON order_date BETWEEN coalesce(start_date, order_date) AND coalesce(end_date, order_date)
 AND product_category = coalesce(request.category, product_category)
 AND line.region = coalesce(request.region, line.region)
WINDOW whole_order AS (PARTITION BY request_id, order_id)
