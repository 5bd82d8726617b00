SELECT *, sum(month_sales) OVER so_far AS running_sales,
       sum(month_profit) OVER so_far AS running_profit
FROM $month_totals
WINDOW so_far AS (ORDER BY month_start)
