WITH saved(report_name, rows_written) AS (
    SELECT 'report_abc_classes', count(*) FROM $abc_classes UNION ALL
    SELECT 'report_below_category_average', count(*) FROM $below_category_average UNION ALL
    SELECT 'report_category_discounts', count(*) FROM $category_discounts UNION ALL
    SELECT 'report_category_profit', count(*) FROM $category_profit UNION ALL
    SELECT 'report_discount_bands', count(*) FROM $discount_bands UNION ALL
    SELECT 'report_executive_kpis', count(*) FROM $executive_kpis UNION ALL
    SELECT 'report_frequent_customers', count(*) FROM $frequent_customers UNION ALL
    SELECT 'report_loss_categories', count(*) FROM $loss_categories UNION ALL
    SELECT 'report_loss_cities', count(*) FROM $loss_cities UNION ALL
    SELECT 'report_loss_lines_by_state', count(*) FROM $loss_lines_by_state UNION ALL
    SELECT 'report_loss_products', count(*) FROM $loss_products UNION ALL
    SELECT 'report_loss_share_by_product', count(*) FROM $loss_share_by_product UNION ALL
    SELECT 'report_loss_share_by_state', count(*) FROM $loss_share_by_state UNION ALL
    SELECT 'report_loss_share_by_sub_category', count(*) FROM $loss_share_by_sub_category UNION ALL
    SELECT 'report_monthly_growth', count(*) FROM $monthly_growth UNION ALL
    SELECT 'report_monthly_trend', count(*) FROM $monthly_trend UNION ALL
    SELECT 'report_moving_average', count(*) FROM $moving_average UNION ALL
    SELECT 'report_quarterly_trend', count(*) FROM $quarterly_trend UNION ALL
    SELECT 'report_repeat_customers', count(*) FROM $repeat_customers UNION ALL
    SELECT 'report_running_totals', count(*) FROM $running_totals UNION ALL
    SELECT 'report_segments', count(*) FROM $segments UNION ALL
    SELECT 'report_ship_modes', count(*) FROM $ship_modes UNION ALL
    SELECT 'report_shipping_delay', count(*) FROM $shipping_delay UNION ALL
    SELECT 'report_spend_tiers', count(*) FROM $spend_tiers UNION ALL
    SELECT 'report_state_profit', count(*) FROM $state_profit UNION ALL
    SELECT 'report_top_cities', count(*) FROM $top_cities UNION ALL
    SELECT 'report_top_customer_decile', count(*) FROM $top_customer_decile UNION ALL
    SELECT 'report_top_customers', count(*) FROM $top_customers UNION ALL
    SELECT 'report_top_products_by_profit', count(*) FROM $top_products_by_profit UNION ALL
    SELECT 'report_top_products_by_sales', count(*) FROM $top_products_by_sales UNION ALL
    SELECT 'report_top_products_per_category', count(*) FROM $top_products_per_category UNION ALL
    SELECT 'report_yearly_trend', count(*) FROM $yearly_trend
)
SELECT * FROM saved
