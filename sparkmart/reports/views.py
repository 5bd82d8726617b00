"""Six reporting views. All use only lines whose five foreign keys resolve, so totals reconcile.

Lines are aggregated to orders, then rolled up to months and customers. Per-order averages are
therefore always computed at order grain rather than line grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmart.functions import days
from sparkmart.functions.expressions import with_columns, named_columns
from sparkmart.functions.money import money_sum, percent
from sparkmart.operators.totals import (
    AVERAGE_ORDER_VALUE,
    MARGIN,
    SALES_AND_PROFIT,
    roll_up,
    total,
)
from sparkmart.reports.customers import spend_tier_sql
from sparkmart.reports.products import category_profit
from sparkmart.warehouse import WarehouseSource, open_warehouse

_CUSTOMER_COLUMNS = (
    "customer_key",
    "customer_id",
    "customer_name",
    "segment AS customer_segment",
)
_PRODUCT_COLUMNS = (
    "product_key",
    "product_id",
    "product_name",
    "category AS product_category",
    "sub_category AS product_subcategory",
)
_LINE_COUNTS = ("order_lines AS number_of_lines", "negative_profit_lines")
_ORDER_ATTRIBUTES = (
    *("order_date", "ship_date", "ship_mode"),
    *("customer_key", "customer_id", "customer_name", "segment"),
    *("region", "state"),
)
DETAIL_COLUMNS = (
    *("sales_key", "source_row_id", "order_id", "order_date", "ship_date", "ship_mode"),
    *_CUSTOMER_COLUMNS,
    *_PRODUCT_COLUMNS,
    *("location_key", "country", "region", "state", "city", "postal_code"),
    *("sales", "profit", "quantity", "discount"),
    "calendar_year AS order_year",
    "calendar_quarter AS order_quarter",
    "calendar_month AS order_month",
    "month_name AS order_month_name",
    "is_weekend AS order_is_weekend",
)


def sales_detail(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Return one denormalized row per fact line, with all dimensions and both date roles."""
    return open_warehouse(spark, source).wide_lines().selectExpr(*DETAIL_COLUMNS)


def _aggregate_orders(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    min_exprs = {column: f"min({column})" for column in _ORDER_ATTRIBUTES}
    return total(open_warehouse(spark, source).lines(), "order_id", **min_exprs)


def order_summary(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Return one row per order, taking the minimum of any attribute that differs across its lines."""
    return _aggregate_orders(spark, source).selectExpr(
        *("order_id", "order_date", "ship_date"),
        "datediff(ship_date, order_date) AS shipping_delay_days",
        *_CUSTOMER_COLUMNS,
        *("ship_mode", "region", "state"),
        *SALES_AND_PROFIT,
        "total_quantity",
        "order_lines AS number_of_lines",
    )


def format_monthly_kpis(monthly_totals_df: DataFrame) -> DataFrame:
    """Format totals and ``number_of_orders`` per ``month_start`` as the monthly view."""
    return monthly_totals_df.selectExpr(
        "year(month_start) AS order_year",
        "month(month_start) AS order_month",
        f"{days.month_name('month(month_start)')} AS month_name",
        *SALES_AND_PROFIT,
        MARGIN,
        "total_quantity",
        "number_of_orders",
        AVERAGE_ORDER_VALUE,
    )


def monthly_kpis(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Return monthly KPIs, attributing each order entirely to the month of its earliest line."""
    month_columns = named_columns(month_start=days.month_start("order_date"))
    return format_monthly_kpis(
        roll_up(
            _aggregate_orders(spark, source),
            *month_columns,
            number_of_orders="count(*)",
        )
    )


def customer_kpis(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Return each customer's lifetime value, order count, first and last order dates, and value tier."""
    warehouse = open_warehouse(spark, source)
    customers_df = roll_up(
        _aggregate_orders(spark, warehouse),
        "customer_key",
        number_of_orders="count(*)",
        first_order_date="min(order_date)",
        last_order_date="max(order_date)",
    )
    return warehouse.describe(customers_df, "customer").selectExpr(
        *_CUSTOMER_COLUMNS,
        *SALES_AND_PROFIT,
        "number_of_orders",
        AVERAGE_ORDER_VALUE,
        "first_order_date",
        "last_order_date",
        f"{spend_tier_sql('total_sales')} AS customer_value_tier",
    )


def product_performance(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Return sales, margin and loss metrics for each product dimension member."""
    warehouse = open_warehouse(spark, source)
    lines_df = warehouse.lines("order_date", "ship_date", "location", "customer")
    products_df = warehouse.describe(total(lines_df, "product_key"), "product")
    return products_df.selectExpr(
        *_PRODUCT_COLUMNS,
        *SALES_AND_PROFIT,
        MARGIN,
        "total_quantity",
        *_LINE_COUNTS,
        "total_profit < 0 AS is_loss_making",
    )


def format_category_region(totals_df: DataFrame) -> DataFrame:
    """Format totals per region, state and category as the profitability view."""
    loss_share_sql = percent("negative_profit_lines", "order_lines")
    return totals_df.selectExpr(
        *("region", "state", "category AS product_category"),
        *SALES_AND_PROFIT,
        MARGIN,
        *_LINE_COUNTS,
        f"{loss_share_sql} AS negative_profit_line_share_percent",
    )


def category_region(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Return profitability and the share of loss-making lines by region, state and category."""
    lines_df = open_warehouse(spark, source).lines()
    return format_category_region(total(lines_df, "region", "state", "category"))


def category_rollup_check(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Roll up the product view into the category report and reconcile it against the fact table.

    Totals differ where the view excludes lines with an unmatched date, customer or location key.
    """
    warehouse = open_warehouse(spark, source)
    group_columns = ["category", "sub_category"]
    sum_exprs = {measure: money_sum(measure) for measure in SALES_AND_PROFIT}
    sum_exprs["total_quantity"] = "sum(total_quantity)"
    view_totals_df = (
        product_performance(spark, warehouse)
        .groupBy(
            *named_columns(
                category="product_category", sub_category="product_subcategory"
            )
        )
        .agg(*named_columns(**sum_exprs))
    )
    fact_totals_df = category_profit(spark, warehouse).selectExpr(
        *group_columns, *(f"{measure} AS fact_{measure}" for measure in sum_exprs)
    )
    joined_df = with_columns(
        fact_totals_df.join(view_totals_df, group_columns, "left"),
        **{m: f"coalesce({m}, 0)" for m in sum_exprs},
    )
    totals_match_sql = " AND ".join(
        f"{measure} = fact_{measure}" for measure in sum_exprs
    )
    return joined_df.selectExpr(
        *group_columns, *sum_exprs, f"{totals_match_sql} AS matches_fact"
    )
