"""Customer reports: top customers, segments, spend tiers, loyalty and deciles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions.expressions import (
    with_columns,
    first_matching_label,
    named_columns,
)
from sparkmart.functions.money import percent, rounded_divide
from sparkmart.operators.ranking import ntile_sql, with_row_number, with_rank
from sparkmart.operators.totals import (
    AVERAGE_ORDER_VALUE,
    DISTINCT_ORDERS,
    MARGIN,
    SALES_AND_PROFIT,
    aggregate_by_dimension,
    roll_up,
    total,
)
from sparkmart.schema import CUSTOMER
from sparkmart.warehouse import WarehouseSource, open_warehouse

# Minimum lifetime sales for the high and medium spend tiers.
HIGH_SPEND_THRESHOLD = 5000
MEDIUM_SPEND_THRESHOLD = 1000

_CUSTOMER_COLUMNS = CUSTOMER.columns[1:]
_AVERAGE_SALES = (
    f"{rounded_divide('total_sales', 'customers')} AS average_customer_sales"
)


def spend_tier_sql(
    sales_sql: str,
    high: int = HIGH_SPEND_THRESHOLD,
    medium: int = MEDIUM_SPEND_THRESHOLD,
) -> str:
    """Return a SQL expression for a customer's spend tier label."""
    return first_matching_label(
        {
            f"High (>= {high})": f"{sales_sql} >= {high}",
            f"Medium ({medium}-{high - 1}.99)": f"{sales_sql} >= {medium}",
        },
        f"Low (< {medium})",
    )


def _get_customer_totals(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    return aggregate_by_dimension(open_warehouse(spark, source), "customer")


def _aggregate_customer_groups(
    customers_df: DataFrame, **group_exprs: str
) -> DataFrame:
    return roll_up(
        customers_df,
        *named_columns(**group_exprs),
        customers="count(*)",
        customer_orders="sum(number_of_orders)",
        lowest_spend="min(total_sales)",
        highest_spend="max(total_sales)",
    )


def top_customers(
    spark: SparkSession, source: WarehouseSource, top: int = 10
) -> DataFrame:
    """Return the customers with the highest sales, with their average order value.

    Surrogate keys with the same ID, name and segment count as one customer.
    """
    totals_by_key_df = _get_customer_totals(spark, source)
    customers_df = roll_up(
        totals_by_key_df, *_CUSTOMER_COLUMNS, number_of_orders="sum(number_of_orders)"
    )
    top_df = customers_df.orderBy(F.desc("total_sales"), *_CUSTOMER_COLUMNS).limit(top)
    return top_df.selectExpr(
        *_CUSTOMER_COLUMNS, *SALES_AND_PROFIT, "number_of_orders", AVERAGE_ORDER_VALUE
    )


def frequent_customers(
    spark: SparkSession, source: WarehouseSource, top: int = 10
) -> DataFrame:
    """Return the customers with the most distinct orders across all their surrogate keys."""
    lines_df = open_warehouse(spark, source).lines("customer")
    return (
        total(lines_df, *_CUSTOMER_COLUMNS, number_of_orders=DISTINCT_ORDERS)
        .selectExpr(*_CUSTOMER_COLUMNS, "number_of_orders", *SALES_AND_PROFIT)
        .orderBy(F.desc("number_of_orders"), F.desc("total_sales"), *_CUSTOMER_COLUMNS)
        .limit(top)
    )


def reach(spark: SparkSession, source: WarehouseSource, group_column: str) -> DataFrame:
    """Return totals and exact distinct order and customer counts by a fact or customer column."""
    return total(
        open_warehouse(spark, source).lines("customer"),
        group_column,
        number_of_orders=DISTINCT_ORDERS,
        number_of_customers="count(DISTINCT customer_id)",
    )


def segments(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Return sales, profit, order count, customer count and margin by customer segment."""
    return (
        reach(spark, source, "segment")
        .selectExpr(
            "segment",
            *SALES_AND_PROFIT,
            "number_of_orders",
            "number_of_customers",
            MARGIN,
        )
        .orderBy(F.desc("total_sales"), "segment")
    )


def spend_tiers(
    spark: SparkSession,
    source: WarehouseSource,
    high: int = HIGH_SPEND_THRESHOLD,
    medium: int = MEDIUM_SPEND_THRESHOLD,
) -> DataFrame:
    """Return customer count, order count, sales and profit by lifetime spend tier, highest first."""
    tier_sql = spend_tier_sql("total_sales", high, medium)
    tiers_df = _aggregate_customer_groups(
        _get_customer_totals(spark, source), spend_tier=tier_sql
    )
    return tiers_df.orderBy(F.desc("lowest_spend")).selectExpr(
        "spend_tier",
        "customers",
        "customer_orders",
        "total_sales AS tier_sales",
        "total_profit AS tier_profit",
        _AVERAGE_SALES,
    )


def repeat_customers(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Compare totals for one-time and repeat customers."""
    customer_type_sql = "if(number_of_orders = 1, 'One-time', 'Repeat')"
    totals_by_type_df = _aggregate_customer_groups(
        _get_customer_totals(spark, source), customer_type=customer_type_sql
    )
    return totals_by_type_df.orderBy("customer_type").selectExpr(
        "customer_type",
        "customers",
        "customer_orders",
        *SALES_AND_PROFIT,
        _AVERAGE_SALES,
    )


def _with_decile(customers_df: DataFrame) -> DataFrame:
    sort_columns = [F.desc("total_sales"), "customer_key"]
    ranked_df = with_row_number(
        customers_df, sort_columns, "sales_row_number", count="all_customers"
    )
    return with_columns(
        ranked_df, sales_decile=ntile_sql("sales_row_number", "all_customers", 10)
    )


def top_customer_decile(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Return the top decile of customers by sales, with row number and percent rank."""
    columns = (*_CUSTOMER_COLUMNS, "order_count", *SALES_AND_PROFIT)
    customers_df = _get_customer_totals(spark, source).withColumnRenamed(
        "number_of_orders", "order_count"
    )
    top_decile_df = _with_decile(customers_df.select("customer_key", *columns)).filter(
        "sales_decile = 1"
    )
    percent_rank_sql = percent("sales_rank - 1", "greatest(all_customers - 1, 1)")
    return (
        with_rank(top_decile_df, "total_sales", "sales_row_number", "sales_rank")
        .selectExpr(
            *columns,
            "sales_decile",
            f"{percent_rank_sql} AS percent_rank_percent",
            "sales_row_number",
        )
        .orderBy("sales_row_number")
    )


def decile_totals(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Return the exact spend range, order count, sales and margin for each customer sales decile."""
    customers_df = _with_decile(
        _get_customer_totals(spark, source).drop(*_CUSTOMER_COLUMNS)
    )
    deciles_df = _aggregate_customer_groups(
        customers_df, decile="sales_decile"
    ).orderBy("decile")
    return deciles_df.selectExpr(
        "decile",
        "customers",
        "customer_orders",
        "lowest_spend",
        "highest_spend",
        *SALES_AND_PROFIT,
        MARGIN,
    )
