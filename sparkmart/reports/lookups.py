"""Common point lookups and range queries. Their defaults define the standard benchmark workload."""

from __future__ import annotations

from calendar import monthrange
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.operators.selection import (
    prune_dimensions_to_lines,
    filter_by_date_range,
    filter_fact_by_dimension,
    filter_dimension,
)
from sparkmart.operators.sizing import fits_broadcast
from sparkmart.operators.totals import (
    SALES_AND_PROFIT,
    aggregate_by_dimension,
    roll_up,
    total,
)
from sparkmart.reports.kpis import period_kpis
from sparkmart.schema import LOCATION, PRODUCT
from sparkmart.warehouse import WarehouseSource, open_warehouse

ORDER_DATE_RANGE = (date(2015, 1, 1), date(2015, 12, 31))
SHIP_DATE_RANGE = (date(2016, 10, 1), date(2016, 12, 31))
MONTH = date(2015, 6, 1)
CUSTOMER_ID = "C-100000000"
PRODUCT_ID = "SKU-100000000"
ORDER_ID = "SO-1000000020"
STATE = "Brenmark"
STATE_CATEGORY = "Workshop"
KPI_CATEGORY = "Bedding"


def order_range_totals(
    spark: SparkSession,
    source: WarehouseSource,
    days: tuple[date, date] = ORDER_DATE_RANGE,
) -> DataFrame:
    """Return line count, sales and profit for an inclusive range of order dates."""
    lines_df = filter_by_date_range(
        open_warehouse(spark, source), "order_date", *days
    ).fact
    return total(lines_df).selectExpr("order_lines", *SALES_AND_PROFIT)


def ship_range_totals(
    spark: SparkSession,
    source: WarehouseSource,
    days: tuple[date, date] = SHIP_DATE_RANGE,
) -> DataFrame:
    """Return line count and sales for an inclusive range of ship dates."""
    warehouse = open_warehouse(spark, source).sorted_by("ship_date")
    lines_df = filter_by_date_range(warehouse, "ship_date", *days).fact
    return total(lines_df).selectExpr("order_lines", "total_sales")


def customer_lookup(
    spark: SparkSession, source: WarehouseSource, customer_id: str = CUSTOMER_ID
) -> DataFrame:
    """Return sales and profit for a customer ID across its surrogate keys; empty if it has no lines."""
    warehouse = open_warehouse(spark, source).sorted_by("customer")
    lines_df = filter_fact_by_dimension(
        warehouse, "customer", F.col("customer_id") == customer_id
    ).fact
    totals_df = total(lines_df).filter("order_lines > 0")
    return totals_df.select(F.lit(customer_id).alias("customer_id"), *SALES_AND_PROFIT)


def product_lookup(
    spark: SparkSession, source: WarehouseSource, product_id: str = PRODUCT_ID
) -> DataFrame:
    """Return sales and profit for each dimension member with the given product ID."""
    warehouse = open_warehouse(spark, source).sorted_by("product")
    warehouse = filter_dimension(warehouse, PRODUCT, product_id=product_id)
    warehouse = filter_fact_by_dimension(warehouse, "product", F.lit(True))
    products_df = aggregate_by_dimension(warehouse, "product")
    return products_df.selectExpr(
        "product_key", *PRODUCT.natural_key, *SALES_AND_PROFIT
    )


def state_category_lookup(
    spark: SparkSession,
    source: WarehouseSource,
    state: str = STATE,
    category: str = STATE_CATEGORY,
) -> DataFrame:
    """Return the profitability view's sales and profit by region for one state and category."""
    warehouse = filter_dimension(open_warehouse(spark, source), LOCATION, state=state)
    warehouse = filter_dimension(warehouse, PRODUCT, category=category)
    warehouse = filter_fact_by_dimension(warehouse, "location", F.lit(True))
    group_columns = ("region", "state", "category")
    customers_df = warehouse.dimension("customer")
    if fits_broadcast(customers_df):
        totals_df = total(warehouse.lines(), *group_columns)
    else:
        lines_df = warehouse.lines("order_date", "ship_date", "location", "product")
        customer_totals_df = total(lines_df, "customer_key", *group_columns)
        totals_df = roll_up(
            customer_totals_df.join(customers_df, "customer_key"), *group_columns
        )
    return totals_df.selectExpr(
        "region", "state", "category AS product_category", *SALES_AND_PROFIT
    )


def monthly_category_kpis(
    spark: SparkSession,
    source: WarehouseSource,
    category: str = KPI_CATEGORY,
    days: tuple[date, date] = ORDER_DATE_RANGE,
) -> DataFrame:
    """Return monthly KPIs for one category by delegating to ``period_kpis``."""
    return period_kpis(spark, source, *days, "month", category)


def order_lookup(
    spark: SparkSession, source: WarehouseSource, order_id: str = ORDER_ID
) -> DataFrame:
    """Return the lines of one order that have a match in every dimension."""
    warehouse = open_warehouse(spark, source)
    pruned_warehouse = prune_dimensions_to_lines(
        warehouse, warehouse.fact.filter(F.col("order_id") == order_id)
    )
    return pruned_warehouse.lines().selectExpr(
        "source_row_id", "order_id", "sales", "profit"
    )


def month_lines_extract(
    spark: SparkSession, source: WarehouseSource, month: date = MONTH
) -> DataFrame:
    """Return all lines ordered in the month containing the given date."""
    _, last_day = monthrange(month.year, month.month)
    date_range = (month.replace(day=1), month.replace(day=last_day))
    lines_df = filter_by_date_range(
        open_warehouse(spark, source), "order_date", *date_range
    ).fact
    return lines_df.selectExpr("source_row_id", "sales", "profit")
