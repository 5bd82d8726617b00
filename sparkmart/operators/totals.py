"""Aggregate and roll up the additive measures of order lines.

Every aggregation includes all measures; Spark prunes those that a report does not select.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from sparkmart.functions.expressions import named_columns
from sparkmart.functions.money import money, percent, rounded_divide
from sparkmart.warehouse import Warehouse

_MONEY_AGGREGATES = {
    "total_sales": "sum(sales)",
    "total_profit": "sum(profit)",
}
_COUNT_AGGREGATES = {
    "total_quantity": "sum(quantity)",
    "order_lines": "count(*)",
    "negative_profit_lines": "count_if(profit < 0)",
}

ADDITIVE_MEASURES = (*_MONEY_AGGREGATES, *_COUNT_AGGREGATES)
DISTINCT_ORDERS = "count(DISTINCT order_id)"
SALES_AND_PROFIT = ("total_sales", "total_profit")
MARGIN = f"{percent('total_profit', 'total_sales')} AS profit_margin_percent"
AVERAGE_ORDER_VALUE = (
    f"{rounded_divide('total_sales', 'number_of_orders')} AS average_order_value"
)


def total(lines: DataFrame, *keys: str | Column, **extra_aggs: str) -> DataFrame:
    """Aggregate the standard measures and any ``extra_aggs`` by ``keys``."""
    return lines.groupBy(*keys).agg(
        *named_columns(**_MONEY_AGGREGATES, **_COUNT_AGGREGATES, **extra_aggs)
    )


def roll_up(totals: DataFrame, *keys: str | Column, **extra_aggs: str) -> DataFrame:
    """Roll totals up to a coarser grain and compute any ``extra_aggs``."""
    sums = {name: money(f"sum({name})") for name in _MONEY_AGGREGATES}
    sums |= {name: f"sum({name})" for name in _COUNT_AGGREGATES}
    return totals.groupBy(*keys).agg(*named_columns(**sums, **extra_aggs))


def aggregate_by_dimension(warehouse: Warehouse, role: str) -> DataFrame:
    """Return the measures and attributes of each dimension row that has order lines.

    The fact table is aggregated before the join, so the join sees each key once regardless of skew
    and reuses the aggregation's partitioning. Customer totals also include ``number_of_orders``.
    """
    if role in warehouse.summaries:
        return warehouse.summaries[role]
    extra_aggs = {"number_of_orders": DISTINCT_ORDERS} if role == "customer" else {}
    return warehouse.describe(total(warehouse.fact, f"{role}_key", **extra_aggs), role)
