"""Approximate aggregations that use mergeable sketches to avoid shuffling every key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmart.functions import days
from sparkmart.functions.expressions import named_columns, stack_rows
from sparkmart.functions.money import money
from sparkmart.functions.sketches import sketch
from sparkmart.operators.totals import aggregate_by_dimension
from sparkmart.reports.kpis import PERIODS
from sparkmart.sources.scratch import stage
from sparkmart.warehouse import WarehouseSource, open_warehouse


def period_reach(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Estimate distinct customers and orders by month, quarter, year and over all time.

    Distinct counts are not additive, but HyperLogLog sketches are mergeable. Sketches are built
    once per month and then merged for the longer periods.
    """
    lines_df = open_warehouse(spark, source).lines("order_date", "customer")
    monthly_sketches_df = lines_df.groupBy(
        *named_columns(month_start=days.month_start("order_date"))
    ).agg(
        *named_columns(
            first_day="min(order_date)",
            order_lines="count(*)",
            customers=sketch("xxhash64(customer_id)"),
            orders=sketch("xxhash64(order_id)"),
        )
    )
    period_starts = {
        period: f"trunc(month_start, '{period}')" for period in PERIODS
    } | {"all": "NULL"}
    periods_df = monthly_sketches_df.selectExpr(
        "*", stack_rows(period_starts, "period_name", "start")
    )
    estimates_df = periods_df.groupBy("period_name", "start").agg(
        *named_columns(
            period_start="coalesce(start, min(first_day))",
            order_lines="sum(order_lines)",
            approx_customers="hll_sketch_estimate(hll_union_agg(customers))",
            approx_orders="hll_sketch_estimate(hll_union_agg(orders))",
        )
    )
    return estimates_df.drop("start")


def spend_deciles(
    spark: SparkSession, source: WarehouseSource, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the minimum spend of the top 10, 20, ... 90 percent of customers.

    The relative rank error is at most 1/``accuracy``, and no global sort is needed. The sketch
    stores doubles, so a second aggregation recovers an exact spend for each threshold.
    """
    spend_df = stage(
        aggregate_by_dimension(open_warehouse(spark, source), "customer").select(
            "total_sales"
        )
    )
    negated_sql = "-double(total_sales)"
    quantiles_sql = ", ".join(str(n / 10) for n in range(1, 10))
    quantiles_df = spend_df.selectExpr(
        f"approx_percentile({negated_sql}, array({quantiles_sql}), {accuracy})"
    )
    (thresholds,) = quantiles_df.first()
    exact_exprs = (
        f"min(total_sales) FILTER (WHERE {negated_sql} = {threshold!r}D)"
        for threshold in thresholds or []
    )
    summary_df = spend_df.selectExpr(
        f"array({', '.join(exact_exprs)}) AS limits", "count(*) AS customers"
    )
    return summary_df.selectExpr(
        "posexplode(limits) AS (place, spend)", "customers"
    ).selectExpr("place + 1 AS decile", f"{money('spend')} AS spend_limit", "customers")
