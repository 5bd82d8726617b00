"""Cohort retention analysis, grouping customers by the month of their first order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmart.functions import days
from sparkmart.functions.expressions import with_columns, named_columns
from sparkmart.functions.money import money, percent, rounded_divide
from sparkmart.operators.totals import SALES_AND_PROFIT, roll_up, total
from sparkmart.sources.scratch import stage
from sparkmart.warehouse import WarehouseSource, open_warehouse


def cohort_retention(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Return retention and cumulative profit per customer by cohort and months since first order.

    Customers are identified by customer ID across all surrogate keys. Inactive months are
    zero-filled up to the latest order month. Lines are pre-aggregated by customer and month to
    limit skew, so later windows and joins see at most one row per customer per month.
    """
    warehouse = open_warehouse(spark, source)
    month_columns = named_columns(month=days.month_number("order_date"))
    totals_by_key_df = total(
        warehouse.lines("order_date"), "customer_key", *month_columns
    )
    matched_df = totals_by_key_df.join(warehouse.dimension("customer"), "customer_key")
    totals_by_id_df = roll_up(matched_df, "customer_id", "month")
    with_cohort_df = with_columns(
        totals_by_id_df, cohort="min(month) OVER (PARTITION BY customer_id)"
    )
    cohort_totals_df = stage(
        roll_up(with_cohort_df, "cohort", "month", active_customers="count(*)")
    )

    (last_month,) = cohort_totals_df.selectExpr("coalesce(max(month), 0)").first()
    month_spine_df = cohort_totals_df.filter("month = cohort").selectExpr(
        "cohort",
        "active_customers AS cohort_customers",
        f"explode(sequence(cohort, {last_month})) AS month",
    )
    filled_df = with_columns(
        month_spine_df.join(cohort_totals_df, ["cohort", "month"], "left"),
        active_customers="coalesce(active_customers, 0)",
        **{measure: money(f"coalesce({measure}, 0)") for measure in SALES_AND_PROFIT},
    )
    cumulative_profit_sql = money(
        "sum(total_profit) OVER (PARTITION BY cohort ORDER BY month)"
    )
    return with_columns(filled_df, earned=cumulative_profit_sql).selectExpr(
        "make_date(cohort div 12, cohort % 12 + 1, 1) AS cohort_month",
        "month - cohort AS months_since",
        "cohort_customers",
        "active_customers",
        f"{percent('active_customers', 'cohort_customers')} AS retention_percent",
        *SALES_AND_PROFIT,
        f"{rounded_divide('earned', 'cohort_customers')} AS cumulative_profit_per_customer",
    )
