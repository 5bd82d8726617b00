"""The monthly KPI view, updated incrementally as fact lines arrive.

A late-arriving line with an earlier date can move its whole order to another month. To handle
this, Spark's state store holds each order's running totals and the (month, batch) pairs it has
appeared in. Each micro-batch subtracts its orders' previous contributions from the monthly totals
and adds their current ones. Unaffected orders are not read.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sparkmart.functions import days
from sparkmart.functions.expressions import with_columns, named_columns
from sparkmart.functions.money import money
from sparkmart.reports.views import format_monthly_kpis
from sparkmart.schema import FACT
from sparkmart.sources.publishing import Publication
from sparkmart.streaming.batches import (
    backfill,
    publish_batches,
    use_rocksdb_state_store,
)
from sparkmart.warehouse import WarehouseSource, open_warehouse

_AMOUNTS = {
    "total_sales": "sales",
    "total_profit": "profit",
    "total_quantity": "quantity",
}


def _union_lines_and_order_totals(lines_df: DataFrame) -> DataFrame:
    """Union each batch's lines with their orders' running totals (the rows with ``sightings``)."""
    # In a stream, current_timestamp() is the batch timestamp, which is stable across replays.
    time_columns = named_columns(
        batch="current_timestamp()", month_start=days.month_start("order_date")
    )
    incoming_df = lines_df.select("order_id", *time_columns, *named_columns(**_AMOUNTS))
    order_totals_df = incoming_df.groupBy("order_id").agg(
        *named_columns(**{amount: f"sum({amount})" for amount in _AMOUNTS}),
        *named_columns(sightings="collect_set(struct(month_start, batch))"),
    )
    return incoming_df.unionByName(order_totals_df, allowMissingColumns=True)


def _compute_monthly_deltas(batch: DataFrame) -> DataFrame:
    """Return the monthly deltas for each order in the batch.

    One row adds the order's current totals to its current month. If the order appeared in an
    earlier batch, a second row subtracts its previous totals from its previous month.
    """
    orders_df = batch.groupBy("order_id").agg(
        *named_columns(batch="max(batch)", sightings="any_value(sightings, true)"),
        *named_columns(
            **{f"now_{a}": f"sum({a}) FILTER (WHERE batch IS NULL)" for a in _AMOUNTS}
        ),
        *named_columns(
            **{f"undo_{a}": f"sum(if(batch IS NULL, -{a}, {a}))" for a in _AMOUNTS}
        ),
    )
    order_months_df = with_columns(
        orders_df,
        new_month="array_min(sightings).month_start",
        old_month="array_min(filter(sightings, seen -> seen.batch != batch)).month_start",
    )
    current_sql, retraction_sql = (
        ", ".join(f"{prefix}_{amount}" for amount in _AMOUNTS)
        for prefix in ("now", "undo")
    )
    return order_months_df.selectExpr(
        f"""stack(2, new_month, 1L, {current_sql}, old_month, -1L, {retraction_sql})
            AS (month_start, number_of_orders, {", ".join(_AMOUNTS)})"""
    ).filter("month_start IS NOT NULL")


def _apply_lines(publication: Publication, batch: DataFrame) -> None:
    deltas_df = _compute_monthly_deltas(batch)
    if "monthly_kpis" in publication.tables:
        existing_df = publication.read("monthly_kpis")
        existing_df = with_columns(
            existing_df, month_start="make_date(order_year, order_month, 1)"
        )
        deltas_df = deltas_df.unionByName(existing_df.select(deltas_df.columns))
    agg_exprs = {
        name: f"sum({name})" for name in ("total_quantity", "number_of_orders")
    }
    agg_exprs |= {
        name: money(f"sum({name})") for name in ("total_sales", "total_profit")
    }
    monthly_df = deltas_df.groupBy("month_start").agg(*named_columns(**agg_exprs))
    publication.write(
        "monthly_kpis", format_monthly_kpis(monthly_df.filter("number_of_orders > 0"))
    )


def start_monthly_kpis(
    fact: DataFrame,
    target: str,
    dimensions: WarehouseSource,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the query that maintains ``monthly_kpis``, joining lines to warehouse dimensions."""
    lines_df = (
        open_warehouse(fact.sparkSession, dimensions).replacing(FACT, fact).lines()
    )
    with use_rocksdb_state_store(fact.sparkSession, state_partitions):
        changes_df = _union_lines_and_order_totals(lines_df)
        return publish_batches(changes_df, target, _apply_lines, interval, "update")


def stream_monthly_kpis(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Backfill from the entire fact table and return the monthly KPIs."""
    warehouse = open_warehouse(spark, source)
    parallelism = spark.sparkContext.defaultParallelism
    start_query = partial(
        start_monthly_kpis, dimensions=warehouse, state_partitions=parallelism
    )
    return backfill(warehouse.fact, FACT, start_query).read("monthly_kpis")
