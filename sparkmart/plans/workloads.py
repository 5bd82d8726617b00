"""Representative workloads for verifying query rewrites and benchmarking storage layouts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from statistics import median
from time import perf_counter
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.errors import DataQualityError
from sparkmart.functions.money import money
from sparkmart.operators.fingerprint import compare_rows, fingerprint
from sparkmart.operators.totals import SALES_AND_PROFIT, aggregate_by_dimension
from sparkmart.plans.maintenance import write_fact_by_year
from sparkmart.reports import lookups, products, views
from sparkmart.reports.catalog import Query
from sparkmart.session import run_concurrently
from sparkmart.sources.scratch import new_scratch_folder
from sparkmart.sources.tables import create_small_dataframe
from sparkmart.warehouse import Warehouse, WarehouseSource, open_warehouse


class QueryRewrite(NamedTuple):
    """A naive query paired with the optimized version that the library uses."""

    original: Query
    rewritten: Query


def _filter_after_aggregation(
    spark: SparkSession, source: WarehouseSource
) -> DataFrame:
    predicate = F.col("state") == lookups.STATE
    predicate &= F.col("product_category") == lookups.STATE_CATEGORY
    filtered_df = views.category_region(spark, source).filter(predicate)
    return filtered_df.select("region", "state", "product_category", *SALES_AND_PROFIT)


def _query_all_detail_columns(
    spark: SparkSession, source: WarehouseSource
) -> DataFrame:
    filtered_df = views.sales_detail(spark, source).filter(
        F.col("order_id") == lookups.ORDER_ID
    )
    return filtered_df.select("source_row_id", "order_id", "sales", "profit")


def _filter_by_truncated_date(
    spark: SparkSession, source: WarehouseSource
) -> DataFrame:
    lines_df = open_warehouse(spark, source).lines("order_date")
    filtered_df = lines_df.filter(F.trunc("order_date", "month") == lookups.MONTH)
    return filtered_df.select("source_row_id", "sales", "profit")


def _recompute_average_per_product(
    spark: SparkSession, source: WarehouseSource
) -> DataFrame:
    same_category_sql = "FROM {members} peer WHERE peer.category = member.category"
    products_df = spark.sql(
        f"""SELECT *,
            (SELECT {money("sum(total_profit)")} {same_category_sql}) AS category_profit,
            (SELECT count(total_profit) {same_category_sql}) AS category_members
        FROM {{members}} member""",
        members=aggregate_by_dimension(open_warehouse(spark, source), "product"),
    )
    return products.lowest_below_average(products_df)


WORKLOADS: dict[str, Query] = {
    "order_range_totals": lookups.order_range_totals,
    "customer_lookup": lookups.customer_lookup,
    "product_lookup": lookups.product_lookup,
    "state_category_lookup": lookups.state_category_lookup,
    "ship_range_totals": lookups.ship_range_totals,
    "monthly_category_kpis": lookups.monthly_category_kpis,
}
REWRITES = {
    "filter_early": QueryRewrite(
        _filter_after_aggregation, lookups.state_category_lookup
    ),
    "needed_columns": QueryRewrite(_query_all_detail_columns, lookups.order_lookup),
    "date_range": QueryRewrite(_filter_by_truncated_date, lookups.month_lines_extract),
    "category_average": QueryRewrite(
        _recompute_average_per_product, products.below_category_average
    ),
}


def verify_workloads(
    spark: SparkSession,
    source: WarehouseSource,
    rewrites: Mapping[str, QueryRewrite] = REWRITES,
) -> DataFrame:
    """Return each query's row count and fingerprint; raise if a rewrite changes the result."""
    warehouse = open_warehouse(spark, source)

    def run_workload(name: str) -> tuple:
        result = fingerprint(WORKLOADS[name](spark, warehouse)).first()
        return name, "workload", result.row_count, None, result.fingerprint

    def run_rewrite(name: str) -> tuple:
        result = compare_rows(
            *(query(spark, warehouse) for query in rewrites[name])
        ).first()
        if not result.same_result:
            raise DataQualityError(
                f"the rewrite {name} returns other rows than its original"
            )
        return name, "rewrite", result.row_count, result.same_result, result.fingerprint

    tasks = {name: partial(run_workload, name) for name in WORKLOADS}
    tasks |= {name: partial(run_rewrite, name) for name in rewrites}
    return create_small_dataframe(
        spark,
        run_concurrently(spark, tasks).values(),
        "name string, kind string, result_rows bigint, same_result boolean, fingerprint string",
    )


def _time_query_ms(spark: SparkSession, query: Query, warehouse: Warehouse) -> float:
    start_time = perf_counter()
    query(spark, warehouse).write.format("noop").mode("append").save()
    return round((perf_counter() - start_time) * 1000, 1)


def time_workloads(spark: SparkSession, source: str, runs: int = 5) -> DataFrame:
    """Measure first-run and median wall time, including planning, for each workload and rewrite.

    Each query runs against the original warehouse (``as_stored``) and a scratch copy with the fact
    table partitioned by year (``by_year``). Runs alternate between layouts to avoid warm-up bias.
    A query that is both a workload and a rewrite is only benchmarked once.
    """
    by_year_path = new_scratch_folder(spark, "by-year")
    write_fact_by_year(spark, source, by_year_path)
    layouts = {
        "as_stored": open_warehouse(spark, source),
        "by_year": open_warehouse(spark, by_year_path),
    }
    queries = {(name, "workload"): query for name, query in WORKLOADS.items()}
    for name, rewrite in REWRITES.items():
        queries |= {(name, kind): query for kind, query in rewrite._asdict().items()}

    timings = {(query, layout): [] for query in queries.values() for layout in layouts}
    for _ in range(runs):
        for (query, layout), durations_ms in timings.items():
            durations_ms.append(_time_query_ms(spark, query, layouts[layout]))
    rows = (
        (
            name,
            kind,
            layout,
            runs,
            timings[query, layout][0],
            median(timings[query, layout]),
        )
        for (name, kind), query in queries.items()
        for layout in layouts
    )
    ddl = "name string, kind string, layout string, runs int, first_ms double, median_ms double"
    return create_small_dataframe(spark, rows, ddl)
