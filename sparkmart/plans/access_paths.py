"""Validate lookups on each foreign key of a refreshed warehouse and measure their cost."""

from __future__ import annotations

from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sparkmart.errors import DataQualityError
from sparkmart.functions.money import money_sum
from sparkmart.operators.selection import (
    filter_by_date_range,
    filter_fact_by_dimension,
    within,
)
from sparkmart.operators.sizing import (
    estimate_size_bytes,
    count_scanned_rows,
    with_known_size,
)
from sparkmart.plans.refresh import refresh_end_to_end
from sparkmart.reports import lookups
from sparkmart.schema import DATE_ROLES, ROLES
from sparkmart.session import run_concurrently
from sparkmart.sources.publishing import Publication
from sparkmart.sources.scratch import new_scratch_folder
from sparkmart.sources.tables import TableSource, create_small_dataframe
from sparkmart.warehouse import Warehouse, WarehouseSource, open_warehouse

_LOOKUP_COLUMNS = {
    "customer": "customer_id",
    "product": "product_id",
    "location": "state",
}
_CHECK_AGGREGATES = ("count(*)", money_sum("sales"), money_sum("profit"))
_REPORT_DDL = """access_path string, order_lines bigint, total_sales decimal(24,4),
    total_profit decimal(24,4), rows_read bigint, fact_rows bigint, extra_bytes bigint"""


class LookupValues(NamedTuple):
    """Values to look up: two inclusive date ranges, a customer ID, a product ID and a state."""

    order_date: tuple[date, date] = lookups.ORDER_DATE_RANGE
    ship_date: tuple[date, date] = lookups.SHIP_DATE_RANGE
    customer: str = lookups.CUSTOMER_ID
    product: str = lookups.PRODUCT_ID
    location: str = lookups.STATE


def _build_lookup_filter(role: str, value) -> Column:
    return (
        within(role, *value)
        if role in DATE_ROLES
        else F.col(_LOOKUP_COLUMNS[role]) == value
    )


def _compute_full_scan_baseline(
    warehouse: Warehouse, sought: LookupValues
) -> DataFrame:
    """Return one row with ``fact_rows`` and each role's expected totals, from a single full scan.

    A line counts once per matching dimension row, as it would in a separate join for that role.
    """
    lines = warehouse.fact
    aggregates = ["count(*) AS fact_rows"]
    for role in ROLES:
        key, count_column = f"{role}_key", f"{role}_matches"
        members = warehouse.dimension(role).filter(
            _build_lookup_filter(role, getattr(sought, role))
        )
        key_counts = with_known_size(
            members.groupBy(key).agg(F.count("*").alias(count_column))
        )
        lines = warehouse.joins.join(lines, key_counts, [key], "left")
        sums_sql = ", ".join(
            money_sum(f"{measure} * {count_column}") for measure in ("sales", "profit")
        )
        aggregates.append(
            f"struct(coalesce(sum({count_column}), 0), {sums_sql}) AS {role}"
        )
    return lines.selectExpr(*aggregates)


def _check_access_path(warehouse: Warehouse, role: str, value, whole: Row) -> tuple:
    access_path = warehouse.sorted_by(role)
    condition = _build_lookup_filter(role, value)
    filtered = (
        filter_by_date_range(access_path, role, *value)
        if role in DATE_ROLES
        else filter_fact_by_dimension(access_path, role, condition)
    )
    totals = filtered.fact.selectExpr(*_CHECK_AGGREGATES).first()
    if totals != whole[role]:
        raise DataQualityError(
            f"the lookup by {role} differs from a reading of the whole fact"
        )
    extra_bytes = (
        0 if access_path is warehouse else estimate_size_bytes(access_path.fact)
    )
    return (
        role,
        *totals,
        count_scanned_rows(filtered.fact),
        whole.fact_rows,
        extra_bytes,
    )


def check_access_paths(
    spark: SparkSession,
    source: WarehouseSource,
    target: str | None = None,
    sought: LookupValues = LookupValues(),
) -> DataFrame:
    """Validate one lookup per foreign key against a full fact table scan and publish the costs.

    ``rows_read`` is null when a lookup has too many keys for an IN list and scans the whole key column.
    """
    warehouse = open_warehouse(spark, source)
    baseline = _compute_full_scan_baseline(warehouse, sought).first()
    steps = {
        role: partial(
            _check_access_path, warehouse, role, getattr(sought, role), baseline
        )
        for role in ROLES
    }
    report = create_small_dataframe(
        spark, run_concurrently(spark, steps).values(), _REPORT_DDL
    )
    with Publication(spark, target) as publication:
        return publication.write("access_paths", report)


def refresh_access_paths(
    spark: SparkSession,
    source: TableSource,
    target: str | None = None,
    sought: LookupValues = LookupValues(),
) -> DataFrame:
    """Refresh through the warehouse load, validate its access paths and return the lookup totals."""
    target = target or new_scratch_folder(spark, "refresh")
    refresh_end_to_end(spark, source, target, until="warehouse")
    report = check_access_paths(
        spark, f"{target}/warehouse", f"{target}/access_paths", sought
    )
    return report.select("access_path", "order_lines", "total_sales", "total_profit")
