"""Filter a warehouse so that dimension predicates are pushed down to the fact table scan."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.operators.keys import filter_by_keys
from sparkmart.operators.layout import YEAR
from sparkmart.operators.sizing import fits_broadcast, with_known_size
from sparkmart.schema import FACT, MEMBER_DIMENSIONS, Table
from sparkmart.sources.scratch import stage
from sparkmart.warehouse import Warehouse


def within(column: str, start: date | int | None, end: date | int | None) -> Column:
    """Build an inclusive range predicate. A bound of None leaves that side unbounded."""
    bounds = {">=": start, "<=": end}
    conditions = [
        f"{column} {op} '{bound}'" for op, bound in bounds.items() if bound is not None
    ]
    return F.expr(" AND ".join(conditions) or "true")


def filter_dimension(
    warehouse: Warehouse, dimension: Table, **filters: str | None
) -> Warehouse:
    """Filter a dimension by exact attribute values, ignoring filters set to None.

    A large dimension is staged after filtering, so the planner can broadcast a small result.
    """
    conditions = [
        F.col(column) == value for column, value in filters.items() if value is not None
    ]
    if not conditions:
        return warehouse
    members = reduce(DataFrame.where, conditions, warehouse.table(dimension))
    return warehouse.replacing(dimension, with_known_size(members))


def filter_fact_by_dimension(
    warehouse: Warehouse, role: str, condition: Column
) -> Warehouse:
    """Filter the fact table to rows whose dimension row satisfies ``condition``."""
    members = warehouse.dimension(role).filter(condition)
    return warehouse.replacing(
        FACT, filter_by_keys(warehouse.fact, f"{role}_key", members)
    )


def prune_dimensions_to_lines(warehouse: Warehouse, lines: DataFrame) -> Warehouse:
    """Restrict the fact table to ``lines`` and prune large dimensions to the referenced rows.

    This avoids shuffling an entire dimension to join a small number of lines.
    """
    large_dimensions = [
        table
        for table in MEMBER_DIMENSIONS
        if not fits_broadcast(warehouse.table(table))
    ]
    pruned = warehouse.replacing(FACT, stage(lines) if large_dimensions else lines)
    for table in large_dimensions:
        referenced_keys = pruned.fact.select(table.key).distinct()
        members = filter_by_keys(warehouse.table(table), table.key, referenced_keys)
        pruned = pruned.replacing(table, members)
    return pruned


def filter_by_date_range(
    warehouse: Warehouse, role: str, start: date | None, end: date | None
) -> Warehouse:
    """Keep fact rows whose order or ship date is in the calendar and within an inclusive range.

    Date keys are looked up rather than derived, because their yyyyMMdd format is not enforced.
    Order date filters also prune partitions if the fact table is partitioned by order year.
    """
    if role == "order_date" and YEAR in warehouse.fact.columns:
        partition_filter = within(YEAR, start and start.year, end and end.year)
        warehouse = warehouse.replacing(FACT, warehouse.fact.filter(partition_filter))
    return filter_fact_by_dimension(warehouse, role, within(role, start, end))
