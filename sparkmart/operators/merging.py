"""Upsert new and corrected order lines into the star schema, preserving existing surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparkmart.functions.expressions import with_columns, named_columns
from sparkmart.operators.cleaning import select_valid_lines
from sparkmart.operators.dimensions import (
    build_calendar_rows,
    deduplicate_members,
    assign_surrogate_keys,
)
from sparkmart.operators.keys import filter_by_keys, get_max_key, get_latest_per_key
from sparkmart.operators.ranking import with_row_number
from sparkmart.operators.salting import SkewAwareJoiner
from sparkmart.schema import CALENDAR, DATE_ROLES, FACT, INSERTS, ROLES, Table
from sparkmart.sources.scratch import stage
from sparkmart.warehouse import JOIN_ORDER, Warehouse

# The current version of a line is the one that sorts last by these columns.
VERSION_ORDER = ("changed_at", "update_id")
# Table that tracks the versions merged since the last full load.
VERSIONS = "merged_versions"


def get_latest_versions(validated_updates: DataFrame) -> DataFrame:
    """Return the latest valid version of each line, ignoring duplicates and invalid versions."""
    valid_updates = select_valid_lines(validated_updates, "update_id", "changed_at")
    return get_latest_per_key(valid_updates, ["row_id"], VERSION_ORDER)


def filter_stale_versions(lines: DataFrame, merged_versions: DataFrame) -> DataFrame:
    """Drop lines superseded in ``merged_versions`` and flag those not yet merged as ``is_newer``."""
    version = f"struct({', '.join(VERSION_ORDER)})"
    history = filter_by_keys(merged_versions, "row_id", lines)
    latest = history.groupBy("row_id").agg(*named_columns(latest=f"max({version})"))
    current = lines.join(latest, "row_id", "left").filter(
        f"nvl({version} >= latest, true)"
    )
    return with_columns(current, is_newer=f"nvl({version} > latest, true)").drop(
        "latest"
    )


def build_missing_date_rows(full_dates: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build rows with yyyyMMdd keys for the distinct dates missing from the calendar.

    Dates whose key is already in use get sequential keys after the maximum instead, in date order.
    """
    new_rows = build_calendar_rows(full_dates.join(calendar, "full_date", "left_anti"))
    new_rows = stage(
        new_rows.join(
            calendar.selectExpr(CALENDAR.key, "true AS taken"), CALENDAR.key, "left"
        )
    )
    non_conflicting, conflicting = (
        new_rows.filter(condition).drop("taken")
        for condition in ("taken IS NULL", "taken")
    )
    if conflicting.isEmpty():
        return non_conflicting
    max_key = get_max_key(calendar.unionByName(non_conflicting), CALENDAR.key)
    unkeyed = conflicting.drop(CALENDAR.key)
    return non_conflicting.unionByName(
        with_row_number(unkeyed, ["full_date"], CALENDAR.key, after=max_key)
    )


def build_missing_dimension_rows(
    lines: DataFrame, existing: DataFrame, dimension: Table
) -> DataFrame:
    """Build the dimension rows missing for ``lines``. Non-date keys continue from the maximum."""
    natural_key = list(dimension.natural_key)
    if dimension is CALENDAR:
        dates = lines.selectExpr(
            f"explode(array({', '.join(DATE_ROLES)})) AS full_date"
        ).distinct()
        return build_missing_date_rows(dates, existing)
    new_members = deduplicate_members(lines, dimension).join(
        existing, natural_key, "left_anti"
    )
    keyed = assign_surrogate_keys(
        new_members, dimension, after=get_max_key(existing, dimension.key)
    )
    return keyed.select(*dimension.columns)


def build_fact_changes(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Convert lines to fact rows without ``sales_key``, with an ``action`` of updated or inserted.

    A natural key that maps to multiple surrogate keys resolves to the smallest.
    """
    changes = lines.withColumnRenamed("row_id", "source_row_id")
    matched = filter_by_keys(warehouse.fact, "source_row_id", changes)
    existing_ids = matched.selectExpr("source_row_id", "true AS stored").distinct()
    joiner = SkewAwareJoiner(changes, "source_row_id")
    for role in JOIN_ORDER:
        key = f"{role}_key"
        natural_key = (role,) if ROLES[role] is CALENDAR else ROLES[role].natural_key
        key_lookup = (
            warehouse.dimension(role)
            .groupBy(*natural_key)
            .agg(*named_columns(**{key: f"min({key})"}))
        )
        changes = joiner.join(changes, key_lookup, natural_key)
    return changes.join(existing_ids, "source_row_id", "left").selectExpr(
        *INSERTS.columns, "if(stored, 'updated', 'inserted') AS action"
    )


def apply_fact_updates(fact: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply updates to existing fact rows, preserving their ``sales_key``."""
    update_columns = [column for column in INSERTS.columns if column != "source_row_id"]
    updates = changes.filter("action = 'updated'").selectExpr(
        "source_row_id", *(f"{column} AS new_{column}" for column in update_columns)
    )
    return fact.join(updates, "source_row_id", "left").selectExpr(
        FACT.key,
        "source_row_id",
        *(f"coalesce(new_{c}, {c}) AS {c}" for c in update_columns),
    )


def with_merge_action(fact: DataFrame, changes: DataFrame) -> DataFrame:
    """Label each row of the merged fact table with its ``action``: updated, inserted or kept."""
    actions = changes.select("source_row_id", "action")
    return fact.join(actions, "source_row_id", "left").selectExpr(
        *FACT.columns, "coalesce(action, 'kept') AS action"
    )
