"""Diff two warehouse snapshots by natural key, since their surrogate keys are unrelated."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from sparkmart.functions.expressions import (
    all_matching_labels,
    with_columns,
    first_matching_label,
    named_columns,
)
from sparkmart.functions.money import money
from sparkmart.operators.sizing import fits_broadcast_decoded, hint_shuffle_join
from sparkmart.schema import FACT, ROLES, STAR_TABLES, Table
from sparkmart.session import run_concurrently
from sparkmart.sources.publishing import Snapshot
from sparkmart.sources.scratch import stage
from sparkmart.warehouse import JOIN_ORDER, Warehouse


def _map_canonical_keys(warehouse: Warehouse, new: Warehouse, role: str) -> DataFrame:
    """Map each dimension key to ``shared_key``, the minimum key for its natural key in ``new``.

    This canonical key is null for members missing from ``new``, which no new fact row can reference.
    """
    key, dimension = f"{role}_key", ROLES[role]
    columns = (
        f"{dimension.key} AS {key}",
        f"struct({', '.join(dimension.natural_key)}) AS member",
    )
    source_df, new_df = (
        snapshot.table(dimension).selectExpr(*columns) for snapshot in (warehouse, new)
    )
    canonical_keys_df = new_df.groupBy("member").agg(
        *named_columns(shared_key=f"min({key})")
    )
    return stage(
        source_df.join(hint_shuffle_join(canonical_keys_df), "member", "left").drop(
            "member"
        )
    )


def _has_canonical_keys(fact_df: DataFrame, key_map_df: DataFrame, key: str) -> bool:
    """Return whether every foreign key matches exactly one dimension row and is already canonical."""
    joined_df = (
        fact_df.select(key).distinct().join(hint_shuffle_join(key_map_df), key, "left")
    )
    keys_df = joined_df.groupBy(key).agg(
        *named_columns(members="count(*)", shared_key="min(shared_key)")
    )
    return keys_df.filter(f"members > 1 OR NOT {key} <=> shared_key").isEmpty()


def _normalize_foreign_keys(
    warehouse: Warehouse, new: Warehouse, table: Table
) -> DataFrame:
    """Replace each foreign key with its canonical key, or null if it has none.

    Fact rows carry numeric keys instead of natural keys, and unchanged key columns need no shuffle.
    """
    df = warehouse.table(table)

    def build_key_map(role: str) -> DataFrame | None:
        key_map_df = _map_canonical_keys(warehouse, new, role)
        needs_shuffle = not fits_broadcast_decoded(key_map_df)
        return (
            None
            if needs_shuffle and _has_canonical_keys(df, key_map_df, f"{role}_key")
            else key_map_df
        )

    tasks = {
        f"{role}_key": partial(build_key_map, role)
        for role in JOIN_ORDER
        if table is FACT
    }
    normalized_df = df
    for key, key_map_df in run_concurrently(df.sparkSession, tasks).items():
        if key_map_df is not None:
            joined_df = warehouse.joins.join_dimension(
                normalized_df, key_map_df, [key], "left"
            )
            normalized_df = joined_df.drop(key).withColumnRenamed("shared_key", key)
    return normalized_df.select(*table.columns[1:])


def _diff_table(old: Warehouse, new: Warehouse, table: Table) -> DataFrame:
    """Diff a table by aggregating the union of both versions, avoiding join fan-out on duplicate keys."""
    old_df = _normalize_foreign_keys(old, new, table)
    new_df = _normalize_foreign_keys(new, new, table)
    combined_df = with_columns(old_df, sign="-1").union(with_columns(new_df, sign="1"))
    bits = {column: 1 << index for index, column in enumerate(table.attributes)}
    null_mask_sql = " + ".join(
        f"if({column} IS NULL, {bit}, 0)" for column, bit in bits.items()
    )
    diff_conditions = {
        c: f"min({c}) != max({c}) OR (bit_or({null_mask_sql}) & {bits[c]}) != 0"
        for c in bits
    }
    diff_df = combined_df.groupBy(*table.natural_key).agg(
        *named_columns(
            old_rows="count_if(sign < 0)",
            new_rows="count_if(sign > 0)",
            differing=all_matching_labels(diff_conditions),
            sales_change=money("sum(sign * sales)" if table is FACT else "NULL"),
        )
    )
    change_type_sql = first_matching_label(
        {"added": "old_rows = 0", "removed": "new_rows = 0"}, "changed"
    )
    return diff_df.filter("old_rows != new_rows OR differing != ''").selectExpr(
        f"'{table.name}' AS table_name",
        f"concat_ws('|', {', '.join(table.natural_key)}) AS natural_key",
        f"{change_type_sql} AS change",
        "old_rows",
        "new_rows",
        "if(least(old_rows, new_rows) = 0, '', differing) AS changed_columns",
        "sales_change",
    )


def compare_warehouses(old: Warehouse, new: Warehouse) -> DataFrame:
    """Return one row per table and natural key that was added, removed or changed.

    A key has changed if its row count differs, or if any old row differs from any new row in the
    ``changed_columns``. An orphan foreign key always counts as a difference.
    """
    return reduce(
        DataFrame.union, (_diff_table(old, new, table) for table in STAR_TABLES)
    )


def compare_versions(spark: SparkSession, target: str, old: int, new: int) -> DataFrame:
    """Return the differences between two published versions of a warehouse."""
    snapshots = (
        Warehouse.stored(spark, Snapshot(spark, target, version).tables)
        for version in (old, new)
    )
    return compare_warehouses(*snapshots)
