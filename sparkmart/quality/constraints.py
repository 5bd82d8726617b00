"""Find stored rows that violate the declared constraints, which Parquet does not enforce."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from sparkmart.errors import DataQualityError
from sparkmart.functions.expressions import (
    all_matching_labels,
    with_columns,
    named_columns,
    stack_rows,
)
from sparkmart.operators.keys import find_duplicate_keys
from sparkmart.operators.salting import SkewAwareJoiner
from sparkmart.schema import (
    FACT,
    FACT_GRAIN,
    RANGE_RULES,
    ROLES,
    STAR_TABLES,
    Table,
    null_count_sql,
    exceeds_length_sql,
)
from sparkmart.session import run_concurrently
from sparkmart.sources.scratch import stage
from sparkmart.warehouse import Warehouse, WarehouseSource, open_warehouse


def require_valid_keys_and_no_nulls(warehouse: Warehouse) -> None:
    """Raise on any null value or duplicate primary key, since rows must be uniquely identifiable."""
    count_dfs = (
        warehouse.table(table).selectExpr(
            f"'{table.name}' AS name",
            f"sum({null_count_sql(table)}) AS nulls",
            f"count({table.key}) - count(DISTINCT {table.key}) AS repeats",
        )
        for table in STAR_TABLES
    )
    invalid_tables = (
        reduce(DataFrame.union, count_dfs).filter("nulls > 0 OR repeats > 0").collect()
    )
    if invalid_tables:
        messages = (
            f"{row.name}: {row.nulls} null cells, {row.repeats} repeated keys"
            for row in invalid_tables
        )
        raise DataQualityError("; ".join(messages))


def _find_orphan_keys(warehouse: Warehouse) -> DataFrame:
    """Find the ``role`` and ``key`` of foreign keys with no dimension row, using an aggregation."""
    fact_keys_sql = stack_rows(
        {role: f"{role}_key, false" for role in ROLES}, "role", "key", "known"
    )
    dimension_key_dfs = (
        warehouse.dimension(role).selectExpr(f"'{role}'", f"{role}_key", "true")
        for role in ROLES
    )
    all_keys_df = reduce(
        DataFrame.union, dimension_key_dfs, warehouse.fact.selectExpr(fact_keys_sql)
    )
    return (
        all_keys_df.groupBy("role", "key")
        .agg(*named_columns(known="max(known)"))
        .filter("NOT known")
    )


def _find_violating_keys(warehouse: Warehouse, table: Table) -> dict[str, DataFrame]:
    """Return the key values that violate each unique or foreign key constraint."""
    unique_constraints = {"duplicate_natural_key": table.natural_key}
    violations = {}
    if table is FACT:
        unique_constraints["duplicate_order_product"] = FACT_GRAIN
        orphans_df = stage(_find_orphan_keys(warehouse))
        for role in ROLES:
            role_orphans_df = orphans_df.filter(f"role = '{role}'")
            violations[f"unknown_{role}_key"] = role_orphans_df.selectExpr(
                f"key AS {role}_key"
            )
    df = warehouse.table(table)
    return violations | {
        rule: stage(find_duplicate_keys(df, *key))
        for rule, key in unique_constraints.items()
    }


def _find_violations(warehouse: Warehouse, table: Table) -> DataFrame:
    """Flag all violations in one pass, joining violating keys by broadcast if few, else by salting."""
    df = warehouse.table(table)
    joiner = warehouse.joins if table is FACT else SkewAwareJoiner(df, table.key)
    rules = {
        "too_long": exceeds_length_sql(table),
        **(RANGE_RULES if table is FACT else {}),
    }
    for rule, keys_df in _find_violating_keys(warehouse, table).items():
        df = joiner.join(
            df, with_columns(keys_df, **{rule: "true"}), keys_df.columns, "left"
        )
        rules[rule] = rule
    return df.selectExpr(
        f"'{table.name}' AS table_name",
        f"{table.key} AS row_key",
        f"explode(split(nullif({all_matching_labels(rules)}, ''), ',')) AS rule",
    )


def constraint_violations(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Return one row per warehouse row and violated unique, foreign key, range or length constraint."""
    warehouse = open_warehouse(spark, source)
    require_valid_keys_and_no_nulls(warehouse)
    violations = run_concurrently(
        spark,
        {table: partial(_find_violations, warehouse, table) for table in STAR_TABLES},
    )
    return reduce(DataFrame.union, violations.values())
