"""Warehouse data dictionary combining declared schema metadata with column statistics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from sparkmart.functions.expressions import stack_rows
from sparkmart.schema import ROLES, STAR_TABLES, TEXT_LIMITS, Table
from sparkmart.warehouse import WarehouseSource, open_warehouse

_METADATA_COLUMNS = ("column_name", "data_type", "key_role", "text_limit")
_STATS_COLUMNS = ("null_cells", "longest_text", "smallest_value", "largest_value")


def _get_key_role(table: Table, column: str) -> str:
    if column == table.key:
        return "primary"
    if column in table.natural_key:
        return "natural"
    return "foreign" if column.removesuffix("_key") in ROLES else "none"


def _column_stats_sql(column: str, data_type: str) -> str:
    if data_type == "string":
        stats_sql = f"max(length({column})), string(NULL), string(NULL)"
    else:
        stats_sql = f"int(NULL), string(min({column})), string(max({column}))"
    return f"struct(count_if({column} IS NULL), {stats_sql}) AS {column}"


def _build_dictionary_entries(df: DataFrame, table: Table) -> DataFrame:
    entries = {}
    for column, data_type in table.types.items():
        metadata_sql = f"'{data_type}', '{_get_key_role(table, column)}', int({TEXT_LIMITS.get(column, 'NULL')})"
        stats_fields = (
            f"{column}.col{index}" for index, _ in enumerate(_STATS_COLUMNS, 1)
        )
        entries[column] = ", ".join([metadata_sql, *stats_fields])
    return df.selectExpr(
        *(_column_stats_sql(*column) for column in table.types.items())
    ).selectExpr(
        f"'{table.name}' AS table_name",
        stack_rows(entries, *_METADATA_COLUMNS, *_STATS_COLUMNS),
    )


def data_dictionary(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Return each column's type, key role, length limit, null count, and max length or value range."""
    warehouse = open_warehouse(spark, source)
    return reduce(
        DataFrame.union,
        (
            _build_dictionary_entries(warehouse.table(table), table)
            for table in STAR_TABLES
        ),
    )
