"""Readers that apply the declared schemas to input tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from os import PathLike

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparkmart.errors import InputValidationError
from sparkmart.schema import FEED, Table
from sparkmart.sources import files

TableSource = str | DataFrame

_CSV_SUFFIXES = (".csv", ".csv.gz")
CSV_DIALECT = {"header": "true", "escape": '"', "multiLine": "true"}


def resolve_table_path(spark: SparkSession, source: str, table: Table) -> str:
    """Return ``<source>/<table>.parquet`` if it exists, otherwise ``source`` itself."""
    if not isinstance(source, str | PathLike):
        raise TypeError(
            f"{table.name} must be given, since the source is no folder to find it in"
        )
    source = str(source).rstrip("/")
    table_path = f"{source}/{table.name}.parquet"
    return table_path if files.exists(spark, table_path) else source


def require_columns(actual_columns: Sequence[str], table: Table) -> None:
    """Raise ``InputValidationError`` if the column names or their order differ from the schema."""
    if tuple(actual_columns) != table.columns:
        raise InputValidationError(
            f"{table.name} must have the columns {', '.join(table.columns)}; "
            f"found {', '.join(actual_columns)}"
        )


def open_table(spark: SparkSession, source: TableSource, table: Table) -> DataFrame:
    """Load an input table from a DataFrame, a folder of tables, or a Parquet or CSV path.

    Column names are validated against the declared schema; data types always come from that schema.
    """
    if isinstance(source, DataFrame):
        require_columns(source.columns, table)
        return source.selectExpr(
            *(f"{c}::{dtype} AS {c}" for c, dtype in table.types.items())
        )
    path = resolve_table_path(spark, source, table)
    if path.endswith(_CSV_SUFFIXES):
        require_columns(spark.read.options(**CSV_DIALECT).csv(path).columns, table)
        reader = spark.read.options(
            **CSV_DIALECT, mode="FAILFAST", enforceSchema="false"
        )
        return reader.schema(table.ddl).csv(path)
    require_columns(spark.read.parquet(path).columns, table)
    return spark.read.schema(table.ddl).parquet(path)


def open_feed(spark: SparkSession, source: TableSource) -> DataFrame:
    return open_table(spark, source, FEED)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few summary rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema).coalesce(1)
