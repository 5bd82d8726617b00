"""Builders for small input tables. All names, IDs and amounts are synthetic test data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sparkmart.schema import AMOUNTS, CALENDAR, CUSTOMER, FACT, LOCATION, PRODUCT, Table

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(14,4)": pa.decimal128(14, 4),
    "decimal(5,4)": pa.decimal128(5, 4),
}


def make_arrow_table(table: Table, rows: Sequence[Mapping]) -> pa.Table:
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in table.types.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_dataframe(spark, table: Table, rows: Sequence[Mapping]):
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_tables(folder: Path, tables: Mapping[Table, Sequence[Mapping]]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(make_arrow_table(table, rows), folder / f"{table.name}.parquet")
    return str(folder)


def values(df, *columns: str) -> list:
    """Collect rows in order as tuples, or as scalars if exactly one column is requested."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    return [value for (value,) in rows] if len(columns) == 1 else rows


def feed_row(row_id: int | None, **overrides: str | None) -> dict:
    """Build a valid feed row with its own order ID, then apply any column overrides."""
    return {
        "row_id": row_id,
        "order_id": f"O-{row_id}",
        "order_date": "2015-02-27",
        "ship_date": "2015-03-02",
        "ship_mode": "Tracked",
        "customer_id": "C-1",
        "customer_name": "Customer 1",
        "segment": "Trade",
        "country": "Norland",
        "city": "Alby",
        "state": "Eastmark",
        "postal_code": "01234",
        "region": "Coast",
        "product_id": "P-1",
        "category": "Garden",
        "sub_category": "Hoses",
        "product_name": "Product 1",
        "sales": "10",
        "quantity": "1",
        "discount": "0",
        "profit": "2",
        **overrides,
    }


def update_row(
    update_id: int, offset_hours: float, row_id: int | None, **overrides: str | None
) -> dict:
    changed_at = datetime(2017, 3, 1, tzinfo=UTC) + timedelta(hours=offset_hours)
    return {
        "update_id": update_id,
        "changed_at": changed_at,
        **feed_row(row_id, **overrides),
    }


def fact_row(sales_key: int, **overrides) -> dict:
    """Build a valid fact row with its own order ID, then apply any column overrides."""
    row = {
        "sales_key": sales_key,
        "source_row_id": sales_key,
        "order_id": f"O-{sales_key}",
        "order_date_key": 20150227,
        "ship_date_key": 20150302,
        "customer_key": 1,
        "product_key": 1,
        "location_key": 1,
        "ship_mode": "Tracked",
        "sales": 10,
        "quantity": 1,
        "discount": 0,
        "profit": 2,
        **overrides,
    }
    return row | {c: Decimal(str(row[c])) for c in AMOUNTS if row[c] is not None}


def calendar_row(day: date, **overrides) -> dict:
    return {
        "date_key": int(f"{day:%Y%m%d}"),
        "full_date": day,
        "calendar_year": day.year,
        "calendar_quarter": (day.month + 2) // 3,
        "calendar_month": day.month,
        "month_name": f"{day:%B}",
        "day_of_month": day.day,
        "day_of_week": f"{day:%A}",
        "is_weekend": day.isoweekday() > 5,
        **overrides,
    }


def customer_row(key: int, **overrides) -> dict:
    row = feed_row(0, customer_id=f"C-{key}", customer_name=f"Customer {key}")
    return row | {"customer_key": key, **overrides}


def product_row(key: int, **overrides) -> dict:
    row = feed_row(0, product_id=f"P-{key}", product_name=f"Product {key}")
    return row | {"product_key": key, **overrides}


def location_row(key: int, **overrides) -> dict:
    return feed_row(0, postal_code=f"{1233 + key:05d}") | {
        "location_key": key,
        **overrides,
    }


def make_star_tables(fact_rows: Sequence[dict]) -> dict[Table, Sequence[dict]]:
    """Build star schema tables containing the fact rows and the dimension rows they reference."""

    def get_distinct_keys(*columns: str) -> list[int]:
        return sorted({row[column] for row in fact_rows for column in columns})

    days = (
        date.fromisoformat(str(key))
        for key in get_distinct_keys("order_date_key", "ship_date_key")
    )
    return {
        FACT: fact_rows,
        CALENDAR: [calendar_row(day) for day in days],
        CUSTOMER: [customer_row(key) for key in get_distinct_keys("customer_key")],
        PRODUCT: [product_row(key) for key in get_distinct_keys("product_key")],
        LOCATION: [location_row(key) for key in get_distinct_keys("location_key")],
    }
