"""Schemas and validation rules for the flat order feed and the star schema."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. In the star schema the first column is the primary key."""

    name: str
    types: dict[str, str]
    natural_key: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(self.types)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def attributes(self) -> tuple[str, ...]:
        """The columns that belong to neither the primary key nor the natural key."""
        return tuple(c for c in self.columns[1:] if c not in self.natural_key)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())


def _string_columns(*columns: str) -> dict[str, str]:
    return dict.fromkeys(columns, "string")


MEASURE_TYPES = {
    "sales": "decimal(14,4)",
    "quantity": "int",
    "discount": "decimal(5,4)",
    "profit": "decimal(14,4)",
}
MEASURES = tuple(MEASURE_TYPES)
AMOUNTS = ("sales", "discount", "profit")
DATE_ROLES = ("order_date", "ship_date")

FEED = Table(
    "order_feed",
    {
        "row_id": "bigint",
        **_string_columns("order_id", "order_date", "ship_date", "ship_mode"),
        **_string_columns("customer_id", "customer_name", "segment"),
        **_string_columns("country", "city", "state", "postal_code", "region"),
        **_string_columns("product_id", "category", "sub_category", "product_name"),
        **_string_columns(*MEASURES),
    },
)
FEED_VALUE_COLUMNS = FEED.columns[1:]

UPDATES = Table(
    "feed_updates", {"update_id": "bigint", "changed_at": "timestamp", **FEED.types}
)
CORRECTIONS = Table("line_corrections", UPDATES.types)
EXTRACTS = Table(
    "extract_files",
    {"file_name": "string", "declared_rows": "bigint", "csv_text": "string"},
)

CALENDAR = Table(
    "dim_date",
    {
        "date_key": "bigint",
        "full_date": "date",
        "calendar_year": "smallint",
        "calendar_quarter": "smallint",
        "calendar_month": "smallint",
        "month_name": "string",
        "day_of_month": "smallint",
        "day_of_week": "string",
        "is_weekend": "boolean",
    },
    natural_key=("full_date",),
)
CUSTOMER = Table(
    "dim_customer",
    {
        "customer_key": "bigint",
        **_string_columns("customer_id", "customer_name", "segment"),
    },
    natural_key=("customer_id",),
)
PRODUCT = Table(
    "dim_product",
    {
        "product_key": "bigint",
        **_string_columns("product_id", "product_name", "category", "sub_category"),
    },
    natural_key=("product_id", "product_name"),
)
LOCATION = Table(
    "dim_location",
    {
        "location_key": "bigint",
        **_string_columns("country", "state", "city", "postal_code", "region"),
    },
    natural_key=("country", "state", "city", "postal_code"),
)

# Dimension roles in the fact table. Each role's foreign key is "<role>_key".
ROLES = {
    "order_date": CALENDAR,
    "ship_date": CALENDAR,
    "customer": CUSTOMER,
    "product": PRODUCT,
    "location": LOCATION,
}

FACT = Table(
    "fact_sales",
    {
        "sales_key": "bigint",
        "source_row_id": "bigint",
        "order_id": "string",
        **{f"{role}_key": "bigint" for role in ROLES},
        "ship_mode": "string",
        **MEASURE_TYPES,
    },
    natural_key=("source_row_id",),
)
FACT_GRAIN = ("order_id", "product_key")

MEMBER_DIMENSIONS = (CUSTOMER, PRODUCT, LOCATION)
DIMENSIONS = (CALENDAR, *MEMBER_DIMENSIONS)
STAR_TABLES = (FACT, *DIMENSIONS)

INSERTS = Table(
    "fact_inserts", {c: dtype for c, dtype in FACT.types.items() if c != FACT.key}
)
KPI_REQUESTS = Table(
    "kpi_requests",
    {
        "request_id": "bigint",
        "start_date": "date",
        "end_date": "date",
        **_string_columns("period_name", "category", "region"),
    },
)

# Maximum string length per warehouse column, in code points.
# Customer and product names have no limit.
TEXT_LIMITS = {
    "order_id": 30,
    "ship_mode": 30,
    "month_name": 12,
    "day_of_week": 12,
    "customer_id": 20,
    "segment": 30,
    "product_id": 30,
    "category": 50,
    "sub_category": 50,
    "country": 100,
    "state": 100,
    "city": 100,
    "postal_code": 20,
    "region": 50,
}

# Predicates that flag out-of-range values after casting. Negative profit is a valid loss.
RANGE_RULES = {
    "quantity_not_positive": "quantity <= 0",
    "sales_negative": "sales < 0",
    "discount_out_of_range": "(discount < 0 OR discount > 1)",
}


def exceeds_length_sql(table: Table) -> str:
    """Return a SQL predicate that is true if any string column exceeds its maximum length."""
    limited_columns = (column for column in table.columns if column in TEXT_LIMITS)
    return " OR ".join(
        f"length({column}) > {TEXT_LIMITS[column]}" for column in limited_columns
    )


def null_count_sql(table: Table) -> str:
    """Return a SQL expression that counts the null values in a row."""
    return " + ".join(f"int({column} IS NULL)" for column in table.columns)
