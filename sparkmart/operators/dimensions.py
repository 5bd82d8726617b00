"""Build the customer, product, location and calendar dimensions from cleaned order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparkmart.functions import days
from sparkmart.functions.expressions import named_columns
from sparkmart.operators.ranking import with_row_number
from sparkmart.schema import CALENDAR, Table


def collect_member_variants(lines: DataFrame, dimension: Table) -> DataFrame:
    """Return each distinct natural key and attribute combination with its minimum ``row_id``."""
    return lines.groupBy(*dimension.columns[1:]).agg(
        *named_columns(row_id="min(row_id)")
    )


def deduplicate_members(
    lines: DataFrame, dimension: Table, variants: DataFrame | None = None
) -> DataFrame:
    """Return one row per natural key, using attributes from the line with the lowest ``row_id``.

    ``has_conflict`` flags keys with conflicting attributes. Lines are first reduced to distinct
    ``variants``, unless these are supplied, so the sort-based string aggregation sorts fewer rows.
    """
    if variants is None:
        variants = collect_member_variants(lines, dimension)
    members = variants.groupBy(*dimension.natural_key).agg(
        *named_columns(
            earliest=f"min_by(struct({', '.join(dimension.attributes)}), row_id)",
            has_conflict="count(*) > 1",
        )
    )
    return members.select(*dimension.natural_key, "earliest.*", "has_conflict")


def assign_surrogate_keys(
    members: DataFrame, dimension: Table, after: int = 0
) -> DataFrame:
    """Assign consecutive surrogate keys in code point order of the natural key."""
    keyed = with_row_number(members, dimension.natural_key, dimension.key, after=after)
    return keyed.select(dimension.key, *members.columns)


def build_calendar_rows(
    full_dates: DataFrame, key: str = days.date_key("full_date")
) -> DataFrame:
    """Derive calendar attributes for each ``full_date``. The date key defaults to yyyyMMdd."""
    return full_dates.selectExpr(
        f"{key} AS date_key",
        "full_date",
        "smallint(year(full_date)) AS calendar_year",
        "smallint(quarter(full_date)) AS calendar_quarter",
        "smallint(month(full_date)) AS calendar_month",
        f"{days.month_name('month(full_date)')} AS month_name",
        "smallint(day(full_date)) AS day_of_month",
        f"{days.day_name('full_date')} AS day_of_week",
        f"{days.is_weekend('full_date')} AS is_weekend",
    )


def build_date_dimension(lines: DataFrame) -> DataFrame:
    """Build one row per day spanning all order and ship dates, bounded by years 1 to 9999."""
    bounds = lines.selectExpr(
        "least(min(order_date), min(ship_date)) AS first_date",
        "greatest(max(order_date), max(ship_date)) AS last_date",
    )
    offsets = bounds.selectExpr(
        "first_date", "explode(sequence(0, datediff(last_date, first_date))) n"
    )
    return build_calendar_rows(
        offsets.selectExpr("date_add(first_date, n) AS full_date")
    )


def build_dimension(
    lines: DataFrame, dimension: Table, variants: DataFrame | None = None
) -> DataFrame:
    """Build any of the four dimensions with exactly the columns in its schema."""
    if dimension is CALENDAR:
        return build_date_dimension(lines)
    members = deduplicate_members(lines, dimension, variants)
    return assign_surrogate_keys(members, dimension).drop("has_conflict")
