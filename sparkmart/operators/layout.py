"""Physical layout of the fact table, which uses partitioning and sorting in place of indexes.

Partitioning by order year and sorting by date enable data skipping for order date ranges. Bloom
filters do the same for lookups on unsorted columns. For keys that occur in nearly every row
group, narrow copies sorted by that key serve as covering indexes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparkmart.schema import FACT

YEAR = "order_year"
UNKNOWN_YEAR = 0
BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.enabled#customer_key": "true",
    "parquet.bloom.filter.enabled#product_key": "true",
    "parquet.bloom.filter.enabled#order_id": "true",
}
SORTED_COPY_ROLES = ("ship_date", "customer", "product", "location")
# Readers skip pages using min/max statistics, so smaller pages reduce the data read.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}


def build_sorted_copy(fact: DataFrame, role: str) -> DataFrame:
    """Project one foreign key and the measures, sorted by that key. Hot keys span multiple files."""
    sort_columns = (f"{role}_key", FACT.key)
    return fact.select(*sort_columns, "sales", "quantity", "profit").orderBy(
        *sort_columns
    )


def prepare_year_partitions(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the year partition column and sort the fact rows for writing.

    Each task sorts and writes its own rows, avoiding both a shuffle and a single task per year.
    """
    years = calendar.selectExpr(
        "date_key AS order_date_key", "year(full_date) AS known_year"
    )
    fact_with_year = fact.join(years, "order_date_key", "left").selectExpr(
        *FACT.columns, f"coalesce(known_year, {UNKNOWN_YEAR}) AS {YEAR}"
    )
    return fact_with_year.sortWithinPartitions(YEAR, "order_date_key")
