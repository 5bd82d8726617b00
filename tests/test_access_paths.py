"""Tests that all five lookups are validated against a single full scan of the fact table."""

from __future__ import annotations

from datetime import date

import pytest

from sparkmart.errors import DataQualityError
from sparkmart.plans.access_paths import LookupValues, check_access_paths
from sparkmart.schema import CUSTOMER, FACT, ROLES
from sparkmart.session import session_settings
from sparkmart.warehouse import Warehouse, open_warehouse
from tests.counting import RowCounter
from tests.rows import customer_row, fact_row, make_star_tables, values, write_tables

LOOKUP_VALUES = LookupValues(
    order_date=(date(2015, 1, 1), date(2015, 2, 27)),
    ship_date=(date(2016, 1, 1), date(2016, 12, 31)),
    customer="C-1",
    product="P-2",
    location="Eastmark",
)
LINES = [fact_row(1, sales=1), fact_row(2, sales=2, customer_key=2, product_key=2)]
EDGE_CASE_LINES = [
    fact_row(3, sales=4, customer_key=None, location_key=9),
    fact_row(3, sales=None, order_date_key=None),
]


def test_all_lookups_share_one_full_fact_table_scan(spark, tmp_path):
    warehouse = open_warehouse(spark, write_tables(tmp_path, make_star_tables(LINES)))
    counter = RowCounter(spark)
    instrumented = warehouse.replacing(FACT, counter.watched(warehouse.fact))
    sorted_copies = dict.fromkeys(ROLES, lambda: warehouse.fact)
    check_access_paths(
        spark,
        Warehouse(instrumented.table, sorted_copies=sorted_copies),
        sought=LOOKUP_VALUES,
    )
    assert counter.rows == len(LINES)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_rows_with_null_orphaned_or_duplicate_keys_count_only_in_matching_lookups(
    spark, tmp_path, broadcast_limit
):
    folder = write_tables(
        tmp_path, make_star_tables(LINES) | {FACT: LINES + EDGE_CASE_LINES}
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        checks_df = check_access_paths(spark, folder, sought=LOOKUP_VALUES)
    assert values(
        checks_df, "access_path", "order_lines", "total_sales", "fact_rows"
    ) == [
        ("order_date", 3, 7, 4),
        ("ship_date", 0, 0, 4),
        ("customer", 2, 1, 4),
        ("product", 1, 2, 4),
        ("location", 3, 3, 4),
    ]


def test_empty_fact_table_returns_zero_totals(spark, empty):
    checks_df = check_access_paths(spark, empty)
    assert values(checks_df, "order_lines", "total_sales", "fact_rows") == [
        (0, 0, 0)
    ] * len(ROLES)


def test_duplicate_dimension_row_fails_corresponding_lookup_check(spark, tmp_path):
    duplicate_customers = {
        CUSTOMER: [customer_row(1), customer_row(1), customer_row(2)]
    }
    folder = write_tables(tmp_path, make_star_tables(LINES) | duplicate_customers)
    with pytest.raises(DataQualityError, match="lookup by customer differs"):
        check_access_paths(spark, folder, sought=LOOKUP_VALUES)
