"""Tests for validation, reconciliation and constraint checks beyond what their SQL covers."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from sparkmart.errors import DataQualityError
from sparkmart.plans.feed import clean_feed
from sparkmart.quality.constraints import constraint_violations
from sparkmart.quality.dictionary import data_dictionary
from sparkmart.schema import CUSTOMER, FEED, STAR_TABLES
from tests.rows import (
    customer_row,
    fact_row,
    feed_row,
    make_star_tables,
    values,
    write_tables,
)


@pytest.mark.parametrize(
    ("customers", "finding"),
    [
        (
            [customer_row(1, segment=None)],
            "dim_customer: 1 null cells, 0 repeated keys",
        ),
        (
            [customer_row(1), customer_row(1)],
            "dim_customer: 0 null cells, 1 repeated keys",
        ),
    ],
)
def test_null_values_and_duplicate_primary_keys_raise(
    spark, tmp_path, customers, finding
):
    folder = write_tables(
        tmp_path, {**make_star_tables([fact_row(1)]), CUSTOMER: customers}
    )
    with pytest.raises(DataQualityError, match=finding):
        constraint_violations(spark, folder)


@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_data_dictionary_profiles_every_column(request, spark, tables):
    folder = request.getfixturevalue(tables)
    entries = {row[:2]: row[2:] for row in data_dictionary(spark, folder).collect()}
    assert entries["fact_sales", "ship_date_key"][:3] == ("bigint", "foreign", None)
    assert entries["dim_customer", "customer_id"][:3] == ("string", "natural", 20)
    for table in STAR_TABLES:
        for column, column_values in (
            pq.read_table(f"{folder}/{table.name}.parquet").to_pydict().items()
        ):
            if not column_values:
                expected_stats = (None, None, None)
            elif isinstance(column_values[0], str):
                expected_stats = (max(map(len, column_values)), None, None)
            else:
                expected_stats = (
                    None,
                    str(min(column_values)).lower(),
                    str(max(column_values)).lower(),
                )
            assert entries.pop((table.name, column))[3:] == (0, *expected_stats)
    assert not entries
