"""Tests for reports against hand-computed results on tiny warehouses, and for workload jobs."""

from __future__ import annotations

import pytest

from sparkmart.errors import DataQualityError
from sparkmart.plain_sql import get_equivalent_sql
from sparkmart.plans import workloads
from sparkmart.reports import customers, lookups
from tests.comparing import assert_same_rows, connect_duckdb
from tests.rows import fact_row, make_star_tables, values, write_tables


@pytest.fixture
def warehouse_of(tmp_path):
    """Return a factory that writes a warehouse by zipping the given columns into fact rows."""

    def build(**columns) -> str:
        rows = (
            dict(zip(columns, cells)) for cells in zip(*columns.values(), strict=True)
        )
        fact = [fact_row(key, **row) for key, row in enumerate(rows, 1)]
        return write_tables(tmp_path / "warehouse", make_star_tables(fact))

    return build


def test_tied_customers_share_percent_rank(spark, warehouse_of):
    warehouse = warehouse_of(customer_key=range(21), sales=[9, 9, *[1] * 19])
    df = customers.top_customer_decile(spark, warehouse)
    assert values(df, "sales_row_number", "percent_rank_percent") == [
        (1, 0),
        (2, 0),
        (3, 10),
    ]


def test_query_rewrites_match_originals_with_stable_fingerprints(spark, odd):
    results_df = workloads.verify_workloads(spark, odd)
    assert_same_rows(workloads.verify_workloads(spark, odd), results_df)
    queries = workloads.WORKLOADS | {
        n: r.rewritten for n, r in workloads.REWRITES.items()
    }
    duckdb = connect_duckdb(odd)
    assert values(results_df, "name", "result_rows", "same_result") == [
        (
            name,
            len(duckdb.sql(get_equivalent_sql(query)).fetchall()),
            name in workloads.REWRITES or None,
        )
        for name, query in queries.items()
    ]


def test_incorrect_query_rewrite_fails_verification(spark, odd):
    def duplicate_lookup_rows(spark, source):
        return lookups.order_lookup(spark, source).union(
            lookups.order_lookup(spark, source)
        )

    with pytest.raises(DataQualityError, match="doubled"):
        bad_rewrite = workloads.QueryRewrite(
            lookups.order_lookup, duplicate_lookup_rows
        )
        workloads.verify_workloads(spark, odd, {"doubled": bad_rewrite})


def test_every_query_variant_is_timed_on_both_layouts(spark, odd):
    timings_df = workloads.time_workloads(spark, odd, runs=1)
    assert len(set(values(timings_df, "name", "kind", "layout"))) == (6 + 2 * 4) * 2
    assert all(
        first == median > 0
        for first, median in values(timings_df, "first_ms", "median_ms")
    )
