"""Tests for version comparison, cross-session views, warehouse repair, and customer history."""

from __future__ import annotations

from datetime import date

import pytest
from sparkmart.plans.customer_history import build_customer_history
from sparkmart.plans.maintenance import merge_feed_updates
from sparkmart.plans.repair import repair_warehouse
from sparkmart.schema import (
    CALENDAR,
    CORRECTIONS,
    CUSTOMER,
    FACT,
    FEED,
    STAR_TABLES,
    UPDATES,
)
from sparkmart.sources.publishing import Snapshot
from tests.comparing import assert_same_rows
from tests.rows import (
    calendar_row,
    customer_row,
    fact_row,
    feed_row,
    make_star_tables,
    update_row,
    values,
    write_tables,
)


def test_repair_records_actions_and_is_idempotent(spark, tmp_path, target):
    fact_rows = [
        fact_row(1, customer_key=2),
        fact_row(2, ship_date_key=20150228),
        fact_row(3, quantity=0),
        fact_row(4, source_row_id=3),
        fact_row(5, source_row_id=3),
        fact_row(6, order_id="O-1"),
        fact_row(7, order_id="O-5", location_key=9),
    ]
    tables = make_star_tables([fact_row(1)]) | {FACT: fact_rows}
    tables[CUSTOMER].append(customer_row(1, customer_key=2))
    tables[CALENDAR].append(
        calendar_row(date(2015, 3, 3), date_key=20150301, is_weekend=True)
    )
    actions_df = repair_warehouse(spark, write_tables(tmp_path / "in", tables), target)
    assert values(actions_df.orderBy("sales_key"), "action") == [
        *("rekeyed", "kept", "bad_value", "kept"),
        *("repeated_row", "repeated_order_product", "unknown_key"),
    ]
    first_snapshot = Snapshot(spark, target)
    assert values(first_snapshot.read("replaced_keys")) == [("dim_customer", 2, 1)]
    assert sorted(values(first_snapshot.read("quarantined_lines"), "sales_key")) == [
        3,
        5,
        6,
        7,
    ]
    assert values(
        first_snapshot.read(CALENDAR.name).orderBy("full_date"),
        "date_key",
        "is_weekend",
    ) == [
        *((20150227, False), (20150228, True), (20150303, True)),
        *((20150302, False), (20150301, False)),
    ]
    assert values(repair_warehouse(spark, target, target), "action") == ["kept"] * 3
    for table_name in (
        *(table.name for table in STAR_TABLES),
        "quarantined_lines",
        "replaced_keys",
    ):
        assert_same_rows(
            Snapshot(spark, target).read(table_name), first_snapshot.read(table_name)
        )


def test_history_from_out_of_order_and_replayed_batches_matches_full_build(
    spark, odd, target
):
    corrections_df = spark.read.parquet(f"{odd}/{CORRECTIONS.name}.parquet")
    for batch_filter in ("update_id > 5", "update_id <= 5", "update_id % 2 = 0"):
        history_df = build_customer_history(
            spark, odd, target, corrections_df.filter(batch_filter)
        )
    assert_same_rows(history_df, build_customer_history(spark, odd))


def test_history_adds_version_for_reverted_values_but_not_unchanged_values(
    spark, tmp_path
):
    segments = [
        (1, 0, "Trade"),
        (2, 1, "Lost"),
        (3, 1, "Home"),
        (4, 50, "Home"),
        (5, 99, "Trade"),
    ]
    corrections = [
        update_row(n, hour, 1, segment=segment) for n, hour, segment in segments
    ]
    source_dir = write_tables(
        tmp_path, make_star_tables([fact_row(1)]) | {CORRECTIONS: corrections}
    )
    history_df = build_customer_history(spark, source_dir).orderBy("version")
    hours_expr = "(unix_seconds(valid_to) - unix_seconds(valid_from)) / 3600 AS hours"
    assert values(
        history_df.selectExpr("version", "segment", hours_expr, "is_current")
    ) == [
        (1, "Trade", None, False),
        (2, "Home", 98, False),
        (3, "Trade", None, True),
    ]
