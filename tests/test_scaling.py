"""Tests for the physical plan properties that let queries scale to a large cluster."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor, wait

import pytest
from pyspark.sql import functions as F

from sparkmart.models.loss_lines import loss_line_model
from sparkmart.operators import sizing
from sparkmart.operators.inserts import with_insert_status
from sparkmart.operators.salting import SkewAwareJoiner
from sparkmart.operators.sizing import (
    fits_broadcast,
    ensure_parallelism,
    with_known_size,
)
from sparkmart.plain_sql import get_equivalent_sql
from sparkmart.plans import feed, maintenance, star
from sparkmart.plans.workloads import WORKLOADS
from sparkmart.quality import constraints, differences
from sparkmart.reports import lookups, views
from sparkmart.schema import CUSTOMER, FACT, FEED, INSERTS, KPI_REQUESTS
from sparkmart.session import session_settings
from sparkmart.sources.tables import open_feed, open_table
from sparkmart.streaming.monthly_kpis import stream_monthly_kpis
from sparkmart.warehouse import open_warehouse
from tests.comparing import assert_same_rows, connect_duckdb
from tests.rows import (
    customer_row,
    fact_row,
    feed_row,
    make_star_tables,
    values,
    write_tables,
)

JIT_LIMIT_BYTES = 8000


def explain_plan(df, mode: str = "formatted") -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def shuffled_columns(df) -> list[set[str]]:
    """Return the input column names of each shuffle exchange in the physical plan."""
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", explain_plan(df))
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in inputs]


@pytest.fixture
def as_if_large(spark):
    """Simulate large inputs by disabling auto broadcast joins and AQE partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


def test_surrogate_keys_are_correct_after_shuffle_output_loss(spark, odd, as_if_large):
    spark_env = spark.sparkContext._jsc.sc().env()
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(lambda: star.build_fact(spark, odd).toArrow())
        # Drop shuffle outputs only three times to stay within Spark's four attempts per stage.
        for _ in range(3):
            wait([future], timeout=1.5)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(
        future.result(), connect_duckdb(odd).sql(get_equivalent_sql(star.build_fact))
    )


def test_dimension_joins_respect_broadcast_threshold(spark, odd, as_if_large):
    assert "Broadcast" not in explain_plan(views.sales_detail(spark, odd))


def test_skewed_join_key_is_spread_across_partitions(spark, as_if_large):
    fact_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 7, id) AS key")
    dim_df = spark.range(20_000).selectExpr("id AS key", "-id AS attribute")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        joined_df = SkewAwareJoiner(fact_df, "id").join(
            fact_df, dim_df, ["key"], "left"
        )
        assert (
            max(values(joined_df.groupBy(F.spark_partition_id()).count(), "count"))
            < 2000
        )
    assert_same_rows(joined_df, fact_df.join(dim_df, "key", "left"))


def test_with_known_size_makes_small_filtered_result_broadcastable(spark):
    filtered_df = spark.range(5_000_000).filter("id % 1000000 = 0")
    assert not fits_broadcast(filtered_df) and fits_broadcast(
        with_known_size(filtered_df)
    )


def test_ensure_parallelism_repartitions_only_medium_inputs_with_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    for num_rows, num_partitions in [(10, 1), (10**6, cores), (10**12, 1)]:
        df = spark.range(num_rows, numPartitions=num_partitions)
        assert ensure_parallelism(df) is df
    assert (
        ensure_parallelism(
            spark.range(10**5 * cores, numPartitions=1)
        ).rdd.getNumPartitions()
        == cores
    )


@pytest.mark.parametrize(
    "query",
    [
        lookups.customer_lookup,
        lookups.product_lookup,
        lookups.order_range_totals,
        lookups.state_category_lookup,
    ],
)
def test_lookup_filters_are_pushed_down_to_fact_scan(spark, small, query):
    assert re.search(
        r"PushedFilters: .*(In|EqualTo)\(\w+_key", explain_plan(query(spark, small))
    )


def test_order_date_range_prunes_year_partitions(spark, odd, target):
    maintenance.write_fact_by_year(spark, odd, target)
    plan = explain_plan(lookups.order_range_totals(spark, target))
    assert re.search(
        r"PartitionFilters: .*order_year#\d+ >= 2015.*order_year#\d+ <= 2015", plan
    )


def test_customer_and_product_join_keys_are_salted(spark, odd, as_if_large):
    inserts_df = with_insert_status(
        open_table(spark, odd, INSERTS), open_warehouse(spark, odd)
    )
    violations_df = constraints.constraint_violations(spark, odd)
    for df in (inserts_df, violations_df, loss_line_model(spark, odd)):
        keys = re.findall(
            r"hashpartitioning\((?:customer|product)_key#\w+, (\w+)", explain_plan(df)
        )
        assert set(keys) == {"_salt"}


def test_constraint_checks_scan_fact_at_most_five_times(spark, odd):
    warehouse = open_warehouse(spark, odd)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented = warehouse.replacing(
        FACT, warehouse.fact.mapInArrow(count_rows, FACT.ddl)
    )
    constraints.constraint_violations(spark, instrumented).collect()
    assert 0 < rows_read.value <= 5 * warehouse.fact.count()


def test_large_unsplittable_csv_is_repartitioned(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sizing, "_ROW_GROUP_BYTES", 1000)
    (tmp_path / "feed.csv").write_text(
        ",".join(FEED.columns) + f"\n1{',x' * 20}" * 20_000
    )
    df = open_feed(spark, tmp_path / "feed.csv")
    assert df.rdd.getNumPartitions() == 1
    assert (
        ensure_parallelism(df).rdd.getNumPartitions()
        >= spark.sparkContext.defaultParallelism
    )


def test_warehouse_diff_shuffles_fact_rows_only_for_remapped_keys(
    spark, tmp_path, as_if_large
):
    def make_warehouse(name: str, customer_keys: list[int], ids_by_key: dict[int, int]):
        fact = [
            fact_row(line, customer_key=key) for line, key in enumerate(customer_keys)
        ]
        customers = [
            customer_row(cust_id, customer_key=key)
            for key, cust_id in ids_by_key.items()
        ]
        tables = make_star_tables(fact) | {CUSTOMER: customers}
        return open_warehouse(spark, write_tables(tmp_path / name, tables))

    def get_fact_changes(diff_df) -> list:
        fact_diff_df = diff_df.filter("table_name = 'fact_sales'")
        return sorted(values(fact_diff_df, "natural_key", "changed_columns"))

    old = make_warehouse("old", [7, 8, 9], {7: 1, 8: 2, 9: 3})
    diff_df = differences.compare_warehouses(
        old, make_warehouse("new", [1, 2, 9], {1: 1, 2: 2, 9: 4})
    )
    assert sum("ship_mode" in columns for columns in shuffled_columns(diff_df)) == 1
    assert get_fact_changes(diff_df) == [("2", "customer_key")]

    with_duplicate_and_orphan = make_warehouse("odd", [5, 8, 9], {1: 1, 5: 1, 9: 3})
    diff_df = differences.compare_warehouses(old, with_duplicate_and_orphan)
    assert get_fact_changes(diff_df) == [("1", "customer_key")]


def assert_narrow_fact_shuffles(df) -> None:
    fact_shuffles = [columns for columns in shuffled_columns(df) if "sales" in columns]
    by_customer, by_product, *_ = fact_shuffles
    assert not (by_customer | by_product) & {
        "product_name",
        "city",
        "order_date",
        "ship_date",
    }
    assert "SortMergeJoin" not in explain_plan(df)


def test_sales_detail_adds_wide_columns_after_fact_shuffles(spark, odd, as_if_large):
    assert_narrow_fact_shuffles(views.sales_detail(spark, odd))
