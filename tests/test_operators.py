"""Tests for distributed operators against simple single-node reference implementations."""

from __future__ import annotations

from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from sparkmart.functions.money import percent, rounded_divide
from sparkmart.operators import keys, ranking
from sparkmart.operators.components import connected_components
from sparkmart.operators.fingerprint import compare_rows, fingerprint
from sparkmart.schema import CUSTOMER
from sparkmart.session import session_settings
from sparkmart.sources.tables import create_small_dataframe
from tests.comparing import assert_same_rows
from tests.rows import customer_row, values


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles behave like large ones."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.mark.parametrize("count", [1, 7, 63, 10_000])
def test_global_ranking_matches_window_functions(spark, many_partitions, count):
    df = spark.range(count).selectExpr(
        "id", "CAST(if(id % 3 = 0, 5, hash(id) % 50) / 8 AS decimal(24,4)) AS amount"
    )
    order_by = [F.desc("amount"), "id"]
    summed_df = ranking.with_running_sum(df, order_by, "amount", "running", "overall")
    numbered_df = ranking.with_row_number(
        summed_df, order_by, "position", count="count"
    )
    ranked_df = ranking.with_rank(numbered_df, "amount", "position", "rank")
    over_clause = "OVER (ORDER BY amount DESC, id)"
    assert_same_rows(
        ranked_df.selectExpr(
            "*", f"{ranking.ntile_sql('position', 'count', 10)} AS tile"
        ),
        df.selectExpr(
            "*",
            f"sum(amount) {over_clause} AS running",
            "sum(amount) OVER () AS overall",
            f"row_number() {over_clause} AS position",
            "count(*) OVER () AS count",
            "rank() OVER (ORDER BY amount DESC) AS rank",
            f"ntile(10) {over_clause} AS tile",
        ),
    )


def test_id_numbering_is_consecutive_for_dense_and_sparse_ids(spark, many_partitions):
    df = spark.range(-70_000, 70_000).selectExpr(
        "if(id % 50 = 0, xxhash64(id), id) AS id"
    )
    numbered_df = ranking.IdNumbering(df, "id").apply(df, "position")
    assert_same_rows(
        numbered_df, df.selectExpr("id", "row_number() OVER (ORDER BY id) AS position")
    )


@pytest.mark.parametrize("wanted", [0, 3, keys.MAX_LISTED_KEYS + 5])
def test_filter_by_keys_returns_all_matches_below_and_above_list_limit(spark, wanted):
    keys_df = spark.range(wanted).selectExpr("id * 2 AS id")
    assert_same_rows(keys.filter_by_keys(spark.range(10_000), "id", keys_df), keys_df)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_connected_components_handles_long_chains_and_hubs(spark, broadcast_limit):
    nodes = Random(2).sample(range(-(2**40), 2**40), 900)
    chain = nodes[:500]
    hub = nodes[500:800]
    pair_nodes = nodes[800:]
    pairs = list(zip(pair_nodes[::2], pair_nodes[1::2]))
    edges = [
        *zip(chain, chain[1:]),
        *((hub[0], node) for node in hub),
        *pairs,
        *pairs,
        (7, 7),
    ]
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        labels_df = connected_components(
            create_small_dataframe(spark, edges, "a bigint, b bigint")
        )
    groups_df = labels_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert sorted(values(groups_df, "nodes")) == sorted(
        map(sorted, (chain, hub, *pairs))
    )


def test_fingerprint_detects_changes_and_ignores_row_order(spark):
    tables = [
        [],
        [("a", None)],
        [(None, "a")],
        [("a", "")],
        [("A", None)],
        [("a ", None)],
        [("a", None)] * 2,
        [("a", None)] * 3,
        [("ab", "c")],
        [("a", "bc")],
        [("a", "b"), ("c", "d")],
        [("a", "d"), ("c", "b")],
    ]
    dfs = [create_small_dataframe(spark, rows, "x string, y string") for rows in tables]
    digests = [fingerprint(df).first().fingerprint for df in dfs]
    assert None not in digests and len(set(digests)) == len(tables)
    assert fingerprint(dfs[-1].repartition(5)).first().fingerprint == digests[-1]
    assert values(compare_rows(dfs[6], dfs[6])) == [(2, digests[6], True)]
    assert values(compare_rows(dfs[6], dfs[7])) == [(2, digests[6], False)]


def test_ratios_round_half_away_from_zero_without_double_rounding(spark):
    cases = {
        ("1", "200"): ("0.01", "0.50"),
        ("-1", "200"): ("-0.01", "-0.50"),
        ("2", "-3"): ("-0.67", "-66.67"),
        ("4999999999999.9999", "1000000000000000"): ("0.00", "0.50"),
        ("49999999999.9999", "1000000000000000"): ("0.00", "0.00"),
        ("1", "0"): (None, None),
    }
    df = create_small_dataframe(
        spark, (map(Decimal, c) for c in cases), "a decimal(24,4), b decimal(24,4)"
    )
    ratios_df = df.selectExpr(
        f"string({rounded_divide('a', 'b')}) q", f"string({percent('a', 'b')}) p"
    )
    assert values(ratios_df) == list(cases.values())
