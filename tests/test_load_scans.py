"""Tests that a load limits scans of its input without weakening its checks."""

from __future__ import annotations

import pytest
from sparkmart.operators.salting import SkewAwareJoiner
from sparkmart.schema import CUSTOMER, FACT, FEED
from tests.counting import RowCounter
from tests.rows import customer_row, fact_row, feed_row, make_star_tables, write_tables


def test_detects_skew_in_multiple_join_keys_in_single_scan(spark):
    counter = RowCounter(spark)
    key_exprs = ("if(id % 5 = 0, -1, id) AS a", "if(id < 500, id, NULL) AS b")
    df = spark.range(1000).selectExpr("id", *key_exprs)
    shares_a, shares_b = (
        SkewAwareJoiner(counter.watched(df), "id").shares(["a"], ["b"]).values()
    )
    assert counter.rows == 1000
    hot_hash_a, hot_hash_b = (
        df.filter("id = 500").selectExpr("xxhash64(a)", "xxhash64(b)").first()
    )
    assert (shares_a[0], shares_b[0]) == ((hot_hash_a, 0.2), (hot_hash_b, 0.5))
