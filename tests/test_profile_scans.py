"""Tests that profiles computed together share feed scans and match those computed separately."""

from __future__ import annotations

import pytest

from sparkmart.plans.feed import PROFILES, profile_feed
from sparkmart.sources.publishing import Snapshot
from sparkmart.sources.tables import open_feed
from tests.comparing import assert_same_rows, parallel_map
from tests.counting import RowCounter


@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_profile_feed_matches_separate_profiles_and_saves_two_scans(
    request, spark, tables, target
):
    feed_df = open_feed(spark, request.getfixturevalue(tables))
    combined_counter = RowCounter(spark)
    separate_counter = RowCounter(spark)
    profile_feed(spark, combined_counter.watched(feed_df), target)
    report = Snapshot(spark, target)
    instrumented_df = separate_counter.watched(feed_df)
    profiles = parallel_map(
        lambda query: query(spark, instrumented_df).toArrow(), PROFILES.values()
    )
    for name, expected in zip(PROFILES, profiles, strict=True):
        assert_same_rows(report.read(name), expected)
    assert combined_counter.rows <= separate_counter.rows - 2 * feed_df.count()
