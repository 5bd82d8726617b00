"""Tests that hierarchical hash sharding respects weights and minimises data movement."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from sparkmart.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_tree,
    shard_for_key,
    write_shards,
)
from sparkmart.session import SHUFFLE_PARTITIONS, session_settings
from tests.llm.samples import make_edge_case_rows, runs_python, collect_sorted

NUM_KEYS = 40_000


def count_shard_moves(spark, old_tree, new_tree) -> dict[tuple[int, int], int]:
    shard_cols = (shard_for_key(F.col("id"), tree) for tree in (old_tree, new_tree))
    counts_df = (
        spark.range(NUM_KEYS)
        .select(*shard_cols)
        .toDF("old", "new")
        .groupBy("old", "new")
        .count()
    )
    return {(old, new): count for old, new, count in counts_df.collect() if old != new}


def assert_contiguous_slots(sharded_df) -> None:
    assignments = sorted(
        tuple(row) for row in sharded_df.select("shard", "slot").collect()
    )
    shard_sizes = sorted(Counter(shard for shard, _ in assignments).items())
    assert assignments == [
        (shard, slot) for shard, size in shard_sizes for slot in range(size)
    ]


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = [
        Shard("east", "a", 10, 1),
        Shard("east", "a", 11, 3),
        Shard("east", "b", 12, 2),
        Shard("west", "a", 13, 4),
        Shard("west", "b", 14, 0),
    ]
    counts = dict(
        spark.range(NUM_KEYS)
        .groupBy(shard_for_key(F.col("id"), tree))
        .count()
        .collect()
    )
    expected = {
        shard.number: NUM_KEYS * shard.weight / 10 for shard in tree if shard.weight
    }
    assert counts == pytest.approx(expected, rel=0.05)


def test_adding_shard_in_new_region_only_moves_rows_to_new_shard(spark):
    moves = count_shard_moves(spark, build_uniform_tree(8), build_uniform_tree(9))
    assert {new for _, new in moves} == {8}
    assert sum(moves.values()) == pytest.approx(NUM_KEYS / 9, rel=0.05)


def test_reweighting_within_rack_does_not_affect_other_racks(spark):
    first, second, *others = tree = build_uniform_tree(8)
    reweighted = [first._replace(weight=0.5), second._replace(weight=1.5), *others]
    assert count_shard_moves(spark, tree, reweighted) == {
        (0, 1): pytest.approx(NUM_KEYS / 16, rel=0.08)
    }


def test_removing_shard_only_moves_rows_from_its_region(spark):
    moves = count_shard_moves(spark, build_uniform_tree(12), build_uniform_tree(12)[1:])
    assert {old for old, _ in moves} <= {0, 1, 2, 3}


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    sharded_df = assign_shards(spark.range(5000), build_uniform_tree(8), key="id")
    assert_contiguous_slots(sharded_df)
    assert not runs_python(sharded_df)
    with session_settings(spark, {SHUFFLE_PARTITIONS: "37"}):
        repartitioned_rows = collect_sorted(
            assign_shards(
                spark.range(5000).repartition(5), build_uniform_tree(8), key="id"
            )
        )
    assert collect_sorted(sharded_df) == repartitioned_rows


def test_edge_case_rows_are_assigned_slots_with_columns_preserved(odd_docs, no_docs):
    sharded_df = assign_shards(odd_docs, build_uniform_tree(3))
    assert_contiguous_slots(sharded_df)
    assert sharded_df.count() == len(make_edge_case_rows())
    assert collect_sorted(sharded_df.drop("shard", "slot")) == collect_sorted(
        odd_docs.drop("shard", "slot")
    )
    assert sharded_df.filter("doc_id = 8").select("shard").distinct().count() == 1
    assert assign_shards(no_docs, build_uniform_tree(3)).isEmpty()


def test_write_shards_preserves_all_rows(spark, target):
    sharded_df = assign_shards(spark.range(300), build_uniform_tree(4), key="id")
    write_shards(sharded_df, target, rows_per_file=20)
    assert collect_sorted(
        spark.read.parquet(target).select(sharded_df.columns)
    ) == collect_sorted(sharded_df)


@pytest.mark.parametrize(
    "tree", [[], [Shard("r", "a", 0, -1)], [Shard("r", "a", 0)] * 2]
)
def test_invalid_trees_are_rejected(spark, tree):
    with pytest.raises(ValueError):
        shard_for_key(F.col("id"), tree)
