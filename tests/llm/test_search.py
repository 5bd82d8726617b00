"""Tests that M-tree search matches brute-force results with fewer comparisons."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from sparkmart.llm import mtree
from sparkmart.llm.search import build_index, quantise, top_k
from sparkmart.sources.tables import create_small_dataframe
from tests.llm.samples import sort_rows, collect_sorted, with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def make_clustered_vectors(count: int, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(30, 8))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    return (
        centroids[rng.integers(0, 30, count)] + rng.normal(0, 12, (count, 8))
    ).astype(int)


def brute_force_knn(rows, queries, k: int, skip_own: bool = True) -> list[tuple]:
    results = []
    for query_id, query in queries:
        candidates = (row for row in rows if not (skip_own and row[0] == query_id))
        scored = sorted(
            (-sum(a * b for a, b in zip(query, x)), vec_id) for vec_id, x in candidates
        )
        results += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)
        ]
    return sort_rows(results)


def test_radii_cover_subtrees_and_parent_distances_are_correct():
    vectors = make_clustered_vectors(3000)
    tree = mtree.bulk_load(np.arange(3000), vectors, 1200, capacity=8)
    points = mtree.lift_to_unit_sphere(tree.vector, 1200)

    def check_subtree(entry: int) -> list[int]:
        if tree.child[entry] == mtree.LEAF:
            return [entry]
        children = np.flatnonzero(tree.page == tree.child[entry])
        stored_distances = pytest.approx(
            tree.parent_distance[children], abs=mtree.TOLERANCE
        )
        assert (
            np.linalg.norm(points[children] - points[entry], axis=1) == stored_distances
        )
        leaves = [leaf for child in children for leaf in check_subtree(child)]
        max_distance = np.linalg.norm(points[leaves] - points[entry], axis=1).max()
        assert max_distance <= tree.radius[entry] + mtree.TOLERANCE
        return leaves

    leaves = [
        leaf
        for entry in np.flatnonzero(tree.page == 0)
        for leaf in check_subtree(entry)
    ]
    assert sorted(tree.id[leaves]) == list(range(3000))
    assert np.bincount(tree.page).max() <= 8


def test_pruning_skips_most_inner_products():
    vectors = make_clustered_vectors(6000)
    search = mtree.BatchSearch(vectors[:1], None, np.array([mtree.NO_SCORE]), 5, 1100)
    search.run(mtree.bulk_load(np.arange(6000), vectors, 1100, capacity=32))
    assert search.scores[0].tolist() == sorted(vectors @ vectors[0], reverse=True)[:5]
    assert search.computed < 600


@pytest.mark.parametrize(
    "vectors",
    [
        make_clustered_vectors(900),
        np.random.default_rng(1).integers(-1, 2, (900, 3)),
        np.vstack(
            [make_clustered_vectors(600), np.tile(make_clustered_vectors(1), (300, 1))]
        ),
        2**29 + np.random.default_rng(2).integers(0, 3, (300, 4)),
    ],
    ids=["clusters", "ties and zeros", "a third equal", "beyond doubles"],
)
def test_search_matches_brute_force(spark, vectors):
    rows = list(enumerate(vectors.tolist(), -100))
    vectors_df = create_small_dataframe(spark, rows, VECTOR_SCHEMA)
    index = build_index(vectors_df, tree_rows=70, page_entries=4)
    result_df = top_k(index, vectors_df.filter("vec_id % 10 = 0"), 7, block_rows=25)
    assert collect_sorted(result_df) == brute_force_knn(rows, rows[::10], 7)


def test_search_handles_nulls_duplicate_ids_and_mixed_dimensions(spark):
    valid_rows = [(1, [1, 2, 3]), (2, [5]), (3, []), (4, [-1, 0, 7])]
    ignored_rows = [
        (None, [9, 9, 9]),
        (5, None),
        (6, [1, None, 2]),
        (1, [1, 2, 3]),
        (2, [6]),
    ]
    index = build_index(
        with_conflicting_columns(
            create_small_dataframe(spark, valid_rows + ignored_rows, VECTOR_SCHEMA)
        )
    )
    queries = [*valid_rows, (9, [3, 1, 1, 50])]
    result_df = top_k(
        index,
        create_small_dataframe(spark, queries + ignored_rows, VECTOR_SCHEMA),
        20,
        skip_own_id=False,
    )
    assert collect_sorted(result_df) == brute_force_knn(
        valid_rows, queries, 20, skip_own=False
    )


def test_search_returns_empty_without_candidates_or_queries(spark):
    empty_df = create_small_dataframe(spark, [], VECTOR_SCHEMA)
    single_row_df = create_small_dataframe(spark, [(1, [1])], VECTOR_SCHEMA)
    assert top_k(build_index(empty_df), single_row_df, 3).isEmpty()
    index = build_index(single_row_df)
    assert top_k(index, empty_df, 3).isEmpty()
    assert top_k(index, single_row_df, 3).isEmpty()


def test_large_magnitude_vector_scores_exactly_or_raises_on_overflow(spark):
    rows = [(1, [2**58, 1]), (2, [3, -1]), (3, [3, 2]), (4, [-7, 0])]
    vectors_df = create_small_dataframe(spark, rows, VECTOR_SCHEMA)
    index = build_index(vectors_df, page_entries=2)
    assert collect_sorted(top_k(index, vectors_df, 2)) == brute_force_knn(rows, rows, 2)
    with pytest.raises(PythonException, match="does not fit in 64 bits"):
        top_k(index, vectors_df, 2, skip_own_id=False).collect()


def test_quantise_floors_values_and_returns_null_for_non_finite_vectors(spark):
    rows = [
        ([0.5, -0.01],),
        ([1.0, float("nan")],),
        ([float("-inf")],),
        ([None],),
        (None,),
    ]
    actual = (
        create_small_dataframe(spark, rows, "v array<float>")
        .select(quantise(F.col("v"), 64))
        .collect()
    )
    assert [row[0] for row in actual] == [[32, -1], None, None, None, None]
