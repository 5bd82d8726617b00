"""Exact top-k inner-product search over integer vectors, using a distributed M-tree.

The root page has a bounded number of routing objects, each with a covering radius. The vectors
under each are hash-partitioned into subtrees of bounded size, so duplicate vectors cause no skew.
A query first searches one subtree of its nearest routing object (its home subtree). The k-th score
found there is a lower bound, used to select the other subtrees to search and to prune within them.
Each task holds one subtree and one block of queries.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.expressions import with_columns, named_columns
from sparkmart.llm import mtree
from sparkmart.llm.arrays import lengths_to_offsets, get_list_offsets
from sparkmart.llm.frames import column, get_shuffle_partitions
from sparkmart.sources.scratch import stage

MAX_ROOT_ENTRIES = 4096

_MIN_ROOT_ENTRIES = 8
_ROUTING_BATCH_SIZE = 256
_ENTRY_SCHEMA = """tree bigint, page bigint, id bigint, child bigint, radius double,
              parent_distance double, vector array<bigint>"""
_HIT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantise(vector: Column, scale: float) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or not finite."""
    all_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded or truncated to ``width`` columns."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = np.diff(get_list_offsets(vectors))
    matrix = np.zeros((len(vectors), lengths.max(initial=width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def _prepare_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> tuple[DataFrame, int, int, float]:
    """Return valid vectors deduplicated by ``id``, with their count, max width and max L2 norm."""
    vectors = (
        df.select(
            column(id_column).cast("bigint"),
            column(vector_column).cast("array<bigint>"),
        )
        .toDF("id", "vector")
        .filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    )
    vectors = stage(vectors.groupBy("id").agg(*named_columns(vector="min(vector)")))
    squared_norm = "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"
    stats = vectors.selectExpr("count(*)", "max(size(vector))", f"max({squared_norm})")
    count, width, max_squared_norm = stats.first()
    return vectors, count, width or 0, sqrt(max_squared_norm or 1)


@dataclass(frozen=True)
class MetricIndex:
    """A distributed M-tree: a DataFrame of subtree entries and a broadcast root page.

    ``root`` holds the lifted routing objects, their covering radii and their subtree id offsets.
    """

    entries: DataFrame
    root: Broadcast | None
    width: int
    reach: float


def _iter_root_distances(points: np.ndarray, routers: np.ndarray):
    """Yield the slice for each batch of points and its distances to all routing objects."""
    for start in range(0, len(points), _ROUTING_BATCH_SIZE):
        row_slice = slice(start, start + _ROUTING_BATCH_SIZE)
        yield row_slice, mtree.chord_distance(
            points[row_slice] @ routers[:, : points.shape[1]].T
        )


def build_index(
    df: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    tree_rows: int = 32_768,
    page_entries: int = 128,
) -> MetricIndex:
    """Build an M-tree index, using the rows with the smallest id hashes as root routing objects.

    Rows with a null id, vector or component are dropped. Shorter or empty vectors are zero-padded.
    Rows are deduplicated by id, keeping the smallest vector.
    """
    if page_entries < 2 or tree_rows < 1:
        raise ValueError("a page needs room for two entries, and a subtree for one row")
    spark = df.sparkSession
    vectors, count, width, max_norm = _prepare_vectors(df, id_column, vector_column)
    if not count:
        return MetricIndex(
            spark.createDataFrame([], _ENTRY_SCHEMA), None, width, max_norm
        )
    num_routers = min(
        max(ceil(2 * count / tree_rows), _MIN_ROOT_ENTRIES), MAX_ROOT_ENTRIES
    )
    sample = vectors.orderBy(F.xxhash64("id")).limit(num_routers).toArrow()
    routers = mtree.lift_to_unit_sphere(_to_matrix(sample["vector"], width), max_norm)
    broadcast_routers = spark.sparkContext.broadcast(routers)

    @F.arrow_udf("router bigint, distance double")
    def find_nearest_router(batch: pa.Array) -> pa.Array:
        router_ids = np.empty(len(batch), np.int64)
        min_distances = np.empty(len(batch))
        points = mtree.lift_to_unit_sphere(_to_matrix(batch, width), max_norm)
        for row_slice, distances in _iter_root_distances(
            points, broadcast_routers.value
        ):
            router_ids[row_slice], min_distances[row_slice] = distances.argmin(
                axis=1
            ), distances.min(axis=1)
        return pa.StructArray.from_arrays(
            [router_ids, min_distances], ["router", "distance"]
        )

    def build_subtree(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        ids = group["id"].to_numpy()
        matrix = _to_matrix(group["vector"], width)
        entries = mtree.bulk_load(ids, matrix, max_norm, page_entries)
        vector = _to_list_array(entries.vector.ravel(), np.full(len(entries.id), width))
        tree_ids = np.full(len(entries.id), group["tree"][0].as_py())
        return pa.table({"tree": tree_ids, **entries._replace(vector=vector)._asdict()})

    routed = stage(
        vectors.withColumn("to", find_nearest_router("vector")).select(
            "id", "vector", "to.*"
        )
    )
    router_stats = (
        routed.groupBy("router")
        .agg(*named_columns(size="count(*)", radius="max(distance)"))
        .toArrow()
    )
    tree_counts = np.zeros(len(routers), np.int64)
    radii = np.zeros(len(routers))
    tree_counts[router_stats["router"].to_numpy()] = -(
        -router_stats["size"].to_numpy() // tree_rows
    )
    radii[router_stats["router"].to_numpy()] = router_stats["radius"].to_numpy()
    tree_start, tree_stop = (
        F.lit(lengths_to_offsets(tree_counts))[F.col("router").cast("int") + n]
        for n in (0, 1)
    )
    assigned = routed.withColumn(
        "tree", tree_start + F.pmod(F.xxhash64("id"), tree_stop - tree_start)
    )
    groups = assigned.repartition(get_shuffle_partitions(df), "tree").groupBy("tree")
    root = (
        routers[tree_counts > 0],
        radii[tree_counts > 0],
        lengths_to_offsets(tree_counts[tree_counts > 0]),
    )
    entries = stage(groups.applyInArrow(build_subtree, _ENTRY_SCHEMA))
    return MetricIndex(entries, spark.sparkContext.broadcast(root), width, max_norm)


def _select_subtrees(index: MetricIndex, *, home: bool) -> Column:
    """Select each query's home subtree if ``home``, else all others that may score >= ``floor``."""
    root = index.root
    width = index.width
    max_norm = index.reach

    @F.arrow_udf("array<bigint>")
    def get_subtree_ids(
        ids: pa.Array, vectors: pa.Array, min_scores: pa.Array
    ) -> pa.Array:
        routers, radii, tree_offsets = root.value
        queries = _to_matrix(vectors, width)
        tree_counts = np.diff(tree_offsets)
        cosine_factors = mtree.score_to_cosine_factor(queries, max_norm)
        search_radii = (
            mtree.chord_distance(min_scores.to_numpy() * cosine_factors)
            + mtree.TOLERANCE
        )
        results = []
        for row_slice, distances in _iter_root_distances(
            queries * (cosine_factors * max_norm)[:, None], routers
        ):
            nearest = distances.argmin(axis=1)
            home_trees = (
                tree_offsets[nearest] + ids[row_slice].to_numpy() % tree_counts[nearest]
            )
            probe_mask = home_trees[:, None] == np.arange(tree_offsets[-1])
            if not home:
                within_range = distances - radii <= search_radii[row_slice, None]
                probe_mask = ~probe_mask & np.repeat(within_range, tree_counts, axis=1)
            results.append(
                _to_list_array(np.nonzero(probe_mask)[1].copy(), probe_mask.sum(axis=1))
            )
        return pa.concat_arrays(results)

    return get_subtree_ids("id", "vector", "floor")


def _search_subtrees(
    index: MetricIndex, probes: DataFrame, k: int, block_rows: int, skip_own_id: bool
):
    """Return the top ``k`` hits for each pair of query and ``tree`` in ``probes``."""
    width = index.width
    max_norm = index.reach
    column_names = ["query_id", "vec_id", "score"]

    def search_subtree(query_table: pa.Table, entry_table: pa.Table) -> pa.Table:
        if not len(query_table):
            return pa.table(dict.fromkeys(column_names, pa.array([], pa.int64())))
        entry_table, query_ids = (
            entry_table.sort_by("page"),
            query_table["id"].to_numpy(),
        )
        scalar_columns = (
            entry_table[name].to_numpy() for name in mtree.TreeEntries._fields[:-1]
        )
        queries = _to_matrix(query_table["vector"], width)
        min_scores = query_table["floor"].to_numpy()
        search = mtree.BatchSearch(
            queries, query_ids if skip_own_id else None, min_scores, k, max_norm
        )
        search.run(
            mtree.TreeEntries(*scalar_columns, _to_matrix(entry_table["vector"], width))
        )
        hit_mask = search.scores > mtree.NO_SCORE
        columns = [
            np.repeat(query_ids, hit_mask.sum(axis=1)),
            search.ids[hit_mask],
            search.scores[hit_mask],
        ]
        return pa.table(columns, column_names)

    def group_by_block(df: DataFrame, block_expr: str):
        joined = df.join(block_counts.toDF(*block_counts.columns), "tree")
        assigned = joined.selectExpr(*df.columns, f"{block_expr} AS block")
        return assigned.repartition(
            get_shuffle_partitions(df), "tree", "block"
        ).groupBy("tree", "block")

    block_counts = stage(
        probes.groupBy("tree").agg(
            *named_columns(blocks=f"ceil(count(*) / {block_rows})")
        )
    )
    query_groups = group_by_block(probes, "pmod(xxhash64(id), blocks)")
    entry_groups = group_by_block(index.entries, "explode(sequence(0, blocks - 1))")
    return query_groups.cogroup(entry_groups).applyInArrow(search_subtree, _HIT_SCHEMA)


def top_k(
    index: MetricIndex,
    queries: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    skip_own_id: bool = True,
    block_rows: int = 8192,
) -> DataFrame:
    """Return the top ``k`` inner products per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Ties are broken by the smaller ``vec_id``. A query with fewer than ``k`` candidates returns them
    all. Queries are filtered and deduplicated as in ``build_index``. An empty index or query set
    gives an empty result. A score that overflows 64 bits fails the job instead of wrapping around.
    """
    if k < 1:
        raise ValueError("k must be positive")
    hits = queries.sparkSession.createDataFrame([], _HIT_SCHEMA)
    if index.root is not None:
        query_vectors, *_ = _prepare_vectors(queries, id_column, vector_column)

        def probe_subtrees(df: DataFrame, home: bool) -> DataFrame:
            probes = df.withColumn(
                "tree", F.explode(_select_subtrees(index, home=home))
            )
            return _search_subtrees(index, probes, k, block_rows, skip_own_id)

        home_hits = stage(
            probe_subtrees(
                with_columns(query_vectors, floor=f"{mtree.NO_SCORE}L"), home=True
            )
        )
        kth_score = named_columns(floor=f"if(count(*) = {k}, min(score), NULL)")
        min_scores = home_hits.groupBy(F.col("query_id").alias("id")).agg(*kth_score)
        bounded_queries = with_columns(
            query_vectors.join(min_scores, "id", "left"),
            floor=f"nvl(floor, {mtree.NO_SCORE}L)",
        )
        hits = home_hits.union(probe_subtrees(bounded_queries, home=False))
    rank_expr = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
    ranked = with_columns(hits, rank=rank_expr)
    return ranked.filter(f"rank <= {k}").select("query_id", "rank", "vec_id", "score")
