"""Find connected components of similar sets from hash buckets, without an all-pairs self-join.

The result is equivalent to verifying every pair of nodes that share a bucket. Each member is first
compared with its bucket's pivot only, which merges most groups of near-duplicates and resolves
their buckets. Unresolved buckets are split into tiles of bounded size. Within a tile, each member
outside the bucket's largest component is compared with all others at once, and the task emits only
the edges that merge two components. No bucket is capped, no connectivity is lost, and no step
emits all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import chain, groupby
from operator import itemgetter
from typing import ClassVar, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.functions.expressions import with_columns, named_columns
from sparkmart.llm.arrays import lengths_to_offsets, slice_by_bytes, slice_by_size
from sparkmart.operators.components import connected_components, relabel
from sparkmart.operators.salting import SkewAwareJoiner

Step = Callable[[DataFrame], DataFrame]

# A unique row id, which is stable once the rows are staged.
NODE_ID_EXPR = "monotonically_increasing_id()"

_TILE_BYTES = 256 << 10
# Keep batches of pairs small enough to encode their elements within the CPU cache.
_VERIFY_BATCH_BYTES = 64 << 10
# A bucket with more members than this outside its largest component had a poor pivot, and is
# retried with a few other pivots before it is tiled.
_MANY_STRAYS = 2000
_PIVOT_PASSES = 5
# The initial group size for splitting a large bucket, and its growth factor per round.
_INITIAL_GROUP_SIZE = 4
_GROUP_GROWTH_FACTOR = 32
# A bucket is hot if it is sampled this often. Any bucket outside the top 200 holds a small share
# of the rows.
_SAMPLE_FRACTION = 0.01
_HOT_BUCKET_MIN_SAMPLES = 10
_MAX_HOT_BUCKETS = 200


class Verifier(Protocol):
    """Verifies candidate pairs against a table of each ``node`` and its ``content``."""

    # Whether a tile produces a row per close pair, even for members that are already connected.
    forms_close_pairs: ClassVar[bool]

    def similar_pairs(self, pairs: DataFrame, contents: DataFrame) -> DataFrame:
        """Return the pairs of nodes ``a`` and ``b`` that are similar."""

    def links_in_tiles(
        self, tiles: DataFrame, contents: DataFrame, stage: Step
    ) -> DataFrame:
        """Return the components ``a`` and ``b`` linked by a probe (``asks``) in its ``tile``."""


@dataclass(frozen=True)
class Similarity:
    """Links two contents if their non-empty sets meet a Jaccard similarity threshold.

    ``sets`` encodes the distinct elements of a batch of contents as small integer ids shared
    across the batch. The ids start at 0 and may have gaps.
    """

    sets: Callable[[list], list[np.ndarray]]
    threshold: Fraction | float
    forms_close_pairs: ClassVar[bool] = False

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        """The threshold as a ratio of small integers; a float such as 0.8 becomes exactly 4/5."""
        return Fraction(self.threshold).limit_denominator().as_integer_ratio()

    def reached(self, overlap, sizes):
        """Check the threshold for two sets, given their overlap and the sum of their ``sizes``."""
        numerator, denominator = self._ratio
        return (numerator + denominator) * overlap >= numerator * sizes

    def judge(self, pivots: pa.Array, candidates: pa.Array) -> Iterator[bool]:
        """Yield whether each pair is similar. Adjacent pairs with the same pivot reuse its set."""
        sizes = (
            pc.binary_length(pivots).to_numpy()
            + pc.binary_length(candidates).to_numpy()
        )
        for chunk in slice_by_size(sizes, _VERIFY_BATCH_BYTES):
            pairs = list(zip(pivots[chunk].to_pylist(), candidates[chunk].to_pylist()))
            contents = list(dict.fromkeys(chain.from_iterable(pairs)))
            sets = dict(zip(contents, self.sets(contents)))
            mask = np.zeros(np.concatenate(list(sets.values())).max() + 1, bool)
            for left, right in (
                (sets[pivot], sets[candidate]) for pivot, candidate in pairs
            ):
                mask[left] = True
                yield self.reached(
                    np.count_nonzero(mask[right]), len(left) + len(right)
                )
                mask[left] = False

    def links_in(self, tile: list[dict]) -> Iterator[tuple[int, int]]:
        """Yield edges between components by comparing each probe (``asks``) with other members."""
        tile = sorted(tile, key=itemgetter("asks"), reverse=True)
        sets = self.sets([member["content"] for member in tile])
        sizes = np.array(list(map(len, sets)))
        all_elements = np.concatenate(sets)
        offsets = lengths_to_offsets(sizes)[:-1]
        components = np.array([member["component"] for member in tile])
        mask = np.zeros(all_elements.max() + 1, bool)
        for probe in range(sum(member["asks"] for member in tile)):
            probe_component = components[probe]
            remaining = slice(probe, None)
            start = offsets[probe]
            if (components[remaining] == probe_component).all():
                return
            mask[sets[probe]] = True
            matches = mask.take(all_elements[start:])
            mask[sets[probe]] = False
            overlaps = np.add.reduceat(
                matches, offsets[remaining] - start, dtype=np.int64
            )
            is_similar = self.reached(overlaps, sizes[remaining] + sizes[probe])
            for component in set(components[remaining][is_similar].tolist()) - {
                probe_component
            }:
                components[components == component] = probe_component
                yield probe_component, component

    def similar_pairs(self, pairs: DataFrame, contents: DataFrame) -> DataFrame:
        @F.arrow_udf("boolean")
        def is_similar(pivots: pa.Array, candidates: pa.Array) -> pa.Array:
            return pa.array(self.judge(pivots, candidates), pa.bool_())

        return join_pair_values(pairs, contents).filter(
            is_similar("of_a.content", "of_b.content")
        )

    def links_in_tiles(
        self, tiles: DataFrame, contents: DataFrame, stage: Step
    ) -> DataFrame:
        def find_edges(batches) -> Iterator[pa.RecordBatch]:
            chunks = (
                b[chunk].to_pylist()
                for b in batches
                for chunk in slice_by_bytes(b["content"])
            )
            for _, tile in groupby(chain.from_iterable(chunks), itemgetter("tile")):
                if edges := list(self.links_in(list(tile))):
                    yield pa.record_batch(list(np.array(edges).T), ["a", "b"])

        # A component's spanning edges depend on member order. A retried task must emit the same
        # edges, because downstream tasks may already have read part of the first attempt's output.
        partitioned = tiles.join(contents, "node").repartition("tile")
        return partitioned.sortWithinPartitions("tile", "node").mapInArrow(
            find_edges, "a bigint, b bigint"
        )


def find_bucket_collisions(members: DataFrame, stage: Step) -> DataFrame:
    """Return ``bucket`` and ``node`` for buckets with multiple members, using a single shuffle.

    Hot buckets need no counting, so their rows are salted across all tasks. The sample only
    controls the salting and never affects the result.
    """
    sample_counts = members.sample(_SAMPLE_FRACTION, seed=0).groupBy("bucket").count()
    hot_buckets = (
        sample_counts.filter(f"count >= {_HOT_BUCKET_MIN_SAMPLES}")
        .orderBy(F.desc("count"))
        .take(_MAX_HOT_BUCKETS)
    )
    is_hot = F.col("bucket").isin([row.bucket for row in hot_buckets])
    partition_key = F.when(is_hot, F.xxhash64("bucket", "node")).otherwise(
        F.col("bucket")
    )
    counted = members.withColumn(
        "size", F.count("*").over(Window.partitionBy(partition_key))
    )
    return stage(counted.filter((F.col("size") > 1) | is_hot).select("bucket", "node"))


def join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join the ``values`` of each ``node`` to the pairs, as structs ``of_a`` and ``of_b``.

    Only ``a``, the pivot, can be skewed, appearing in more pairs than there are bands.
    """
    value_columns = ", ".join(values.drop("node").columns)
    a, b = (
        values.selectExpr(f"node AS {side}", f"struct({value_columns}) AS of_{side}")
        for side in "ab"
    )
    return SkewAwareJoiner(pairs, "b").join(pairs.join(b, "b"), a, ["a"])


def _select_bucket_pivots(members: DataFrame, attempt: int) -> DataFrame:
    """Select each bucket's ``pivot`` and count members outside its largest component (``strays``).

    The first attempt picks the smallest node, so a group's buckets mostly share the same pivot.
    """
    order_template = f"xxhash64({attempt}, {{}})" if attempt else "{}"
    component_stats = members.groupBy("bucket", "component").agg(
        *named_columns(
            size="count(*)", first=f"min_by(node, {order_template.format('node')})"
        )
    )
    aggregations = named_columns(
        size="sum(size)",
        strays="sum(size) - max(size)",
        pivot=f"min_by(first, {order_template.format('first')})",
        pivot_component=f"min_by(component, {order_template.format('first')})",
    )
    return component_stats.groupBy("bucket").agg(*aggregations)


def _assign_tiles(members: DataFrame, stage: Step) -> DataFrame:
    """Assign each member to one column of its bucket's grid of tiles.

    Members outside the largest component are also assigned to one row of tiles, which they probe.
    Buckets with identical members are deduplicated before tiling.
    """
    fingerprints = {f"print_{seed}": f"xxhash64({seed}, node)" for seed in (1, 2)}
    component_stats = members.groupBy("bucket", "component").agg(
        *named_columns(size="count(*)", bytes="sum(bytes)"),
        *named_columns(
            **{name: f"bit_xor({expr})" for name, expr in fingerprints.items()}
        ),
    )
    aggregations = named_columns(
        components="count(*)",
        main="max_by(component, bytes)",
        last_row=f"least((sum(bytes) - max(bytes)) div {_TILE_BYTES}, sum(size))",
        last_column=f"least(sum(bytes) div {_TILE_BYTES}, sum(size))",
        **{name: f"bit_xor({name})" for name in fingerprints},
    )
    buckets = (
        component_stats.groupBy("bucket").agg(*aggregations).filter("components > 1")
    )
    buckets = stage(
        buckets.dropDuplicates(list(fingerprints)).drop("components", *fingerprints)
    )
    assigned = with_columns(
        SkewAwareJoiner(members, "node").join(members, buckets, ["bucket"]),
        own_row="if(component = main, -1, pmod(xxhash64(node), last_row + 1))",
        own_column="pmod(xxhash64(1, node), last_column + 1)",
    )
    column_tiles = (
        "transform(sequence(0, last_row), other -> array(bucket, other, own_column))"
    )
    row_tiles = (
        "transform(sequence(0, last_column), other -> array(bucket, own_row, other))"
    )
    tile_expr = f"explode(if(own_row < 0, {column_tiles}, array_union({column_tiles}, {row_tiles}))) AS tile"
    return assigned.selectExpr("*", tile_expr).selectExpr(
        "tile", "node", "component", "tile[1] = own_row AS asks"
    )


def _split_large_buckets(
    members: DataFrame, size: int, stage: Step
) -> DataFrame | None:
    """Split unresolved buckets much larger than ``size`` into groups of about that size.

    Each member is assigned twice, so that groups overlap and their edges connect transitively.
    """
    large_buckets = _select_bucket_pivots(members, 0).filter(
        f"strays > 0 AND size > {size * _GROUP_GROWTH_FACTOR}"
    )
    large_buckets = stage(
        large_buckets.selectExpr("bucket", f"size div {size} AS parts")
    )
    if large_buckets.isEmpty():
        return None
    joined = SkewAwareJoiner(members, "node").join(members, large_buckets, ["bucket"])
    replicated = joined.selectExpr("*", "explode(array(1, 2)) AS deal")
    group_key = "xxhash64(bucket, deal, pmod(xxhash64(bucket, deal, node), parts))"
    return stage(with_columns(replicated, bucket=group_key).drop("parts", "deal"))


def find_similarity_components(
    collisions: DataFrame,
    contents: DataFrame,
    verifier: Verifier,
    stage: Step,
    prefilter: Step | None = None,
) -> DataFrame:
    """Return ``node`` and ``component`` for nodes that share a bucket, given their ``content``.

    ``prefilter`` may discard pairs of nodes ``a`` and ``b`` before their contents are joined.

    If the verifier generates every close pair in a tile, large buckets are first searched in small
    random groups, then in progressively larger ones. Members with many matches are merged early,
    so only those with few matches have to be compared with all others.
    """

    def merge_components(edges: DataFrame) -> DataFrame:
        return stage(relabel(labels, connected_components(edges), "component"))

    labels = contents.selectExpr(
        "node", "node AS component", "octet_length(content) AS bytes"
    )
    members = with_columns(collisions, component="node")
    for attempt in range(_PIVOT_PASSES):
        max_unmerged = _MANY_STRAYS if attempt else 0
        buckets = stage(
            _select_bucket_pivots(members, attempt).filter(f"strays > {max_unmerged}")
        )
        if attempt and buckets.isEmpty():
            break
        with_pivots = SkewAwareJoiner(members, "node").join(
            members, buckets, ["bucket"], "left"
        )
        pairs = with_pivots.filter("component != pivot_component").selectExpr(
            "pivot AS a", "node AS b", "pivot_component", "component"
        )
        pairs = stage(pairs.distinct())
        matches = verifier.similar_pairs(
            stage(prefilter(pairs)) if prefilter else pairs, contents
        )
        labels = merge_components(
            matches.selectExpr("pivot_component AS a", "component AS b")
        )
        remaining = with_pivots.filter("nvl(node != pivot AND size > 2, true)").select(
            "bucket", "node"
        )
        members = stage(remaining.join(labels, "node"))
    group_size = _INITIAL_GROUP_SIZE
    while (
        verifier.forms_close_pairs
        and (groups := _split_large_buckets(members, group_size, stage)) is not None
    ):
        labels = merge_components(
            verifier.links_in_tiles(_assign_tiles(groups, stage), contents, stage)
        )
        members = stage(members.select("bucket", "node").join(labels, "node"))
        group_size *= _GROUP_GROWTH_FACTOR
    return merge_components(
        verifier.links_in_tiles(_assign_tiles(members, stage), contents, stage)
    ).drop("bytes")
