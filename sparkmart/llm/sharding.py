"""Sharding by hierarchical weighted rendezvous hashing, using only SQL functions.

Each row is routed from the root through a region and a rack to a shard. At each level, every child
is scored as ``ln(u) / weight``, where ``u`` is a hash of the row's key and the child's name, and
the highest score is selected (the straw buckets of Weil et al., "CRUSH", SC 2006). A child is thus
selected in proportion to its weight, and its score is independent of its siblings. When weights
change, a row's path can only diverge at a child whose weight changed; no row moves between or
within unchanged subtrees.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from math import inf
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, NumericType, StringType

from sparkmart.llm.frames import column, with_offsets

_LEVELS = 3
_LEVEL_SCHEMA = "array<array<struct<name: string, weight: double, number: int>>>"
_UNIFORM_BITS = 52


class Shard(NamedTuple):
    """A leaf of the tree. The weight of a rack or region is the sum of its shard weights."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def build_uniform_tree(
    num_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards, numbered from 0, filling racks and regions in order.

    Adding a shard in a new region moves rows only to that shard. Adding one to an existing region
    increases the region's weight, so its other shards gain rows too.
    """
    racks = [shard_id // shards_per_rack for shard_id in range(num_shards)]
    return [
        Shard(f"region-{rack // racks_per_region}", f"rack-{rack}", shard_id)
        for shard_id, rack in enumerate(racks)
    ]


def _build_levels(tree: Sequence[Shard]) -> list[list[list[dict]]]:
    """Build the lists of child nodes for each level, indexed by parent node number."""
    if len({shard.number for shard in tree}) < len(tree):
        raise ValueError("shard numbers must differ")
    if not all(0 <= shard.weight < inf for shard in tree) or not any(
        s.weight for s in tree
    ):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )
    leaves = sorted(shard for shard in tree if shard.weight)
    levels, parent_ids = [], {(): 0}
    for depth in range(1, _LEVELS + 1):
        weights = defaultdict(float)
        for shard in leaves:
            weights[shard[:depth]] += shard.weight
        node_ids = {
            path: path[-1] if depth == _LEVELS else n for n, path in enumerate(weights)
        }
        children = [[] for _ in parent_ids]
        for path, weight in weights.items():
            child = {
                "name": json.dumps(path),
                "weight": weight,
                "number": node_ids[path],
            }
            children[parent_ids[path[:-1]]].append(child)
        levels.append(children)
        parent_ids = node_ids
    return levels


def shard_for_key(key: Column, tree: Sequence[Shard], seed: int = 0) -> Column:
    """Return the shard number for a key, hashed as a string. All null keys map to one shard."""
    key_hash = F.xxhash64(F.lit(seed), key.cast("string"))

    def score_child(child: Column) -> Column:
        bits = F.shiftrightunsigned(
            F.xxhash64(child["name"], key_hash), 64 - _UNIFORM_BITS
        )
        score = F.ln((bits + 0.5) / 2.0**_UNIFORM_BITS) / child["weight"]
        return F.struct(score.alias("straw"), child["number"].alias("number"))

    node_id = F.lit(0)
    for level in _build_levels(tree):
        children = F.get(F.from_json(F.lit(json.dumps(level)), _LEVEL_SCHEMA), node_id)
        node_id = F.array_max(F.transform(children, score_child))["number"]
    return node_id


def assign_shards(
    df: DataFrame, tree: Sequence[Shard], *, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based position within the shard.

    Slots are ordered by a hash of the key, so each shard is shuffled. The shard depends only on the
    key, regardless of null, empty or long texts. Rows with equal or null keys, including duplicate
    rows, share a shard and get one slot each, ordered deterministically by their string, binary and
    numeric columns. Empty input gives an empty result.
    """
    content_types = (BinaryType, NumericType, StringType)
    content_columns = [
        column(field.name)
        for field in df.schema
        if isinstance(field.dataType, content_types)
    ]
    return with_offsets(
        df.withColumn("shard", shard_for_key(column(key), tree, seed)),
        "slot",
        group="shard",
        amount=F.lit(1),
        order_hash=F.xxhash64(F.lit("slot"), F.lit(seed), column(key).cast("string")),
        ties=F.xxhash64(F.lit(seed), *content_columns),
    )


def write_shards(sharded: DataFrame, folder: str, rows_per_file: int = 100_000) -> None:
    """Write Parquet partitioned by shard. Work is split by slot range rather than by whole shard."""
    repartitioned = sharded.repartition("shard", F.floor(F.col("slot") / rows_per_file))
    writer = repartitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    )
    writer.option("maxRecordsPerFile", rows_per_file).parquet(folder)
