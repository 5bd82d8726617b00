"""Connected components of a graph with integer nodes, using a join-based union-find.

Union: each node merges into the minimum of itself and its neighbours, until no edges remain. Odd
steps order nodes by a newly seeded hash, which removes a constant fraction of them for any graph
topology (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
Even steps order them by value, which contracts a star centred on its smallest node in one step.
Find: the merges are resolved in reverse order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparkmart.functions.expressions import with_columns, named_columns
from sparkmart.operators.salting import SkewAwareJoiner
from sparkmart.sources.scratch import stage, staging


def _normalise_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def relabel(df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Replace each node in ``columns`` with its component from ``labels``, if it has one.

    High-degree nodes are salted across several tasks to reduce join skew.
    """
    joiner = SkewAwareJoiner(df, ", ".join(df.columns))
    relabelled = df
    for column in columns:
        label_lookup = labels.selectExpr(f"node AS {column}", "component AS _label")
        joined = joiner.join(relabelled, label_lookup, [column], "left")
        relabelled = with_columns(
            joined, **{column: f"coalesce(_label, {column})"}
        ).drop("_label")
    return relabelled.select(*df.columns)


def _merge_neighbours(edges: DataFrame, step: int) -> DataFrame:
    adjacency = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
    )
    sort_key = f"xxhash64({step}, neighbour)" if step % 2 else "neighbour"
    return adjacency.groupBy("node").agg(
        *named_columns(component=f"min_by(neighbour, {sort_key})")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node with an ``a``-``b`` edge to another node.

    Each component is labelled with the ID of one of its nodes.
    """
    with staging(edges.sparkSession) as stage_temp:
        merges = []
        edges = stage_temp(_normalise_edges(edges))
        while not merges or not edges.isEmpty():
            merges.append(stage_temp(_merge_neighbours(edges, step=len(merges))))
            edges = stage_temp(_normalise_edges(relabel(edges, merges[-1], "a", "b")))
        labels = merges.pop()
        for step_labels in reversed(merges):
            labels = relabel(step_labels, labels, "component")
            if step_labels is not merges[0]:
                labels = stage_temp(labels)
        return stage(labels)
