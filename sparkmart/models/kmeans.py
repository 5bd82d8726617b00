"""Deterministic k-means that is independent of row order and partitioning.

MLlib initialises from per-partition samples and cannot be restarted from given centres. Here
several starts are initialised, iterated and compared together, with one aggregation per pass.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, Row

from sparkmart.errors import DataQualityError
from sparkmart.functions.expressions import with_columns, named_columns
from sparkmart.sources.scratch import staging

Centres = list[list[float]]

_NUM_STARTS = 12
_CONVERGENCE_TOLERANCE = 0.005
_START_SCHEMA = (
    "array<struct<start: int, now: array<array<double>>, before: array<array<double>>>>"
)


def _squared_distances(features: Sequence[str], centres: str, count: int) -> str:
    """Build SQL for the squared distances to the first ``count`` centres in an array."""
    deltas = (
        [f"({f} - {centres}[{c}][{n}])" for n, f in enumerate(features)]
        for c in range(count)
    )
    return f"array({', '.join(' + '.join(f'{d} * {d}' for d in delta) for delta in deltas)})"


def _argmin(distances: str) -> str:
    return f"int(array_position({distances}, array_min({distances})) - 1)"


def nearest_centre(features: Sequence[str], centres: np.ndarray) -> str:
    """Build SQL for the index of the nearest centre, breaking ties by lowest index."""
    centres_sql = f"from_json('{json.dumps(centres.tolist())}', 'array<array<double>>')"
    return _argmin(_squared_distances(features, centres_sql, len(centres)))


def _explode_starts(
    points: DataFrame, current: Mapping[int, Centres], previous: Mapping[int, Centres]
) -> DataFrame:
    starts = [
        {"start": s, "now": current[s], "before": previous.get(s, current[s])}
        for s in current
    ]
    return points.selectExpr(
        "*", f"inline(from_json('{json.dumps(starts)}', '{_START_SCHEMA}'))"
    )


def _init_centres(
    points: DataFrame, features: Sequence[str], k: int
) -> dict[int, Centres]:
    """Initialise centres with k-means++, sampling in proportion to weight times squared distance."""
    seeds = {start: [] for start in range(_NUM_STARTS)}
    for n_seeds in range(k):
        rate = (
            f"weight * array_min({_squared_distances(features, 'now', n_seeds)})"
            if n_seeds
            else "weight"
        )
        uniform = f"(shiftrightunsigned(xxhash64(start, {n_seeds}, point), 11) + 0.5D) / pow(2, 53)"
        candidates = with_columns(
            _explode_starts(points, seeds, {}), speed=rate
        ).filter("speed > 0")
        sample_sql = f"min(struct(-ln({uniform}) / speed, point)).point"
        for start, point in (
            candidates.groupBy("start").agg(*named_columns(winner=sample_sql)).collect()
        ):
            seeds[start].append(point)
    return seeds


def _aggregate_clusters(
    points: DataFrame, features: Sequence[str], k: int
) -> dict[int, list[Row]]:
    """Summarise each start's non-empty clusters. Decimal sums make the result order-independent."""

    def weighted_sum(value: str) -> str:
        return f"double(sum(CAST(weight * {value} AS decimal(28,9))))"

    distances = with_columns(
        points, **{c: _squared_distances(features, c, k) for c in ("now", "before")}
    )
    means = ", ".join(f"{weighted_sum(feature)} / sum(weight)" for feature in features)
    summary = distances.groupBy("start", *named_columns(cluster=_argmin("now"))).agg(
        *named_columns(
            size="sum(weight)",
            moved=f"sum(if({_argmin('now')} = {_argmin('before')}, 0, weight))",
            cost=weighted_sum("array_min(now)"),
            mean=f"array({means})",
            farthest="max(struct(array_min(now), point))",
        )
    )
    clusters_by_start = defaultdict(list)
    for cluster in sorted(summary.collect()):
        clusters_by_start[cluster.start].append(cluster)
    return clusters_by_start


def run_lloyd(
    points: DataFrame,
    features: Sequence[str],
    starts: Mapping[int, Centres],
    max_passes: int,
) -> Centres:
    """Run Lloyd's algorithm from all starts on rows of ``point``, ``weight`` and the features.

    A start converges once updating its centres reassigns at most 0.5 percent of the total weight.
    An empty cluster is reinitialised at the farthest point. Returns the lowest-cost result.
    """
    current = dict(starts)
    previous = {}
    converged = []
    k = max(map(len, starts.values()))
    for _ in range(max_passes):
        for start, clusters in _aggregate_clusters(
            _explode_starts(points, current, previous), features, k
        ).items():
            size, reassigned, cost = (
                sum(c[name] for c in clusters) for name in ("size", "moved", "cost")
            )
            centres = current.pop(start)
            previous_centres = previous.pop(start, None)
            if previous_centres and reassigned <= _CONVERGENCE_TOLERANCE * size:
                converged.append((cost, previous_centres if reassigned else centres))
            elif len(clusters) == k:
                current[start], previous[start] = [
                    cluster.mean for cluster in clusters
                ], centres
            else:
                empty_index = min(
                    set(range(k)) - {cluster.cluster for cluster in clusters}
                )
                _, farthest = max(cluster.farthest for cluster in clusters)
                current[start] = [
                    *centres[:empty_index],
                    farthest,
                    *centres[empty_index + 1 :],
                ]
        if not current:
            return min(converged)[1]
    raise DataQualityError(f"k-means did not settle in {max_passes} passes")


def fit_centres(
    points: DataFrame, features: Sequence[str], k: int, max_passes: int = 1000
) -> np.ndarray:
    """Fit the centres of ``k`` non-empty clusters, or fewer if there are fewer distinct points."""
    with staging(points.sparkSession) as stage_temp:
        distinct = points.groupBy(*features).agg(*named_columns(weight="count(*)"))
        distinct = stage_temp(
            with_columns(distinct, point=f"array({', '.join(features)})")
        )
        first_rows = distinct.select("point").take(k + 1)
        if len(first_rows) <= k:
            return np.array(sorted(row.point for row in first_rows))
        return np.array(
            run_lloyd(
                distinct, features, _init_centres(distinct, features, k), max_passes
            )
        )
