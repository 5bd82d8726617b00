"""Skew-tolerant duplicate detection, deduplication and lookups by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.expressions import named_columns
from sparkmart.operators.sizing import with_known_size

MAX_LISTED_KEYS = 2000


def find_duplicate_keys(df: DataFrame, *key: str) -> DataFrame:
    """Return duplicate keys. Unlike a window, a count is partially aggregated before the shuffle."""
    return df.groupBy(*key).count().filter("count > 1").drop("count")


def find_conflicting_keys(
    incoming: DataFrame, existing: DataFrame, *key: str
) -> DataFrame:
    """Return incoming keys that already exist or are duplicated within the batch.

    The existing table is only semi-joined to the batch, so a small batch avoids shuffling it.
    """
    incoming = incoming.select(*key)
    matched = existing.select(*key).join(incoming, list(key), "left_semi")
    return find_duplicate_keys(incoming.unionByName(matched), *key)


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key according to ``order_by``. Each task emits one row per key."""
    value_columns = [column for column in df.columns if column not in (*key, *order_by)]
    latest = df.groupBy(*key).agg(
        *named_columns(latest=f"max(struct({', '.join([*order_by, *value_columns])}))")
    )
    return latest.selectExpr(*(c if c in key else f"latest.{c}" for c in df.columns))


def get_max_key(df: DataFrame, key: str) -> int:
    """Return the maximum of an integer column, or 0 if the DataFrame is empty."""
    return df.selectExpr(f"coalesce(max({key}), 0)").first()[0]


def filter_by_keys(df: DataFrame, key: str, lookup: DataFrame) -> DataFrame:
    """Return the rows whose integer ``key`` appears in ``lookup``.

    A small key set is pushed down to the Parquet scan as an IN list, so row-group statistics and
    Bloom filters can skip data. For larger sets, the key range is pushed down and followed by a
    semi join, which avoids shuffling ``df`` as long as the keys are small enough to broadcast.
    """
    keys = lookup.select(key)
    collected_keys = keys.take(MAX_LISTED_KEYS + 1)
    if len(collected_keys) > MAX_LISTED_KEYS:
        keys = with_known_size(keys)
        range_filter = F.col(key).between(
            *keys.selectExpr(f"min({key})", f"max({key})").first()
        )
        return df.filter(range_filter).join(keys, key, "left_semi")
    in_list = ", ".join(f"{value}L" for (value,) in collected_keys if value is not None)
    return df.filter(f"{key} IN ({in_list})" if in_list else F.lit(False))
