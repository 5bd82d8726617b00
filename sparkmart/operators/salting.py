"""Many-to-one joins of order lines that use salting to handle skewed customer or product keys."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.expressions import with_columns
from sparkmart.operators.sizing import (
    estimate_size_bytes,
    fits_broadcast,
    fits_broadcast_decoded,
    hint_shuffle_join,
)
from sparkmart.session import SHUFFLE_PARTITIONS

# Any key outside the 200 most frequent accounts for under 0.5% of the lines and is not salted.
_MAX_HOT_KEYS = 200
_SAMPLE_BYTES = 16 << 20
_SALTS_PER_PARTITION = 4

# Maps each key hash expression to (hash, fraction of lines) pairs for its most frequent keys.
KeyFrequencies = dict[str, list[tuple[int, float]]]


def _key_hash(join_key: Sequence[str]) -> str:
    return f"xxhash64({', '.join(join_key)})"


def _sample_hot_keys(lines: DataFrame, hash_exprs: Sequence[str]) -> KeyFrequencies:
    """Estimate hot key frequencies. The sample affects only salting, never the join result."""
    sample = lines.sample(
        min(1.0, _SAMPLE_BYTES / max(estimate_size_bytes(lines), 1)), seed=0
    )
    keys = sample.selectExpr(
        f"posexplode(array({', '.join(hash_exprs)})) AS (place, key)"
    )
    counts = keys.groupingSets([["place", "key"], ["place"]], "place", "key").count()
    top_keys = counts.orderBy(F.desc("count"), "key").take(
        (1 + _MAX_HOT_KEYS) * len(hash_exprs)
    )
    frequencies = {}
    for index, hash_expr in enumerate(hash_exprs):
        key_counts = {row.key: row["count"] for row in top_keys if row.place == index}
        sample_size = key_counts.pop(None, 0)
        frequencies[hash_expr] = [
            (key, count / sample_size) for key, count in key_counts.items()
        ]
    return frequencies


def get_hot_keys_from_counts(
    counts: DataFrame, join_key: Sequence[str]
) -> KeyFrequencies:
    """Compute hot key frequencies from an existing ``count`` per key, avoiding a sampling job."""
    (total,) = counts.selectExpr("sum(count)").first()
    top_keys = (
        counts.orderBy(F.desc("count"))
        .selectExpr(_key_hash(join_key), "count")
        .take(_MAX_HOT_KEYS)
    )
    return {
        _key_hash(join_key): [(key_hash, count / total) for key_hash, count in top_keys]
    }


class SkewAwareJoiner:
    """Join a table of lines, identified by ``line_id``, to lookup tables with one row per key.

    Lookups under Spark's broadcast threshold are left to the planner and need no extra job. For
    larger ones, each hot key's lines are salted and its lookup row is replicated for every salt.
    Keys whose frequencies are not supplied in ``known`` require one scan of their columns.
    """

    def __init__(
        self, lines: DataFrame, line_id: str, known: KeyFrequencies | None = None
    ):
        self._lines = lines
        self._line_id = line_id
        self._shares = dict(known or {})
        self._sampling = Lock()

    def shares(self, *join_keys: Sequence[str]) -> KeyFrequencies:
        """Return hot key frequencies, sampling each join key once even under concurrent calls.

        Keys requested together share a single scan.
        """
        hash_exprs = [_key_hash(join_key) for join_key in join_keys]
        with self._sampling:
            if uncached := [
                hash_expr for hash_expr in hash_exprs if hash_expr not in self._shares
            ]:
                self._shares |= _sample_hot_keys(self._lines, uncached)
            return {hash_expr: self._shares[hash_expr] for hash_expr in hash_exprs}

    def _salts(self, join_key: Sequence[str]) -> dict[int, int]:
        """Return the salt count for each key that would fill at least half a shuffle partition."""
        num_partitions = int(self._lines.sparkSession.conf.get(SHUFFLE_PARTITIONS))
        (frequencies,) = self.shares(join_key).values()
        loads = (
            (key_hash, num_partitions * frequency)
            for key_hash, frequency in frequencies
        )
        return {
            key_hash: ceil(_SALTS_PER_PARTITION * load)
            for key_hash, load in loads
            if load >= 0.5
        }

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        join_key: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join ``df``, which must be the joiner's lines or derived from them, to ``lookup``."""
        if fits_broadcast(lookup):
            return df.join(lookup, list(join_key), how)
        return self._salted(df, lookup, join_key, how)

    def join_dimension(
        self,
        df: DataFrame,
        lookup: DataFrame,
        join_key: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Like ``join``, but for a dimension that many concurrent queries would each broadcast.

        The planner estimates from the compressed size of the selected columns, so it would
        otherwise build hash tables many times larger than the broadcast threshold.
        """
        if fits_broadcast_decoded(lookup):
            return df.join(lookup, list(join_key), how)
        return self._salted(df, hint_shuffle_join(lookup), join_key, how)

    def _salted(
        self, df: DataFrame, lookup: DataFrame, join_key: Sequence[str], how: str
    ) -> DataFrame:
        hash_expr = _key_hash(join_key)
        salt_counts = self._salts(join_key)
        if not salt_counts:
            return df.join(lookup, list(join_key), how)
        hot_hashes = ", ".join(f"{key_hash}L" for key_hash in salt_counts)
        map_entries = ", ".join(
            f"{key_hash}L, {count}" for key_hash, count in salt_counts.items()
        )
        num_salts_sql = (
            f"if({hash_expr} IN ({hot_hashes}), map({map_entries})[{hash_expr}], 1)"
        )
        salted = with_columns(df, _salt=f"pmod(hash({self._line_id}), {num_salts_sql})")
        replicated = lookup.selectExpr(
            "*", f"explode(sequence(0, {num_salts_sql} - 1)) AS _salt"
        )
        return salted.join(replicated, [*join_key, "_salt"], how).drop("_salt")
