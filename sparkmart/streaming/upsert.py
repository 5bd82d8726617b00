"""A merge-on-read table of the latest version per key, where upsert cost scales with batch size.

Batches are appended to a delta (``<name>_recent``) without reading existing rows. Once the delta
reaches half the size of the base (``<name>_settled``) the two are compacted, so each row is
rewritten a constant number of times on average. Both are sorted by key, which lets lookups of a
few keys skip most of the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from sparkmart.operators.keys import filter_by_keys, get_latest_per_key
from sparkmart.operators.layout import SMALL_PAGE_OPTIONS
from sparkmart.operators.sizing import estimate_size_bytes
from sparkmart.sources.publishing import Publication, Snapshot


@dataclass(frozen=True)
class UpsertTable:
    """A table deduplicated on an integer ``key``, keeping the row that sorts last by ``order``."""

    name: str
    key: str
    order: Sequence[str]
    max_recent_batches: int = 100

    @property
    def parts(self) -> tuple[str, str]:
        return f"{self.name}_settled", f"{self.name}_recent"

    def latest(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, [self.key], self.order)

    def upsert(self, publication: Publication, df: DataFrame) -> None:
        base_name, delta_name = self.parts

        def compact(name: str, versions_df: DataFrame) -> None:
            publication.write(
                name, self.latest(versions_df).orderBy(self.key), **SMALL_PAGE_OPTIONS
            )

        if base_name in publication.tables:
            incoming_df = self.latest(df).sortWithinPartitions(self.key)
            publication.append(delta_name, incoming_df, **SMALL_PAGE_OPTIONS)
            base_df, delta_df = map(publication.read, self.parts)
            if 2 * estimate_size_bytes(delta_df) < estimate_size_bytes(base_df):
                if (
                    len(publication.tables[delta_name].folders)
                    > self.max_recent_batches
                ):
                    compact(delta_name, delta_df)
                return
            df = base_df.unionByName(delta_df)
        compact(base_name, df)
        publication.tables.pop(delta_name, None)

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the latest row per key. Only keys present in the delta are aggregated."""
        base_name, delta_name = self.parts
        if delta_name not in snapshot.tables:
            return snapshot.read(base_name)
        base_df, delta_df = map(snapshot.read, self.parts)
        merged_df = self.latest(
            base_df.join(delta_df, self.key, "left_semi").unionByName(delta_df)
        )
        return (
            base_df.join(delta_df, self.key, "left_anti")
            .unionByName(merged_df)
            .select(base_df.columns)
        )

    def look_up(self, snapshot: Snapshot, keys_df: DataFrame) -> DataFrame:
        """Return the latest stored row for each key in ``keys_df``."""
        dfs = (snapshot.read(part) for part in self.parts if part in snapshot.tables)
        return self.latest(
            filter_by_keys(reduce(DataFrame.unionByName, dfs), self.key, keys_df)
        )
