"""Verify candidate pairs using only DataFrame operations, so that no Python runs on executors."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from typing import ClassVar

from pyspark.sql import DataFrame

from sparkmart.functions.expressions import (
    with_columns,
    filter_without_pushdown,
    named_columns,
)
from sparkmart.llm.frames import get_shuffle_partitions
from sparkmart.llm.linking import Step, join_pair_values

_PARITY_WORDS = [f"parity_{i}" for i in range(16)]


@dataclass(frozen=True)
class SqlSimilarity:
    """Match content values whose non-empty element sets meet a Jaccard similarity threshold.

    ``elements`` maps a SQL expression for the content to one for an array of its distinct elements.
    """

    elements: Callable[[str], str]
    threshold: Fraction | float
    forms_close_pairs: ClassVar[bool] = True

    def _reached(self, diff_size: str, total_size: str) -> str:
        """Build the SQL threshold predicate from the symmetric difference size and summed set sizes."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator().as_integer_ratio()
        )
        return f"{denominator + numerator}L * ({diff_size}) <= {denominator - numerator}L * ({total_size})"

    def similar_pairs(self, pairs: DataFrame, contents: DataFrame) -> DataFrame:
        """Return the node pairs (``a``, ``b``) whose exact Jaccard similarity meets the threshold."""
        pair_sets = with_columns(
            join_pair_values(pairs, contents).repartition(
                get_shuffle_partitions(pairs), "a", "b"
            ),
            set_a=self.elements("of_a.content"),
            set_b=self.elements("of_b.content"),
        )
        pair_sizes = pair_sets.select(
            *pairs.columns,
            *named_columns(
                sizes="size(set_a) + size(set_b)",
                either="size(array_union(set_a, set_b))",
            ),
        )
        # A plain filter would be pushed down into the join and recompute each set per reference.
        return filter_without_pushdown(
            pair_sizes, self._reached("2 * either - sizes", "sizes")
        ).select(*pairs.columns)

    def _parities(self, contents: DataFrame) -> DataFrame:
        """Compute each node's set ``size`` and a parity bitmap in which each element flips one bit.

        The Hamming distance of two bitmaps is a lower bound on the sets' symmetric difference size.
        """
        elements = contents.repartition(
            get_shuffle_partitions(contents), "node"
        ).selectExpr("node", f"explode({self.elements('content')}) AS element")
        bit_positions = with_columns(
            elements, bit=f"pmod(hash(element), {64 * len(_PARITY_WORDS)})"
        )
        parity_words = bit_positions.groupBy(
            "node", *named_columns(word="shiftright(bit, 6)")
        ).agg(*named_columns(size="count(*)", bits="bit_xor(shiftleft(1L, bit & 63))"))
        word_exprs = {
            name: f"coalesce(max(bits) FILTER (WHERE word = {i}), 0L)"
            for i, name in enumerate(_PARITY_WORDS)
        }
        return parity_words.groupBy("node").agg(
            *named_columns(size="sum(size)", **word_exprs)
        )

    def links_in_tiles(
        self, tiles: DataFrame, contents: DataFrame, stage: Step
    ) -> DataFrame:
        """Find edges between components by comparing each ``asks`` node with the rest of its tile.

        The join prunes pairs whose set sizes or parity bitmaps rule out a match.
        """
        tiles = stage(tiles)
        tile_contents = contents.join(
            tiles.select("node").distinct().hint("shuffle_hash"), "node"
        )
        tile_parities = tiles.join(stage(self._parities(tile_contents)), "node")
        tile_parities = tile_parities.repartition(get_shuffle_partitions(tiles), "tile")
        hamming_distance = " + ".join(
            f"bit_count(x.{word} ^ y.{word})" for word in _PARITY_WORDS
        )
        candidates = (
            tile_parities.filter("asks")
            .alias("x")
            .join(tile_parities.alias("y").hint("merge"), "tile")
            .filter("x.component != y.component AND (x.node < y.node OR NOT y.asks)")
            .filter(
                self._reached(
                    f"greatest(abs(x.size - y.size), {hamming_distance})",
                    "x.size + y.size",
                )
            )
            .selectExpr(
                "y.node AS a",
                "x.node AS b",
                "y.component AS other",
                "x.component AS own",
            )
        )
        matches = self.similar_pairs(stage(candidates.distinct()), contents)
        return matches.selectExpr("own AS a", "other AS b")
