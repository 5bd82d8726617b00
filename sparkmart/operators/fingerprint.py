"""Fingerprint and compare tables regardless of row order or partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sparkmart.functions.expressions import with_columns, named_columns


def _digest(columns: Sequence[str], multiplier_sql: str) -> str:
    """Build an aggregate SQL checksum from two independent 64-bit hashes per row.

    Hashes are summed rather than XORed so duplicates do not cancel out. Spark's hash skips nulls,
    so each value is preceded by a null flag to preserve its column position.
    """
    hash_inputs = ", ".join(f"`{column}` IS NULL, `{column}`" for column in columns)
    sums = (
        f"sum(CAST(xxhash64({seed}, {hash_inputs}) AS decimal(19,0)){multiplier_sql})"
        for seed in (1, 2)
    )
    return f"sha2(concat_ws(':', {', '.join(sums)}), 256)"


def fingerprint(df: DataFrame) -> DataFrame:
    """Return one row with ``row_count`` and ``fingerprint``, in one scan with no input shuffle."""
    return df.agg(
        *named_columns(row_count="count(*)", fingerprint=_digest(df.columns, ""))
    )


def compare_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return one row with the fingerprint of ``left`` and an exact equality flag, ``same_result``."""
    combined = with_columns(left, _first="1L").unionByName(
        with_columns(right, _first="0L")
    )
    counts = combined.groupBy(*left.columns).agg(
        *named_columns(_first="sum(_first)", _both="count(*)")
    )
    return counts.agg(
        *named_columns(
            row_count="coalesce(sum(_first), 0)",
            fingerprint=_digest(left.columns, " * _first"),
            same_result="count_if(_both != 2 * _first) = 0",
        )
    )
