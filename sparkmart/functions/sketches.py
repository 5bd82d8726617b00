"""Mergeable sketches for approximate distinct counts."""

from __future__ import annotations

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
_REGISTER_BITS = 14


def sketch(value: str) -> str:
    """Aggregate integers into an HLL sketch. Hash strings first, as empty strings are ignored."""
    return f"hll_sketch_agg({value}, {_REGISTER_BITS})"
