"""Exact sums and ratios. Ratios round half away from zero to 2 decimal places; x/0 is null."""

from __future__ import annotations


def money(amount: str) -> str:
    """Cast to the type for reported totals: wide enough for any sum, with room to divide exactly."""
    return f"CAST({amount} AS decimal(24,4))"


def money_sum(amount: str) -> str:
    """Sum amounts exactly, returning 0 for empty input."""
    return money(f"coalesce(sum({amount}), 0)")


def rounded_divide(numerator: str, denominator: str) -> str:
    """Compute ``numerator / denominator``, rounded to 2 decimal places.

    Decimal division itself rounds at about 10 places, so a value just below a tie could be rounded
    up. Subtracting the remainder first makes the quotient exact at 3 places and avoids this double
    rounding.
    """
    remainder = f"try_mod({numerator}, ({denominator}) * 0.001)"
    return (
        f"CAST(try_divide(({numerator}) - {remainder}, {denominator}) AS decimal(24,2))"
    )


def percent(part: str, total: str) -> str:
    return rounded_divide(f"100 * ({part})", total)


def growth_percent(value: str, base: str) -> str:
    return percent(f"{value} - {base}", base)
