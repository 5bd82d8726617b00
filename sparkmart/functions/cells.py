"""Parse raw feed cells as text, dates and exact numbers. Unparseable cells become null."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    *range(0x0009, 0x000E),
    0x0020,
    0x0085,
    0x00A0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)

_DAY = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?+"

# Formats that need no trimming and can be cast directly. A cast rounds half up, so PLAIN_AMOUNT
# excludes amounts that are an exact tie when rounded to 4 decimal places.
PLAIN_TEXT = r"(?!\p{IsWhite_Space})(?>[^\x00]+)(?<!\p{IsWhite_Space})"
PLAIN_DATE = _DAY + _TIME
PLAIN_AMOUNT = r"-?[0-9]{1,9}+(?:\.(?![0-9]{4}50*+(?![0-9]))[0-9]{1,19}+)?+"
PLAIN_COUNT = r"[0-9]{1,9}+"

_PADDING = r"\p{IsWhite_Space}*+"
_DATE = rf"^{_PADDING}({_DAY}){_TIME}{_PADDING}\z"
_INTEGER = rf"^{_PADDING}[+-]?[0-9]++{_PADDING}\z"
_NON_FINITE = rf"^{_PADDING}[+-]?(?i:nan|inf|infinity){_PADDING}\z"
# Capture groups: sign, integer part, fraction, exponent.
_NUMBER = rf"^{_PADDING}([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))?{_PADDING}\z"
_SHORT_PLAIN_NUMBER = r"^-?+[0-9]{1,17}+(?:\.[0-9]{1,19}+)?+\z"


def all_match(patterns: Mapping[str, str]) -> str:
    """Check in one regex pass that every cell in ``{cell: pattern}`` fully matches. Never null."""
    joined = " || chr(0) || ".join(patterns)
    pattern = r"\x00".join(patterns.values())
    return rf"coalesce(({joined}) RLIKE r'^{pattern}\z', false)"


def all_plain_text(cells: Sequence[str]) -> str:
    """Check that all cells are non-blank and have no surrounding whitespace. Never null.

    As a fast path, decoding is skipped when the first and last bytes are visible ASCII.
    """
    cells_sql = ", ".join(cells)
    last_bytes = ", ".join(f"substring(binary({cell}), -1)" for cell in cells)
    has_visible_ends = rf"""least({cells_sql}) >= '!' AND greatest({cells_sql}) < '~'
        AND hex(concat({last_bytes})) RLIKE r'^(?:2[^0]|[3-7].)++\z'"""
    return (
        f"if({has_visible_ends}, true, {all_match(dict.fromkeys(cells, PLAIN_TEXT))})"
    )


def stripped(cell: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    escaped = "".join(f"\\u{code_point:04x}" for code_point in WHITE_SPACE)
    return f"btrim({cell}, '{escaped}')"


def is_present(cell: str) -> str:
    """Check that the cell is non-blank, skipping the trim if it starts with visible ASCII."""
    return f"coalesce({cell} >= '!' AND {cell} < '~' OR {stripped(cell)} != '', false)"


def is_padded(cell: str) -> str:
    """Check whether the cell has leading or trailing whitespace. Never null."""
    return f"coalesce({stripped(cell)} != {cell}, false)"


def is_integer(cell: str) -> str:
    return f"({cell} RLIKE r'{_INTEGER}')"


def is_number(cell: str) -> str:
    """Check for an ASCII number of any magnitude, with optional sign, decimal point and exponent."""
    return f"({cell} RLIKE r'{_NUMBER}')"


def is_non_finite_literal(cell: str) -> str:
    """Check whether the cell is a NaN or infinity literal."""
    return f"({cell} RLIKE r'{_NON_FINITE}')"


def as_postal_code(text: str) -> str:
    """Strip the ``.0`` that spreadsheets append to numeric codes, preserving leading zeros."""
    has_float_suffix = rf"endswith({text}, '.0') AND {text} RLIKE r'^[0-9]++\.0\z'"
    return f"if({has_float_suffix}, substring_index({text}, '.', 1), {text})"


def as_date(cell: str) -> str:
    """Parse a valid ``yyyy-MM-dd`` date from year 1 onward, discarding any valid time suffix."""
    return f"try_cast(nullif(regexp_extract({cell}, r'{_DATE}', 1), '') AS date)"


def as_double(cell: str) -> str:
    """Parse the cell as the nearest double, overflowing to infinity."""
    return f"""double(CASE
        WHEN {cell} RLIKE r'{_SHORT_PLAIN_NUMBER}' THEN {cell}
        WHEN {is_number(cell)} THEN {stripped(cell)} END)"""


def as_decimal(cell: str) -> str:
    """Parse as a decimal(38,20) that rounds, truncates and compares like the original number.

    A direct cast would cause double rounding of long fractions and fails on extreme exponents.
    Instead, non-zero digits past the 19th decimal place become a sticky 1 in the 20th, and
    magnitudes are clamped to 1e17, preserving the sign and whether there is a fractional part.
    """
    sign, integer_part, fraction, exponent = (
        f"regexp_extract({cell}, r'{_NUMBER}', {group})" for group in (1, 2, 3, 4)
    )
    parts = f"""named_struct(
        'sign', {sign},
        'digits', trim(LEADING '0' FROM {integer_part} || {fraction}),
        'shift', coalesce(double(nullif({exponent}, '')), 0) - length({fraction}))"""
    sig_digits = "length(trim(TRAILING '0' FROM n.digits))"
    int_digits = "(length(n.digits) + n.shift)"
    precision = f"int(greatest({int_digits} + 19, 0))"
    clamped = f"""CASE
        WHEN n.digits = '' THEN '0'
        WHEN {int_digits} > 17 THEN '{10**17}' || if({sig_digits} > {int_digits}, '.5', '')
        ELSE rpad(n.digits, {precision}, '0') || if({sig_digits} > {precision}, '1', '0') || 'e-20' END"""
    return f"""CAST(CASE
        WHEN {cell} RLIKE r'{_SHORT_PLAIN_NUMBER}' THEN {cell}
        WHEN {is_number(cell)} THEN transform(array({parts}), n -> n.sign || {clamped})[0]
        END AS decimal(38,20))"""


def is_whole(number: str) -> str:
    """Check that the number is integral. Comparing to an uncast ``floor`` loses the last digit."""
    return f"({number} = CAST(floor({number}) AS decimal(38,20)))"


def to_amount(number: str) -> str:
    """Round half to even to 4 decimal places; null for magnitudes of 1e10 or more."""
    return f"try_cast(bround({number}, 4) AS decimal(14,4))"


def to_whole(number: str) -> str:
    """Truncate toward zero; null on int overflow."""
    return f"try_cast(if({number} < 0, ceil({number}), floor({number})) AS int)"
