"""Calendar attributes that are independent of locale and time zone."""

from __future__ import annotations

# English month and day names, starting with January and Monday.
MONTH_NAMES = tuple(
    "January February March April May June July August September October November December".split()
)
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def date_key(date: str) -> str:
    """Convert a date to a yyyyMMdd integer key."""
    return f"bigint(year({date}) * 10000 + month({date}) * 100 + day({date}))"


def month_name(month: str) -> str:
    return f"array{MONTH_NAMES}[{month} - 1]"


def day_name(date: str) -> str:
    return f"array{DAY_NAMES}[weekday({date})]"


def is_weekend(date: str) -> str:
    return f"(weekday({date}) >= 5)"


def month_start(date: str) -> str:
    return f"trunc({date}, 'month')"


def month_number(date: str) -> str:
    """Count months since the start of year 0, so that consecutive months differ by one."""
    return f"(year({date}) * 12 + month({date}) - 1)"
