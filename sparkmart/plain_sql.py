"""DuckDB SQL equivalents of the queries, for tests and for readers who prefer SQL.

A query function's statement lives in ``sql/<function name>.sql`` in the function's package. Each
``$name`` placeholder expands to the named statement as a subquery. DuckDB uses double-precision
division, so its ratios match the library's exact results only to about 15 digits.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from pathlib import Path

_SQL_FILES = {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}


def expand_statement(name: str) -> str:
    """Load the named statement and recursively expand its placeholders into subqueries."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$([a-z_]+)", lambda match: f"(\n{expand_statement(match[1])})", template
    )


def get_equivalent_sql(query: Callable) -> str | None:
    """Return the query's equivalent SQL over the input tables, or None if it has no equivalent."""
    return expand_statement(query.__name__) if query.__name__ in _SQL_FILES else None
