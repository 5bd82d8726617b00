"""Helpers for using SQL fragments with DataFrames."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named_columns(**expressions: str) -> list[Column]:
    """Build columns for ``select``, ``groupBy`` or ``agg``, aliased by keyword name."""
    return [F.expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns, evaluating every expression against the input columns."""
    return rows.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def filter_without_pushdown(rows: DataFrame, condition: str) -> DataFrame:
    """Filter on a condition over many columns, using a generator to prevent predicate pushdown.

    Catalyst infers a constraint for every combination of column aliases downstream of a filter.
    With twenty columns that is a million constraints, and planning runs out of memory.
    """
    return rows.selectExpr(
        "*", f"explode(if({condition}, array(1), NULL)) AS _kept"
    ).drop("_kept")


def first_matching_label(rules: Mapping[str, str], otherwise: str) -> str:
    """Return SQL for the label of the first true condition in ``{label: condition}``."""
    branches = " ".join(
        f"WHEN {condition} THEN '{label}'" for label, condition in rules.items()
    )
    return f"CASE {branches} ELSE '{otherwise}' END"


def all_matching_labels(rules: Mapping[str, str]) -> str:
    """Return SQL for the comma-separated labels of all true conditions in ``{label: condition}``."""
    labels = ", ".join(
        f"if({condition}, '{label}', NULL)" for label, condition in rules.items()
    )
    return f"concat_ws(',', {labels})"


def stack_rows(rows: Mapping[str, str], *columns: str) -> str:
    """Unpivot ``{label: comma-separated values}`` to one row per entry, with the label first."""
    stack_args = ", ".join(f"'{label}', {values}" for label, values in rows.items())
    return f"stack({len(rows)}, {stack_args}) AS ({', '.join(columns)})"
