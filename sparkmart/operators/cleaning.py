"""Convert raw feed rows into typed order lines, rejected rows with reasons, and an audit log.

``validate_feed`` parses each row's dates and numbers once and flags validation failures. The other
functions are views of the validated rows, and Spark computes only the columns that each one needs.

Nearly all rows are ``plain``: complete, unpadded and with simple dates and numbers. A cheap check
routes these to a fast path of ordinary casts. Only the remaining rows are parsed cell by cell.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from sparkmart.functions import cells
from sparkmart.functions.expressions import (
    all_matching_labels,
    with_columns,
    named_columns,
    stack_rows,
)
from sparkmart.operators.keys import find_duplicate_keys
from sparkmart.operators.sizing import ensure_parallelism, with_known_size
from sparkmart.schema import (
    AMOUNTS,
    DATE_ROLES,
    FEED,
    FEED_VALUE_COLUMNS,
    MEASURES,
    RANGE_RULES,
)

_PARSED_COLUMNS = (*DATE_ROLES, *MEASURES)
_TEXT_COLUMNS = tuple(
    column for column in FEED_VALUE_COLUMNS if column not in _PARSED_COLUMNS
)

_PLAIN_VALUES = cells.all_match(
    dict.fromkeys(DATE_ROLES, cells.PLAIN_DATE)
    | dict.fromkeys(AMOUNTS, cells.PLAIN_AMOUNT)
    | {"quantity": cells.PLAIN_COUNT}
)
PLAIN_ROW = f"({_PLAIN_VALUES} AND {cells.all_plain_text(_TEXT_COLUMNS)})"

# Reasons for rejecting a row, in reporting order. Each is one bit of the ``faults`` bitmask.
REJECT_REASONS = (
    "missing_value",
    "bad_date",
    "bad_number",
    "duplicate_row_id",
    *RANGE_RULES,
    "ship_before_order",
)
_REASON_BITS = {reason: 1 << index for index, reason in enumerate(REJECT_REASONS)}


def has_reject_reason(reason: str) -> str:
    """Build a SQL predicate that matches validated rows rejected for ``reason``."""
    return f"(faults & {_REASON_BITS[reason]}) != 0"


def _any_unparseable(columns: tuple[str, ...]) -> str:
    return " OR ".join(
        f"{c} IS NULL AND {cells.stripped(f'raw_{c}')} != ''" for c in columns
    )


def _exact_value(measure: str) -> str:
    return f"exact[{MEASURES.index(measure)}]"


def validate_rows(feed: DataFrame) -> DataFrame:
    """Parse the feed's dates and measures, and flag row-level validation failures.

    Unparseable values become null, and text is left unchanged. Adds ``faults``, ``plain``, the
    ``padded_texts`` count, the original values of the parsed columns (``raw_*``) and, for rows that
    are not plain, the unrounded measures (``exact``).
    """
    padding_flags = (
        f"int({c} != {cells.stripped(c)})" for c in _TEXT_COLUMNS if c != "postal_code"
    )
    any_blank = " OR ".join(
        f"{c} IS NULL OR {cells.stripped(c)} = ''" for c in FEED_VALUE_COLUMNS
    )
    exact_measures = (
        f"transform(array({', '.join(MEASURES)}), cell -> {cells.as_decimal('cell')})"
    )
    parsed = with_columns(
        with_columns(feed, plain=PLAIN_ROW),
        incomplete=f"row_id IS NULL OR NOT plain AND ({any_blank})",
        padded_texts=f"if(plain, 0, {' + '.join(padding_flags)})",
        exact=f"if(plain, NULL, {exact_measures})",
        **{f"raw_{column}": column for column in _PARSED_COLUMNS},
        **{
            c: f"if(plain, try_cast({c} AS date), {cells.as_date(c)})"
            for c in DATE_ROLES
        },
    )
    typed = with_columns(
        parsed,
        **{
            c: f"if(plain, raw_{c}::decimal(14,4), {cells.to_amount(_exact_value(c))})"
            for c in AMOUNTS
        },
        quantity=f"if(plain, int(raw_quantity), {cells.to_whole(_exact_value('quantity'))})",
    )
    rules = {
        "missing_value": "incomplete",
        "bad_date": _any_unparseable(DATE_ROLES),
        "bad_number": _any_unparseable(MEASURES),
        **RANGE_RULES,
        "ship_before_order": "ship_date < order_date",
    }
    return with_columns(
        typed,
        faults=" + ".join(
            f"if({rule}, {_REASON_BITS[reason]}, 0)" for reason, rule in rules.items()
        ),
        discount="if(abs(discount) > 1, NULL, discount::decimal(5,4))",
    ).drop("incomplete")


class ProbedFeed(NamedTuple):
    """Results of probing the feed before parsing. Each may need a scan, so job steps share them."""

    spread_rows: DataFrame
    repeated_ids: DataFrame


def probe_feed(feed: DataFrame) -> ProbedFeed:
    return ProbedFeed(
        ensure_parallelism(feed), with_known_size(find_duplicate_keys(feed, "row_id"))
    )


def validate_feed(feed: DataFrame, probed: ProbedFeed | None = None) -> DataFrame:
    """Validate a full extract, also flagging every row with a duplicate ``row_id``."""
    probed = probed or probe_feed(feed)
    duplicate_ids = with_columns(probed.repeated_ids, repeated="true")
    flagged = validate_rows(probed.spread_rows).join(duplicate_ids, "row_id", "left")
    # ``faults`` depends on both sides of the join, which blocks predicate pushdown. Pushing filters
    # through the conversions would reparse every cell for each rule.
    faults = f"faults + if(repeated, {_REASON_BITS['duplicate_row_id']}, 0)"
    return with_columns(flagged, faults=faults).drop("repeated")


def _clean_text(column: str) -> str:
    if column not in _TEXT_COLUMNS:
        return column
    text = f"if(plain, {column}, {cells.stripped(column)})"
    return cells.as_postal_code(text) if column == "postal_code" else text


def _source_value(measure: str, scale: int) -> str:
    decimal_type = f"decimal(38,{scale})"
    return f"if(plain, raw_{measure}::{decimal_type}, {_exact_value(measure)}::{decimal_type})"


def _was_rounded(measure: str) -> str:
    """Build a SQL predicate for whether parsing rounded ``measure``.

    Plain numbers under seven characters cannot have a fifth decimal place, so they are skipped.
    """
    is_short = f"plain AND octet_length(raw_{measure}) < 7"
    return f"if({is_short}, false, {measure} != {_source_value(measure, 20)})"


def select_valid_lines(validated: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the valid rows as trimmed, typed order lines."""
    cleaned_columns = (f"{_clean_text(column)} AS {column}" for column in FEED.columns)
    return validated.filter("faults = 0").selectExpr(*cleaned_columns, *extra_columns)


def select_source_lines(validated: DataFrame) -> DataFrame:
    """Return the valid lines with their original amounts, for reconciliation against the source."""
    return select_valid_lines(
        validated, *(f"{_source_value(c, 18)} AS written_{c}" for c in AMOUNTS)
    )


def rejected_rows(validated: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the rejected rows with their raw values and comma-separated ``reasons``."""
    return validated.filter("faults != 0").selectExpr(
        *extra_columns,
        *(
            f"raw_{column} AS {column}" if column in _PARSED_COLUMNS else column
            for column in FEED.columns
        ),
        f"{all_matching_labels({reason: has_reject_reason(reason) for reason in REJECT_REASONS})} AS reasons",
    )


def build_conversion_log(validated: DataFrame) -> DataFrame:
    """Count the valid rows and values each conversion processed, and the values it changed."""
    change_exprs = {
        "texts": "padded_texts",
        "postal_code": f"int(postal_code != {_clean_text('postal_code')})",
        **{measure: f"int({_was_rounded(measure)})" for measure in MEASURES},
    }
    changes = validated.filter("faults = 0").select(*named_columns(**change_exprs))
    counts = changes.selectExpr(
        "count(*) AS kept",
        "count_if(texts > 0) AS trimmed_rows",
        *(f"coalesce(sum({counter}), 0) AS {counter}" for counter in change_exprs),
    )
    actions = {
        "trim_text": "trimmed_rows, texts, texts",
        **dict.fromkeys(DATE_ROLES, "kept, kept, 0L"),
        **{column: f"kept, kept, {column}" for column in ("postal_code", *AMOUNTS)},
        "whole_numbers": "kept, 2 * kept, quantity",
    }
    return counts.selectExpr(
        stack_rows(
            actions, "action", "affected_rows", "affected_values", "changed_values"
        )
    )
