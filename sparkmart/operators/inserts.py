"""Validate incoming fact rows against constraints that Parquet does not enforce."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparkmart.functions.expressions import with_columns, first_matching_label
from sparkmart.operators.keys import get_max_key, find_conflicting_keys
from sparkmart.operators.ranking import with_row_number
from sparkmart.operators.salting import SkewAwareJoiner
from sparkmart.operators.sizing import with_known_size
from sparkmart.schema import (
    FACT,
    FACT_GRAIN,
    INSERTS,
    RANGE_RULES,
    ROLES,
    null_count_sql,
    exceeds_length_sql,
)
from sparkmart.warehouse import Warehouse

INSERTED = "inserted"
_UNIQUE_KEYS = {
    "duplicate_row_id": FACT.natural_key,
    "duplicate_order_product": FACT_GRAIN,
}


def with_insert_status(incoming: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add ``status`` to each incoming row: the first constraint it violates, or ``inserted``."""
    flagged = incoming
    joiner = SkewAwareJoiner(incoming, ", ".join(INSERTS.columns))
    for rule, key in _UNIQUE_KEYS.items():
        conflicts = with_columns(
            find_conflicting_keys(incoming, warehouse.fact, *key), **{rule: "true"}
        )
        flagged = joiner.join(flagged, with_known_size(conflicts), key, "left")
    for role in ROLES:
        dimension_keys = warehouse.dimension(role).selectExpr(
            f"{role}_key", f"true AS known_{role}"
        )
        flagged = joiner.join(flagged, dimension_keys, [f"{role}_key"], "left")
    rules = {
        "null_value": f"{null_count_sql(INSERTS)} > 0",
        "too_long": exceeds_length_sql(INSERTS),
        "out_of_range": " OR ".join(RANGE_RULES.values()),
        **{rule: rule for rule in _UNIQUE_KEYS},
        "unknown_key": " OR ".join(f"known_{role} IS NULL" for role in ROLES),
    }
    return flagged.selectExpr(
        *INSERTS.columns, f"{first_matching_label(rules, INSERTED)} AS status"
    )


def with_next_sales_keys(new_rows: DataFrame, fact: DataFrame) -> DataFrame:
    """Assign ``sales_key`` values in source row order, continuing from the existing maximum."""
    max_key = get_max_key(fact, FACT.key)
    return with_row_number(new_rows, FACT.natural_key, FACT.key, after=max_key).select(
        *FACT.columns
    )
