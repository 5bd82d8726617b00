"""Compute global row numbers, ranks and running sums without a single-partition window.

Rows are range-partitioned and checkpointed, so executor loss cannot change partition boundaries.
Each partition is accumulated independently and offset by the total of the preceding partitions.
``order_by`` must be unique per row; a tie-breaker also spreads skewed values across partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.expressions import with_columns, named_columns
from sparkmart.operators.salting import SkewAwareJoiner
from sparkmart.sources.scratch import checkpoint

SortOrder = Sequence[str | Column]

# monotonically_increasing_id() puts the row index in the low 33 bits and the partition ID above.
_ROW_BITS = 33
_ID_BLOCK_BITS = 16


def _range_partition_with_offsets(
    rows: DataFrame, order_by: SortOrder, value_sql: str
) -> DataFrame:
    """Range-partition rows, adding the partition ID ``_range`` and local row number ``_place``.

    ``_before`` is the sum of ``value_sql`` over preceding partitions; ``_overall`` is the total.
    """
    partitioned = with_columns(
        checkpoint(
            with_columns(
                rows.orderBy(*order_by), _place="monotonically_increasing_id()"
            )
        ),
        _range=f"int(shiftright(_place, {_ROW_BITS}))",
        _place=f"_place % {2**_ROW_BITS} + 1",
    )
    # Only one value per partition is collected to the driver, regardless of row count.
    partition_sums = dict(
        partitioned.groupBy("_range").agg(F.expr(f"sum({value_sql})")).collect()
    )
    ordered_sums = (
        partition_sums.get(i, 0) for i in range(max(partition_sums, default=0) + 1)
    )
    *offsets, total = (
        f"{prefix_sum:f}" for prefix_sum in accumulate(ordered_sums, initial=Decimal(0))
    )
    return with_columns(
        partitioned, _before=f"array({', '.join(offsets)})[_range]", _overall=total
    )


def with_row_number(
    rows: DataFrame,
    order_by: SortOrder,
    output_column: str,
    *,
    after: int = 0,
    count: str | None = None,
) -> DataFrame:
    """Add consecutive row numbers from ``after + 1``; ``count`` names an optional row count column."""
    new_columns = {output_column: f"_before + _place + {after}L"}
    if count:
        new_columns[count] = "bigint(_overall)"
    return _range_partition_with_offsets(rows, order_by, "1").select(
        *rows.columns, *named_columns(**new_columns)
    )


def with_running_sum(
    rows: DataFrame,
    order_by: SortOrder,
    value_column: str,
    running_column: str,
    total_column: str,
) -> DataFrame:
    """Add the inclusive running sum and grand total of ``value_column``, preserving its type."""
    data_type = rows.schema[value_column].dataType.simpleString()
    window_sql = f"sum({value_column}) OVER (PARTITION BY _range ORDER BY _place ROWS UNBOUNDED PRECEDING)"
    return _range_partition_with_offsets(rows, order_by, value_column).selectExpr(
        *rows.columns,
        f"CAST(_before + {window_sql} AS {data_type}) AS {running_column}",
        f"CAST(_overall AS {data_type}) AS {total_column}",
    )


class IdNumbering:
    """Assign 1-based row numbers by a unique integer ID, for tables too large to checkpoint.

    Offsets are computed from the ID column alone. Because IDs are unique, a block of 65,536
    consecutive values holds at most that many rows, regardless of skew. Only blocks are ranked.
    """

    def __init__(self, rows: DataFrame, id_column: str):
        self._id = id_column
        self._block = f"shiftright({id_column}, {_ID_BLOCK_BITS})"
        block_counts = rows.groupBy(*named_columns(_block=self._block)).count()
        running_counts = with_running_sum(
            block_counts, ["_block"], "count", "through", "overall"
        )
        self._offsets = running_counts.selectExpr(
            "_block", "through - count AS _before"
        )

    def apply(self, rows: DataFrame, output_column: str) -> DataFrame:
        """Add row numbers. ``rows`` must contain exactly the IDs passed to the constructor."""
        numbered = with_columns(
            with_columns(rows, _block=self._block),
            _place=f"row_number() OVER (PARTITION BY _block ORDER BY {self._id})",
        )
        with_offsets = numbered.join(self._offsets, "_block")
        return with_offsets.selectExpr(
            *rows.columns, f"_before + _place AS {output_column}"
        )


def with_rank(
    numbered: DataFrame, value_column: str, row_number_column: str, output_column: str
) -> DataFrame:
    """Rank rows already numbered in ``value_column`` order. Ties share their lowest row number."""
    ranks = numbered.groupBy(value_column).agg(
        F.min(row_number_column).alias(output_column)
    )
    joined = SkewAwareJoiner(numbered, row_number_column).join(
        numbered, ranks, [value_column]
    )
    return joined.select(*numbered.columns, output_column)


def ntile_sql(row_number: str, count: str, num_buckets: int) -> str:
    """Build NTILE SQL from a row number. Bucket sizes differ by at most one, larger ones first."""
    bucket_size = f"({count} div {num_buckets})"
    remainder = f"({count} % {num_buckets})"
    return f"""int(1 + if(
        {row_number} <= {remainder} * ({bucket_size} + 1),
        ({row_number} - 1) div ({bucket_size} + 1),
        ({row_number} - 1 - {remainder}) div greatest({bucket_size}, 1)))"""
