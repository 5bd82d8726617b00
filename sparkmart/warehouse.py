"""A consistent snapshot of the star schema and the base joins used by queries."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache, cached_property, partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from sparkmart.operators.salting import SkewAwareJoiner
from sparkmart.operators.sizing import fits_broadcast_decoded, hint_shuffle_join
from sparkmart.schema import DATE_ROLES, FACT, FEED, ROLES, STAR_TABLES, Table
from sparkmart.sources.publishing import Snapshot, StoredTable

# Join fixed-size dimensions first so their filters reduce the fact rows before any shuffle.
JOIN_ORDER = ("order_date", "ship_date", "location", "product", "customer")
# When keeping all attributes, join shuffle-free dimensions last and the widest just before them.
_WIDENING_ORDER = ("customer", "product", "location", "order_date", "ship_date")

_DATE_ROLE_COLUMNS = {
    "order_date": (
        "int(calendar_year) AS calendar_year",
        "int(calendar_quarter) AS calendar_quarter",
        "int(calendar_month) AS calendar_month",
        "month_name",
        "is_weekend",
    ),
    "ship_date": (),
}


def get_role_columns(role: str) -> tuple[str, ...]:
    """Return the column expressions that a dimension adds to a fact row in this role."""
    if role not in DATE_ROLES:
        return ROLES[role].columns
    return f"date_key AS {role}_key", f"full_date AS {role}", *_DATE_ROLE_COLUMNS[role]


def sorted_copy_name(role: str) -> str:
    """Return the name of the table holding the fact measures sorted by this role's foreign key."""
    return f"{FACT.name}__by_{role}"


class Warehouse:
    """The five star schema tables, each loaded lazily.

    ``summaries`` holds aggregates, such as per-role totals, that a job has precomputed for reuse.
    ``figures`` holds the counts and totals that checks have computed on this snapshot so far.
    """

    def __init__(
        self,
        read_table: Callable[[Table], DataFrame],
        summaries: Mapping[str, DataFrame] | None = None,
        *,
        joins: Callable[[], SkewAwareJoiner] | None = None,
        sorted_copies: Mapping[str, Callable[[], DataFrame]] | None = None,
        figures: Mapping[str, Any] | None = None,
    ):
        self.table = cache(read_table)
        self.summaries = summaries or {}
        self.figures = dict(figures or {})
        self._joins = joins or (lambda: SkewAwareJoiner(self.fact, FACT.key))
        self._sorted_copies = sorted_copies or {}
        self._roles: dict[str, DataFrame] = {}

    @classmethod
    def stored(
        cls, spark: SparkSession, tables: Mapping[str, StoredTable]
    ) -> Warehouse:
        readers = {
            name: cache(partial(table.read, spark)) for name, table in tables.items()
        }
        key_shares = tables[FACT.name].key_shares
        copies = {role: sorted_copy_name(role) for role in ROLES}
        return cls(
            lambda table: readers[table.name](),
            joins=lambda: SkewAwareJoiner(readers[FACT.name](), FACT.key, key_shares),
            sorted_copies={
                role: readers[name] for role, name in copies.items() if name in readers
            },
        )

    @property
    def fact(self) -> DataFrame:
        return self.table(FACT)

    def replacing(self, table: Table, df: DataFrame) -> Warehouse:
        """Return a warehouse with one table replaced by ``df``, usually a filtered subset."""
        return Warehouse(
            lambda requested: df if requested is table else self.table(requested),
            joins=lambda: self.joins,
        )

    def sorted_by(self, role: str) -> Warehouse:
        """Use the fact copy sorted by this role's key, if any. It has only that key and measures."""
        read_copy = self._sorted_copies.get(role)
        return self.replacing(FACT, read_copy()) if read_copy else self

    def dimension(self, role: str) -> DataFrame:
        """Return a dimension with its key named as in the fact and any date aliased to the role."""
        if role not in self._roles:
            df = self.table(ROLES[role])
            self._roles[role] = (
                df.selectExpr(*get_role_columns(role)) if role in DATE_ROLES else df
            )
        return self._roles[role]

    @cached_property
    def joins(self) -> SkewAwareJoiner:
        """The joiner for fact rows: broadcast joins when one side is small, salted otherwise."""
        return self._joins()

    def resolve(self, fact_df: DataFrame, role: str) -> DataFrame:
        """Inner join fact rows to this role's dimension, adding its attributes."""
        return self.joins.join_dimension(fact_df, self.dimension(role), [f"{role}_key"])

    def describe(self, totals_df: DataFrame, role: str) -> DataFrame:
        """Like ``resolve``, for rows already aggregated by the join key and so free of skew."""
        dim_df = self.dimension(role)
        right_df = (
            dim_df if fits_broadcast_decoded(dim_df) else hint_shuffle_join(dim_df)
        )
        return totals_df.join(right_df, f"{role}_key")

    def lines(self, *roles: str) -> DataFrame:
        """Inner join the fact table to the dimensions for these roles (default: all)."""
        return reduce(
            self.resolve, sorted(roles or ROLES, key=JOIN_ORDER.index), self.fact
        )

    def wide_lines(self) -> DataFrame:
        """Like ``lines()``, for reading all columns: shuffle rows while they are still narrow."""
        return reduce(self.resolve, _WIDENING_ORDER, self.fact)

    def flat_feed(self) -> DataFrame:
        """Return the fully joined fact rows as ``sales_key`` followed by the feed columns."""
        joined_df = self.wide_lines().withColumnRenamed("source_row_id", "row_id")
        return joined_df.select(FACT.key, *FEED.columns)


WarehouseSource = str | Warehouse


def locate_star_tables(spark: SparkSession, source: str) -> dict[str, StoredTable]:
    """Locate a published target's tables and sorted copies, falling back to ``<table>.parquet``."""
    snapshot = Snapshot(spark, source)
    defaults = {
        t.name: StoredTable(t.ddl, [f"{snapshot.target}/{t.name}.parquet"])
        for t in STAR_TABLES
    }
    names = {*defaults, *map(sorted_copy_name, ROLES)}
    return defaults | {
        name: table for name, table in snapshot.tables.items() if name in names
    }


def open_warehouse(spark: SparkSession, source: WarehouseSource) -> Warehouse:
    """Open a warehouse from a path, or return an existing ``Warehouse`` unchanged."""
    if isinstance(source, Warehouse):
        return source
    return Warehouse.stored(spark, locate_star_tables(spark, source))
