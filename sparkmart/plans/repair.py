"""Repair of a warehouse that fails validation when its source data is no longer available."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from sparkmart.errors import DataQualityError
from sparkmart.functions.expressions import (
    with_columns,
    first_matching_label,
    named_columns,
)
from sparkmart.operators.dimensions import build_calendar_rows, build_date_dimension
from sparkmart.operators.fingerprint import fingerprint
from sparkmart.operators.layout import (
    BLOOM_FILTER_OPTIONS,
    YEAR,
    prepare_year_partitions,
)
from sparkmart.operators.merging import build_missing_date_rows
from sparkmart.operators.salting import SkewAwareJoiner
from sparkmart.plans.maintenance import begin_next_version
from sparkmart.plans.sharing import WarehousePublication
from sparkmart.quality.figures import LABELS, warehouse_figures
from sparkmart.quality.validation import ORPHANS, compare_figures, failures
from sparkmart.schema import (
    CALENDAR,
    DIMENSIONS,
    FACT,
    FACT_GRAIN,
    MEASURES,
    RANGE_RULES,
    ROLES,
    Table,
    exceeds_length_sql,
)
from sparkmart.session import run_concurrently
from sparkmart.sources.scratch import staging
from sparkmart.warehouse import JOIN_ORDER, Warehouse

Stage = Callable[[DataFrame], DataFrame]

_RETAINED_CONDITION = "action IN ('rekeyed', 'kept')"
_DEDUP_KEYS = {"repeated_row": FACT.natural_key, "repeated_order_product": FACT_GRAIN}
_DEFECTS = (
    *ORPHANS,
    *(
        f"{kind}_{label}"
        for kind in ("repeated_keys", "duplicate")
        for label in LABELS.values()
    ),
    *("duplicate_order_product", "missing_days", "weekend_mismatches"),
)


def _fill_calendar_gaps(calendar: DataFrame) -> DataFrame:
    """Add the dates missing from the calendar's range and recompute all date attributes."""
    date_range = build_date_dimension(
        calendar.selectExpr("full_date AS order_date", "full_date AS ship_date")
    )
    missing_dates = build_missing_date_rows(date_range.select("full_date"), calendar)
    return build_calendar_rows(calendar, key=CALENDAR.key).unionByName(missing_dates)


def _with_surviving_key(
    warehouse: Warehouse, dimension: Table, stage: Stage
) -> DataFrame:
    """Add ``surviving_key``, the smallest surrogate key per natural key, to each dimension row."""
    members = warehouse.table(dimension)
    if dimension is CALENDAR:
        members = stage(_fill_calendar_gaps(members))
    min_key = named_columns(surviving_key=f"min({dimension.key})")
    surviving_keys = members.groupBy(*dimension.natural_key).agg(*min_key)
    return stage(
        SkewAwareJoiner(members, dimension.key).join(
            members, surviving_keys, dimension.natural_key
        )
    )


def _classify_fact_rows(
    warehouse: Warehouse, members: Mapping[Table, DataFrame], stage: Stage
) -> DataFrame:
    """Add the repaired foreign keys (``mended_<role>``) and an ``action`` to each fact row."""
    lines = warehouse.fact.select(*FACT.columns)
    for role in JOIN_ORDER:
        dimension = ROLES[role]
        columns = [f"{dimension.key} AS {role}_key", f"surviving_key AS mended_{role}"]
        columns += [f"full_date AS {role}"] if dimension is CALENDAR else []
        key_lookup = members[dimension].selectExpr(*columns)
        lines = warehouse.joins.join(lines, key_lookup, [f"{role}_key"], "left")
    rules = {
        "unknown_key": " OR ".join(f"mended_{role} IS NULL" for role in ROLES),
        "bad_value": " OR ".join([*RANGE_RULES.values(), exceeds_length_sql(FACT)]),
        "ship_before_order": "ship_date < order_date",
        "rekeyed": " OR ".join(f"mended_{role} != {role}_key" for role in ROLES),
    }
    lines = stage(with_columns(lines, action=first_matching_label(rules, "kept")))
    joiner = SkewAwareJoiner(lines, FACT.key)
    for action, dedup_keys in _DEDUP_KEYS.items():
        key_columns = [
            column.replace("product_key", "mended_product") for column in dedup_keys
        ]
        key_counts = (
            lines.filter(_RETAINED_CONDITION)
            .groupBy(*key_columns)
            .agg(*named_columns(first="min(sales_key)", n="count(*)"))
        )
        joined = joiner.join(
            lines, stage(key_counts.filter("n > 1").drop("n")), key_columns, "left"
        )
        action_expr = (
            f"if({_RETAINED_CONDITION} AND sales_key > first, '{action}', action)"
        )
        lines = with_columns(joined, action=action_expr).drop("first")
    return lines


def _verify_repair(
    publication: WarehousePublication, original: DataFrame, quarantined: DataFrame
) -> None:
    repaired = publication.warehouse()
    metrics = warehouse_figures(repaired, _DEFECTS)
    if failed_checks := failures(compare_figures(dict.fromkeys(_DEFECTS, 0), metrics)):
        raise DataQualityError(
            f"the repair was not published: {', '.join(map(str, failed_checks))}"
        )
    original_rows, retained_rows, quarantined_rows = (
        df.select(FACT.key, *MEASURES) for df in (original, repaired.fact, quarantined)
    )
    if (
        fingerprint(original_rows).first()
        != fingerprint(retained_rows.union(quarantined_rows)).first()
    ):
        raise DataQualityError(
            "the remaining and the quarantined lines are not the stored ones"
        )


def repair_warehouse(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Deduplicate dimensions, fill calendar gaps and quarantine invalid or duplicate fact rows.

    Return each row's repaired foreign keys and its ``action``, the first match of ``unknown_key``,
    ``bad_value``, ``ship_before_order``, ``repeated_row``, ``repeated_order_product``, ``rekeyed``
    and ``kept``. Only the last two are retained; other rows are appended to ``quarantined_lines``
    with all their columns. ``replaced_keys`` maps each removed dimension key to its surviving key.
    The repair is idempotent.
    """
    with begin_next_version(spark, source, target) as publication, staging(
        spark
    ) as stage:
        original = publication.warehouse()
        steps = {
            table: partial(_with_surviving_key, original, table, stage)
            for table in DIMENSIONS
        }
        members = run_concurrently(spark, steps)
        key_mappings = []
        for table, df in members.items():
            is_survivor = f"{table.key} = surviving_key"
            publication.write(table.name, df.filter(is_survivor).select(*table.columns))
            mapping_columns = (
                f"'{table.name}' AS table_name",
                f"{table.key} AS old_key",
                "surviving_key",
            )
            key_mappings.append(
                df.filter(f"NOT {is_survivor}").selectExpr(*mapping_columns)
            )
        publication.append("replaced_keys", reduce(DataFrame.union, key_mappings))

        classified = _classify_fact_rows(original, members, stage)
        quarantined = classified.filter(f"NOT {_RETAINED_CONDITION}").select(
            *FACT.columns, "action"
        )
        quarantined = publication.append("quarantined_lines", quarantined)
        key_exprs = {
            f"{role}_key": f"coalesce(mended_{role}, {role}_key)" for role in ROLES
        }
        rekeyed = with_columns(classified, **key_exprs)
        fact = rekeyed.filter(_RETAINED_CONDITION).select(*FACT.columns)
        if YEAR in original.fact.columns:
            partitioned = prepare_year_partitions(fact, publication.read(CALENDAR.name))
            publication.write(FACT.name, partitioned, YEAR, **BLOOM_FILTER_OPTIONS)
        else:
            publication.write(FACT.name, fact)
        _verify_repair(publication, original.fact, quarantined)
        return publication.write(
            "last_repair", rekeyed.select(FACT.key, *key_exprs, "action")
        )
