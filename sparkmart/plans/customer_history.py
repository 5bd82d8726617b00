"""SCD Type 2 history of each customer's name and segment, with validity periods.

Windows are never partitioned by customer alone, as one customer may have a third of all
corrections. To avoid that skew, they run within a customer and day, and over daily aggregates,
where the number of calendar days bounds the partition size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmart.functions.expressions import with_columns, named_columns
from sparkmart.operators import cleaning
from sparkmart.operators.keys import get_latest_per_key
from sparkmart.operators.salting import SkewAwareJoiner
from sparkmart.operators.sizing import ensure_parallelism
from sparkmart.schema import CORRECTIONS, CUSTOMER
from sparkmart.sources.publishing import Publication
from sparkmart.sources.scratch import staging
from sparkmart.sources.tables import TableSource, open_table
from sparkmart.warehouse import WarehouseSource, open_warehouse

HISTORY = "customer_history"

_OBSERVATIONS = "customer_observations"
_PROFILE = f"struct({', '.join(CUSTOMER.attributes)})"
_CUSTOMER_DAY_KEY = ["customer_id", "day"]
_INTRADAY_WINDOW = "OVER (PARTITION BY customer_id, day ORDER BY changed_at)"
_DAILY_WINDOW = "OVER (PARTITION BY customer_id ORDER BY day)"


def _build_observations(customers: DataFrame, validated: DataFrame) -> DataFrame:
    """Union valid corrections with each customer's first dimension row, which has no timestamp."""
    initial_profile = named_columns(profile=f"min_by({_PROFILE}, customer_key)")
    valid = cleaning.select_valid_lines(validated, "update_id", "changed_at")
    updates = valid.selectExpr(
        "customer_id", f"{_PROFILE} AS profile", "changed_at", "update_id"
    )
    baseline = customers.groupBy("customer_id").agg(*initial_profile)
    return updates.distinct().unionByName(baseline, allowMissingColumns=True)


def _detect_changes(observations: DataFrame) -> DataFrame:
    """Return the observations whose profile differs from the customer's previous one.

    Ties on ``changed_at`` are resolved by keeping the highest ``update_id``.
    """
    deduplicated = get_latest_per_key(
        observations, ["customer_id", "changed_at"], ["update_id"]
    )
    dated = with_columns(
        deduplicated, day=f"coalesce(unix_seconds(changed_at) div 86400, {-(2**62)}L)"
    )
    end_of_day = dated.groupBy(_CUSTOMER_DAY_KEY).agg(
        *named_columns(last="max(struct(changed_at, profile)).profile")
    )
    start_of_day = end_of_day.selectExpr(
        *_CUSTOMER_DAY_KEY, f"lag(last) {_DAILY_WINDOW} AS carried"
    )
    with_previous = with_columns(
        dated.join(start_of_day, _CUSTOMER_DAY_KEY),
        before=f"nvl(lag(profile) {_INTRADAY_WINDOW}, carried)",
    )
    return with_previous.filter("NOT profile <=> before").select(
        *_CUSTOMER_DAY_KEY, "changed_at", "profile"
    )


def _build_scd2_versions(changes: DataFrame) -> DataFrame:
    daily_changes = changes.groupBy(_CUSTOMER_DAY_KEY).agg(
        *named_columns(opened="count(*)", first="min(changed_at)")
    )
    day_boundaries = daily_changes.selectExpr(
        *_CUSTOMER_DAY_KEY,
        f"sum(opened) {_DAILY_WINDOW} - opened AS earlier",
        f"lead(first) {_DAILY_WINDOW} AS following",
    )
    versions = changes.join(day_boundaries, _CUSTOMER_DAY_KEY).selectExpr(
        "customer_id",
        f"int(earlier + row_number() {_INTRADAY_WINDOW}) AS version",
        "profile.*",
        "changed_at AS valid_from",
        f"nvl(lead(changed_at) {_INTRADAY_WINDOW}, following) AS valid_to",
    )
    return with_columns(versions, is_current="valid_to IS NULL")


def build_customer_history(
    spark: SparkSession,
    source: WarehouseSource,
    target: str | None = None,
    corrections: TableSource | None = None,
) -> DataFrame:
    """Apply a batch of corrections to ``customer_history`` and return the updated table.

    ``valid_to`` is exclusive, and ``valid_from`` is null for an existing customer's first version.
    All observations are retained, so late-arriving ones are ordered by event time. Only customers
    with new observations are recomputed. The warehouse is not modified.
    """
    raw_corrections = open_table(
        spark, source if corrections is None else corrections, CORRECTIONS
    )
    with Publication(spark, target) as publication, staging(spark) as stage:
        validated = stage(cleaning.validate_rows(ensure_parallelism(raw_corrections)))
        observations = _build_observations(
            open_warehouse(spark, source).table(CUSTOMER), validated
        )
        new_observations = publication.not_yet_in(
            _OBSERVATIONS, observations, "customer_id", "update_id"
        )
        affected_ids = stage(
            publication.append(_OBSERVATIONS, new_observations)
            .select("customer_id")
            .distinct()
        )

        def filter_affected_customers(df: DataFrame, salt_column: str) -> DataFrame:
            return SkewAwareJoiner(df, salt_column).join(
                df, affected_ids, ["customer_id"]
            )

        affected_observations = filter_affected_customers(
            publication.read(_OBSERVATIONS), "update_id"
        )
        history = _build_scd2_versions(stage(_detect_changes(affected_observations)))
        if HISTORY in publication.tables:
            rows_to_rewrite = publication.take_files(
                HISTORY, lambda df: filter_affected_customers(df, "version")
            )
            history = history.unionByName(
                rows_to_rewrite.join(affected_ids, "customer_id", "left_anti")
            )
        publication.append(HISTORY, history)
    return publication.read(HISTORY)
