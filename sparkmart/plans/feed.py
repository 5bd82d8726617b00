"""Jobs that read only the raw feed, and the staged, cleaned feed shared by multi-step jobs."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from sparkmart.errors import InputValidationError
from sparkmart.operators import cleaning
from sparkmart.operators.dimensions import collect_member_variants
from sparkmart.operators.fingerprint import fingerprint
from sparkmart.operators.ranking import IdNumbering
from sparkmart.operators.salting import SkewAwareJoiner
from sparkmart.quality import profile
from sparkmart.quality.figures import Figures, feed_figures
from sparkmart.schema import MEMBER_DIMENSIONS, Table
from sparkmart.session import run_concurrently
from sparkmart.sources.publishing import Publication
from sparkmart.sources.scratch import staging
from sparkmart.sources.tables import TableSource, open_feed

PROFILES = {
    "summary": profile.feed_summary,
    "columns": profile.column_profile,
    "key_repetition": profile.key_repetition,
    "mapping_conflicts": profile.mapping_conflicts,
    "order_consistency": profile.order_consistency,
    "domains": profile.value_domains,
    "whitespace": profile.padded_values,
    "numbers": profile.number_profile,
    "edge_rows": profile.edge_rows,
}
# Readers of the validated feed filter on ``faults``, so other columns need no statistics.
_FAULT_STATISTICS_ONLY = {
    "parquet.column.statistics.enabled": "false",
    "parquet.column.statistics.enabled#faults": "true",
    "parquet.size.statistics.enabled": "false",
}


def feed_signature(spark: SparkSession, source: TableSource) -> str:
    """Return a fingerprint of the feed's current contents, independent of its file layout."""
    return fingerprint(open_feed(spark, source)).first().fingerprint


class StagedFeed:
    """A feed that is parsed at most once and staged in scratch storage for all steps of a job."""

    def __init__(
        self, spark: SparkSession, source: TableSource, stage: Callable[..., DataFrame]
    ):
        self._sign = partial(feed_signature, spark, source)
        self._stage = stage
        self._figures: Figures = {}
        self._variants: dict[Table, DataFrame] = {}
        self.raw = open_feed(spark, source)
        self.row_count, self.signature = fingerprint(self.raw).first()

    @cached_property
    def probed(self) -> cleaning.ProbedFeed:
        return cleaning.probe_feed(self.raw)

    @cached_property
    def screened(self) -> DataFrame:
        return self._stage(
            cleaning.validate_feed(self.raw, self.probed), **_FAULT_STATISTICS_ONLY
        )

    @cached_property
    def lines(self) -> DataFrame:
        return cleaning.select_source_lines(self.screened)

    @cached_property
    def numbering(self) -> IdNumbering:
        return IdNumbering(self.lines, "row_id")

    @cached_property
    def joins(self) -> SkewAwareJoiner:
        return SkewAwareJoiner(self.lines, "row_id")

    def variants(self) -> dict[Table, DataFrame]:
        """Return the distinct member variants of each dimension.

        Metrics computed afterwards count these instead of scanning the order lines.
        """
        if not self._variants:
            member_variants = {
                table: collect_member_variants(self.lines, table)
                for table in MEMBER_DIMENSIONS
            }
            steps = {
                table: partial(self._stage, df) for table, df in member_variants.items()
            }
            self._variants = run_concurrently(self.raw.sparkSession, steps)
        return self._variants

    def figures(self, metric_names: Collection[str]) -> Figures:
        """Return the requested counts and totals of the valid lines, caching each on first use."""
        missing = set(metric_names) - self._figures.keys()
        self._figures |= feed_figures(self.lines, missing, self._variants)
        return {name: self._figures[name] for name in metric_names}

    def require_rows(self, expected: int | None) -> None:
        if expected is not None and self.row_count != expected:
            raise InputValidationError(
                f"expected {expected} feed rows, found {self.row_count}"
            )

    def require_unchanged(self) -> None:
        if self._sign() != self.signature:
            raise InputValidationError("the feed changed during the run")


FeedSource = TableSource | StagedFeed


@contextmanager
def staged_feed(spark: SparkSession, source: FeedSource) -> Iterator[StagedFeed]:
    """Yield a staged feed for the duration of a job, reusing ``source`` if it is already staged."""
    if isinstance(source, StagedFeed):
        yield source
    else:
        with staging(spark) as stage:
            yield StagedFeed(spark, source, stage)


def clean_feed(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return the feed rows that pass validation as trimmed, typed order lines."""
    return cleaning.select_valid_lines(cleaning.validate_feed(open_feed(spark, source)))


def build_cleaning_log(spark: SparkSession, source: TableSource) -> DataFrame:
    """Count the rows and values that each conversion processed and changed."""
    return cleaning.build_conversion_log(
        cleaning.validate_feed(open_feed(spark, source))
    )


def quarantine_rejected_rows(
    spark: SparkSession, source: TableSource, target: str | None = None
) -> DataFrame:
    """Quarantine invalid rows with all their columns and return their ids and ``reasons``."""
    rejected = cleaning.rejected_rows(cleaning.validate_feed(open_feed(spark, source)))
    with Publication(spark, target) as publication:
        quarantine = publication.write("rejected_rows", rejected)
    return quarantine.select("row_id", "order_id", "reasons")


def profile_feed(
    spark: SparkSession,
    source: TableSource,
    target: str | None = None,
    *,
    probed: cleaning.ProbedFeed | None = None,
) -> DataFrame:
    """Publish all profiles of the feed as one report and return its one-row summary."""
    feed = open_feed(spark, source)
    probed = probed or cleaning.probe_feed(feed)
    builders = {name: partial(query, spark, feed) for name, query in PROFILES.items()}
    with Publication(spark, target) as report, staging(spark) as stage:
        value_counts = stage(profile.value_tally(probed.spread_rows))
        for name in ("columns", "domains", "whitespace"):
            builders[name] = partial(builders[name], tally=value_counts)
        for name in ("summary", "numbers"):
            builders[name] = partial(builders[name], probed=probed)
        report.write_all(builders)
    return report.read("summary")
