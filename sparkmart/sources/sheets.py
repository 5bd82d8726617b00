"""Reader for spreadsheet exports of the feed, which use display names as column headers."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from sparkmart.schema import FEED
from sparkmart.sources.tables import CSV_DIALECT, require_columns


def read_sheet_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export with headers like ``Row ID`` and ``Sub-Category`` into the feed schema."""
    headers = spark.read.options(**CSV_DIALECT).csv(str(path)).columns
    require_columns(
        [re.sub(r"[ -]", "_", header.strip().lower()) for header in headers], FEED
    )
    return (
        spark.read.options(**CSV_DIALECT, mode="FAILFAST")
        .schema(FEED.ddl)
        .csv(str(path))
    )
