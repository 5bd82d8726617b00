"""CLI with one subcommand per job. Exits with status 1 on invalid input or failed checks."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from sparkmart.errors import DataQualityError, SparkmartError
from sparkmart.plans import (
    audit,
    feed,
    ingest,
    load,
    maintenance,
    refresh,
    reporting,
    workloads,
)
from sparkmart.plans.access_paths import check_access_paths
from sparkmart.plans.customer_history import build_customer_history
from sparkmart.plans.rehearsal import reload_differences
from sparkmart.plans.repair import repair_warehouse
from sparkmart.plans.sharing import DEFAULT_SCHEMA, share_warehouse
from sparkmart.quality.constraints import constraint_violations
from sparkmart.quality.dictionary import data_dictionary
from sparkmart.quality.differences import compare_versions
from sparkmart.reports import kpis
from sparkmart.schema import CORRECTIONS, FACT, UPDATES
from sparkmart.session import build_session
from sparkmart.sources.publishing import Snapshot
from sparkmart.sources.sheets import read_sheet_export
from sparkmart.sources.tables import create_small_dataframe
from sparkmart.streaming.batches import read_file_stream
from sparkmart.streaming.category_kpis import start_category_kpis
from sparkmart.streaming.current_lines import (
    CURRENT_LINES,
    REJECTED_UPDATES,
    start_load_updates,
)
from sparkmart.streaming.monthly_kpis import start_monthly_kpis
from sparkmart.streaming.update_quality import start_update_quality


def _run_sql(spark: SparkSession, source: str, statement: str) -> DataFrame:
    """Run SQL over the five tables, the six views and the two KPI routines."""
    reporting.register_warehouse(spark, source)
    return spark.sql(statement)


def _show_table(spark: SparkSession, target: str, table: str) -> DataFrame:
    """Show a table that a job has published."""
    snapshot = Snapshot(spark, target)
    for upsert_table in (CURRENT_LINES, REJECTED_UPDATES):
        if table == upsert_table.name and table not in snapshot.tables:
            return upsert_table.read(snapshot)
    return snapshot.read(table)


def _list_unused_folders(spark: SparkSession, target: str) -> DataFrame:
    """List the folders in a target that its current version does not reference."""
    return create_small_dataframe(
        spark, zip(Snapshot(spark, target).unused_folders()), "folder string"
    )


def _stream_lines(
    spark: SparkSession, arrivals: str, target: str, interval: str
) -> DataFrame:
    """Upsert a stream of updates into the current order lines."""
    start_load_updates(
        read_file_stream(spark, arrivals, UPDATES), target, interval
    ).awaitTermination()
    return _show_table(spark, target, "current_lines")


def _stream_quality(
    spark: SparkSession, arrivals: str, target: str, interval: str
) -> DataFrame:
    """Maintain daily counts of delivered, duplicate and rejected updates from a stream."""
    updates = read_file_stream(spark, arrivals, UPDATES)
    start_update_quality(updates, target, interval).awaitTermination()
    return _show_table(spark, target, "update_quality")


def _stream_kpis(
    spark: SparkSession, arrivals: str, source: str, target: str, interval: str
) -> DataFrame:
    """Maintain the monthly KPIs from a stream of fact rows."""
    fact = read_file_stream(spark, arrivals, FACT)
    start_monthly_kpis(fact, target, source, interval).awaitTermination()
    return _show_table(spark, target, "monthly_kpis")


def _stream_categories(
    spark: SparkSession, arrivals: str, source: str, target: str, interval: str
) -> DataFrame:
    """Maintain sales and profit by region, state and category from a stream of corrections."""
    corrections = read_file_stream(spark, arrivals, CORRECTIONS)
    start_category_kpis(corrections, target, source, interval).awaitTermination()
    return _show_table(spark, target, "category_kpis")


_ARGUMENTS = {
    "FEED": {
        "dest": "source",
        "help": "the feed as Parquet or CSV, or a folder of tables",
    },
    "WAREHOUSE": {
        "dest": "source",
        "help": "a published warehouse, or a folder of tables",
    },
    "SHEET": {"dest": "path", "help": "a sheet of order lines, exported as CSV"},
    "EXTRACTS": {"dest": "source", "help": "a table with one row per delivered file"},
    "FOLDER": {"dest": "folder", "help": "a folder of delivered CSV files"},
    "ARRIVALS": {
        "dest": "arrivals",
        "help": "the folder in which Parquet files arrive",
    },
    "OFFERED": {"dest": "offered", "help": "the fact rows to insert"},
    "UPDATES": {"dest": "updates", "help": "the new and corrected feed rows"},
    "CORRECTIONS": {
        "dest": "corrections",
        "help": "corrected lines with their time of change",
    },
    "OLD": {"dest": "old", "type": int, "help": "the number of the earlier version"},
    "NEW": {"dest": "new", "type": int, "help": "the number of the later version"},
    "TARGET": {"dest": "target", "help": "the folder that the job publishes to"},
    "TABLE": {"dest": "table", "help": "the name of the table"},
    "STATEMENT": {"dest": "statement", "help": "a Spark SQL query"},
    "PERIOD": {"dest": "period", "help": " or ".join(kpis.PERIODS)},
    "--feed": {"help": "the source feed, unless it lies in the warehouse's folder"},
    "--expected-rows": {
        "type": int,
        "help": "refuse a feed with another number of rows",
    },
    "--by-year": {
        "action": "store_true",
        "help": "prepare the fact for selective reads",
    },
    "--until": {"default": refresh.STAGES[-1], "help": "the last stage to run"},
    "--schema": {"default": DEFAULT_SCHEMA, "help": "the schema of the catalog to use"},
    "--expected": {
        "type": partial(json.loads, parse_float=Decimal),
        "help": 'expected figures as JSON, such as {"rows_fact": 1000}',
    },
    "--fail": {
        "dest": "raise_on_failure",
        "action": "store_true",
        "help": "end with a failure status if a check fails",
    },
    "--start": {"type": date.fromisoformat, "help": "the first order date"},
    "--end": {"type": date.fromisoformat, "help": "the last order date"},
    "--category": {"help": "only this product category"},
    "--region": {"help": "only this region"},
    "--runs": {"type": int, "default": 5, "help": "timed runs per query and layout"},
    "--interval": {"help": "keep running, with a batch every '1 minute' or so"},
}

COMMANDS: dict[str, tuple[Callable[..., DataFrame], str]] = {
    "profile": (feed.profile_feed, "FEED TARGET"),
    "read-sheet": (read_sheet_export, "SHEET"),
    "ingest": (ingest.ingest_extract_files, "EXTRACTS TARGET"),
    "ingest-folder": (ingest.ingest_extract_folder, "FOLDER TARGET"),
    "landed-feed": (ingest.landed_feed, "TARGET"),
    "load": (load.load_warehouse, "FEED TARGET --expected-rows --by-year"),
    "strict-load": (
        partial(load.strict_load, raise_on_failure=True),
        "FEED TARGET --expected-rows",
    ),
    "refresh": (refresh.refresh_end_to_end, "FEED TARGET --until"),
    "load-folder": (ingest.load_extract_folder, "WAREHOUSE FOLDER TARGET"),
    "access-paths": (check_access_paths, "WAREHOUSE TARGET"),
    "diff": (compare_versions, "TARGET OLD NEW"),
    "rehearse": (reload_differences, "WAREHOUSE --feed"),
    "repair": (repair_warehouse, "WAREHOUSE TARGET"),
    "history": (build_customer_history, "WAREHOUSE CORRECTIONS TARGET"),
    "share": (share_warehouse, "TARGET --schema"),
    "validate": (audit.validate_warehouse, "WAREHOUSE TARGET --feed --expected --fail"),
    "reconcile": (
        partial(audit.reconcile_warehouse, raise_on_failure=True),
        "WAREHOUSE TARGET --feed",
    ),
    "constraints": (constraint_violations, "WAREHOUSE"),
    "dictionary": (data_dictionary, "WAREHOUSE"),
    "export": (audit.export_flat_feed, "WAREHOUSE"),
    "insert": (maintenance.checked_fact_insert, "WAREHOUSE OFFERED TARGET"),
    "merge": (maintenance.merge_feed_updates, "WAREHOUSE UPDATES TARGET"),
    "by-year": (maintenance.write_fact_by_year, "WAREHOUSE TARGET"),
    "reports": (reporting.run_business_reports, "WAREHOUSE TARGET"),
    "views": (reporting.publish_reporting_views, "WAREHOUSE TARGET"),
    "kpis": (kpis.kpis, "WAREHOUSE --start --end --category --region"),
    "period-kpis": (
        kpis.period_kpis,
        "WAREHOUSE PERIOD --start --end --category --region",
    ),
    "sql": (_run_sql, "WAREHOUSE STATEMENT"),
    "verify-workloads": (workloads.verify_workloads, "WAREHOUSE"),
    "time-workloads": (workloads.time_workloads, "WAREHOUSE --runs"),
    "stream-lines": (_stream_lines, "ARRIVALS TARGET --interval"),
    "stream-quality": (_stream_quality, "ARRIVALS TARGET --interval"),
    "stream-kpis": (_stream_kpis, "ARRIVALS WAREHOUSE TARGET --interval"),
    "stream-categories": (_stream_categories, "ARRIVALS WAREHOUSE TARGET --interval"),
    "show": (_show_table, "TARGET TABLE"),
    "unused-folders": (_list_unused_folders, "TARGET"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sparkmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (job, arg_spec) in COMMANDS.items():
        doc = inspect.getdoc(getattr(job, "func", job)).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for arg_name in arg_spec.split():
            if arg_name.startswith("--"):
                subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
            else:
                subparser.add_argument(metavar=arg_name, **_ARGUMENTS[arg_name])
        subparser.add_argument(
            "--rows", type=int, default=60, help="how many result rows to print"
        )
        subparser.add_argument(
            "--save", help="write the whole result to this new Parquet folder"
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, print its result and return the exit status."""
    args = vars(build_parser().parse_args(argv))
    job, max_rows, save_path = (args.pop(name) for name in ("job", "rows", "save"))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("sparkmart").setLevel(logging.INFO)
    spark = spark or build_session()
    try:
        result = job(spark, **args)
    except (SparkmartError, ValueError, AnalysisException) as error:
        if isinstance(error, DataQualityError) and error.report is not None:
            error.report.show(max_rows, truncate=False)
        print(f"sparkmart: {error}", file=sys.stderr)
        return 1
    if save_path:
        result.write.parquet(save_path)
        result = spark.read.parquet(save_path)
    result.show(max_rows, truncate=False)
    return 0
