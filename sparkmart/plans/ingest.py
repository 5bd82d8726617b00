"""Ingestion of the CSV extracts delivered by branches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sparkmart.functions import cells
from sparkmart.functions.expressions import with_columns, named_columns
from sparkmart.functions.money import money
from sparkmart.operators import cleaning
from sparkmart.operators.extracts import ACCEPTED, extract_rows, split_extracts
from sparkmart.operators.keys import filter_by_keys
from sparkmart.operators.salting import SkewAwareJoiner
from sparkmart.operators.sizing import ensure_parallelism
from sparkmart.plans.maintenance import merge_lines, begin_next_version
from sparkmart.schema import EXTRACTS
from sparkmart.session import run_concurrently
from sparkmart.sources import files
from sparkmart.sources.publishing import Publication, Snapshot
from sparkmart.sources.scratch import staging
from sparkmart.sources.tables import TableSource, open_table

# A file is identified by its name and content hash.
_FILE_KEY = ("file_name", "sha256")


def read_extract_folder(
    spark: SparkSession, folder: str, announced: DataFrame | None = None
) -> DataFrame:
    """Read each file in a folder as one row, regardless of its extension.

    Only names starting with ``.`` or ``_`` are skipped. ``announced`` is a manifest of
    ``declared_rows`` by ``file_name``; files without an entry get no row count check.
    """
    binary_files = spark.read.format("binaryFile").load(str(folder))
    file_name_expr = "substring_index(path, '/', -1) AS file_name"
    contents = binary_files.selectExpr(file_name_expr, "string(content) AS csv_text")
    # Spark lists zero-byte files but returns no rows for them. Add them back so they get rejected.
    placeholders = files.list_input_files(binary_files).selectExpr(
        file_name_expr, "'' AS csv_text"
    )
    contents = contents.union(placeholders.join(contents, "file_name", "left_anti"))
    if announced is None:
        return contents.selectExpr(
            "file_name", "bigint(NULL) AS declared_rows", "csv_text"
        )
    return contents.join(announced, "file_name", "left").select(*EXTRACTS.columns)


def _read_and_split_extracts(spark: SparkSession, source: TableSource) -> DataFrame:
    return split_extracts(ensure_parallelism(open_table(spark, source, EXTRACTS)))


def _with_numeric_row_id(records: DataFrame) -> DataFrame:
    row_id_expr = f"if({cells.is_integer('row_id')}, {cells.stripped('row_id')}, NULL)"
    return with_columns(records, row_id=f"try_cast({row_id_expr} AS bigint)")


def _append_all(publication: Publication, **rows_by_table: DataFrame) -> None:
    steps = {
        name: partial(publication.append, name, df)
        for name, df in rows_by_table.items()
    }
    run_concurrently(publication.spark, steps)


def _get_new_rejected_files(
    publication: Publication, parsed_files: DataFrame
) -> DataFrame:
    rejected_files = parsed_files.filter(f"status != '{ACCEPTED}'").drop("records")
    return publication.not_yet_in("refused_files", rejected_files, *_FILE_KEY)


def read_extract_rows(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return the records of all accepted extracts as raw strings in the feed's 21 columns."""
    return extract_rows(_read_and_split_extracts(spark, source), "file_name")


def ingest_extract_files(
    spark: SparkSession, source: TableSource, target: str | None = None
) -> DataFrame:
    """Land a batch's accepted files, quarantine the rest and return each file's status.

    ``landed_rows`` and its file registry ``landed_files`` are appended together. A file already
    registered with the same name and content is skipped; a known name with new content is landed.
    ``refused_files`` is deduplicated on the same key.
    """
    with Publication(spark, target) as landing, staging(spark) as stage:
        parsed_files = stage(_read_and_split_extracts(spark, source))
        batch_report = landing.write(
            "last_delivery", parsed_files.drop("records", "csv_text")
        )
        new_files = landing.not_yet_in(
            "landed_files", parsed_files.filter(f"status = '{ACCEPTED}'"), *_FILE_KEY
        )
        _append_all(
            landing,
            landed_rows=extract_rows(new_files, "file_name"),
            landed_files=new_files.drop("status", "csv_text", "records"),
            refused_files=_get_new_rejected_files(landing, parsed_files),
        )
    return batch_report.select("file_name", "status", "data_rows", "sha256")


def ingest_extract_folder(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    announced: DataFrame | None = None,
) -> DataFrame:
    """Ingest a folder of CSV files as one batch."""
    return ingest_extract_files(
        spark, read_extract_folder(spark, folder, announced), target
    )


def landed_feed(spark: SparkSession, target: str) -> DataFrame:
    """Return all landed records as a feed for any job. A non-integer ``row_id`` becomes null."""
    return _with_numeric_row_id(Snapshot(spark, target).read("landed_rows")).drop(
        "file_name"
    )


def _mark_duplicate_files(parsed_files: DataFrame) -> DataFrame:
    """Return each file's ``status``, marking duplicate accepted files as ``resent``.

    Among accepted files with the same content hash, only the first by name stays accepted.
    """
    statuses = parsed_files.select(*_FILE_KEY, "status")
    accepted_files = statuses.filter(f"status = '{ACCEPTED}'")
    first_per_hash = accepted_files.groupBy("sha256").agg(
        *named_columns(first="min(file_name)")
    )
    joined = SkewAwareJoiner(statuses, "file_name").join(
        statuses, first_per_hash, ["sha256"], "left"
    )
    status_expr = f"if(status = '{ACCEPTED}' AND file_name != first, 'resent', status)"
    return joined.selectExpr("file_name", f"{status_expr} AS status")


def _build_reconciliation_report(
    statuses: DataFrame, validated: DataFrame, loaded: DataFrame
) -> DataFrame:
    """Summarize load results per file. ``loaded`` holds the fact rows read back after the write."""
    loaded_rows = loaded.selectExpr("source_row_id AS row_id", "sales_key", "sales")
    valid = (
        validated.filter("faults = 0")
        .select("file_name", "row_id")
        .join(loaded_rows, "row_id", "left")
    )
    rejected = validated.filter("faults != 0").select("file_name")
    count_exprs = {
        "rejected_rows": "count_if(row_id IS NULL)",
        "known_rows": "count(row_id) - count(sales_key)",
        "loaded_rows": "count(sales_key)",
    }
    file_metrics = (
        valid.unionByName(rejected, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            *named_columns(
                **count_exprs,
                loaded_sales="sum(sales)",
                last_sales_key="max(sales_key)",
            )
        )
    )
    return with_columns(
        statuses.join(file_metrics, "file_name", "left"),
        **{name: f"coalesce({name}, 0)" for name in count_exprs},
        loaded_sales=money("coalesce(loaded_sales, 0)"),
    )


def load_delivered_extracts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    extracts: TableSource | None = None,
) -> DataFrame:
    """Load a batch of extracts into the warehouse and return a per-file reconciliation report.

    Records from the accepted files are cleaned as one feed. Lines whose id already exists are
    skipped, so the load is idempotent. The rest are inserted like the new lines of a merge.
    ``refused_files`` and ``rejected_records`` are published with the five warehouse tables.
    """
    with begin_next_version(spark, source, target) as publication, staging(
        spark
    ) as stage:
        parsed_files = stage(
            _read_and_split_extracts(spark, source if extracts is None else extracts)
        )
        statuses = stage(_mark_duplicate_files(parsed_files))
        accepted_files = parsed_files.join(
            statuses.filter(f"status = '{ACCEPTED}'"), "file_name", "left_semi"
        )
        records = stage(_with_numeric_row_id(extract_rows(accepted_files, *_FILE_KEY)))
        validated = stage(cleaning.validate_feed(records))
        lines = cleaning.select_valid_lines(validated)
        fact_ids = publication.warehouse().fact.selectExpr("source_row_id AS row_id")
        existing_ids = filter_by_keys(fact_ids, "row_id", lines)
        _, loaded = merge_lines(
            publication, stage(lines.join(existing_ids, "row_id", "left_anti"))
        )
        rejected = cleaning.rejected_rows(validated, *_FILE_KEY)
        _append_all(
            publication,
            refused_files=_get_new_rejected_files(publication, parsed_files),
            rejected_records=publication.not_yet_in(
                "rejected_records", rejected, *_FILE_KEY
            ),
        )
        return publication.write(
            "last_delivery", _build_reconciliation_report(statuses, validated, loaded)
        )


def load_extract_folder(
    spark: SparkSession,
    source: str,
    folder: str,
    target: str | None = None,
    announced: DataFrame | None = None,
) -> DataFrame:
    """Load a folder of CSV files into the warehouse as one batch."""
    extracts = read_extract_folder(spark, folder, announced)
    return load_delivered_extracts(spark, source, target, extracts)
