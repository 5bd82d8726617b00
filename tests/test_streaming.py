"""Tests that streams match batch results regardless of ordering, batching, restarts and replays."""

from __future__ import annotations

import shutil
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sparkmart.errors import PublishConflictError
from sparkmart.operators.keys import filter_by_keys
from sparkmart.operators.sizing import count_scanned_rows
from sparkmart.schema import CORRECTIONS, FACT, UPDATES
from sparkmart.sources import files
from sparkmart.sources.publishing import Publication, Snapshot
from sparkmart.streaming.batches import backfill, read_file_stream
from sparkmart.streaming.category_kpis import start_category_kpis
from sparkmart.streaming.current_lines import (
    CURRENT_LINES,
    REJECTED_UPDATES,
    start_load_updates,
)
from sparkmart.streaming.monthly_kpis import start_monthly_kpis
from sparkmart.streaming.update_quality import start_update_quality
from sparkmart.streaming.upsert import UpsertTable
from tests.rows import (
    make_arrow_table,
    fact_row,
    make_star_tables,
    update_row,
    values,
    write_tables,
)


class StreamHarness:
    """Run a streaming job over an input folder, processing one file per micro-batch."""

    def __init__(self, spark, folder: Path, table, start):
        self.spark = spark
        self.table = table
        self.start = start
        self.arrivals = folder / "arrivals"
        self.target = str(folder / "target")
        self.arrivals.mkdir()

    def deliver(self, rows) -> StreamHarness:
        file = self.arrivals / f"{len(list(self.arrivals.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(self.table, rows), file)
        return self

    def catch_up(self) -> Snapshot:
        stream_df = read_file_stream(
            self.spark, self.arrivals, self.table, files_per_batch=1
        )
        self.start(stream_df, self.target).awaitTermination()
        return Snapshot(self.spark, self.target)


def _simulate_publish_crash(stream: StreamHarness, after_commit: bool) -> None:
    create_text = files.create_text

    def crash(*args):
        if after_commit:
            create_text(*args)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "create_text", crash)
        stream.catch_up()


def test_existing_target_without_checkpoint_raises_conflict(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, UPDATES, start_load_updates)
    stream.deliver([update_row(1, 0, 1)]).catch_up()
    ignore_checkpoint = shutil.ignore_patterns("_stream")
    stream.target = shutil.copytree(
        stream.target, f"{tmp_path}/copy", ignore=ignore_checkpoint
    )
    with pytest.raises(PublishConflictError, match="checkpoint"):
        stream.deliver([update_row(2, 0, 2)]).catch_up()


def test_upsert_ignores_stale_updates_and_quarantines_invalid_ones(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, UPDATES, start_load_updates)
    invalid = update_row(3, 9, 1, sales="-1")
    stream.deliver(
        [update_row(2, 5, 1, sales="20"), invalid, update_row(9, 0, 2)]
    ).catch_up()
    snapshot = stream.deliver(
        [update_row(4, 1, 1), update_row(1, 5, 1), invalid]
    ).catch_up()
    assert sorted(values(CURRENT_LINES.read(snapshot), "update_id", "sales")) == [
        (2, 20),
        (9, 10),
    ]
    quarantine_df = REJECTED_UPDATES.read(snapshot)
    assert values(quarantine_df, "update_id", "reasons") == [(3, "sales_negative")]


def test_small_upsert_preserves_base_files_and_large_upsert_compacts(spark, target):
    table = UpsertTable("t", "id", ["version"], max_recent_batches=2)

    def upsert_batch(version: int, num_rows: int) -> list[list[str]]:
        df = spark.range(num_rows).selectExpr("id", f"{version} AS version")
        with Publication(spark, target) as publication:
            table.upsert(publication, df)
        return [entry.folders for _, entry in sorted(publication.tables.items())]

    (initial_base,) = upsert_batch(version=2, num_rows=50_000)
    for version, num_rows, expected_batches in [(3, 10, 1), (1, 20, 2), (4, 1, 1)]:
        recent_folders, current_base = upsert_batch(version, num_rows)
        assert current_base == initial_base and len(recent_folders) == expected_batches
    snapshot = Snapshot(spark, target)
    assert (
        values(table.read(snapshot).orderBy("id"), "version")
        == [4] + [3] * 9 + [2] * 49_990
    )
    assert sorted(values(table.look_up(snapshot, spark.range(9, 11)))) == [
        (9, 3),
        (10, 2),
    ]
    assert (
        count_scanned_rows(
            filter_by_keys(snapshot.read("t_settled"), "id", spark.range(3))
        )
        <= 2000
    )

    (compacted_base,) = upsert_batch(version=3, num_rows=40_000)
    counts_df = table.read(Snapshot(spark, target)).groupBy("version").count()
    assert compacted_base != initial_base and dict(values(counts_df)) == {
        4: 1,
        3: 39_999,
        2: 10_000,
    }


def test_correction_replaces_duplicate_lines_and_drops_empty_group(spark, tmp_path):
    fact = [fact_row(1), fact_row(2, source_row_id=1)]
    start = partial(
        start_category_kpis,
        warehouse=write_tables(tmp_path / "in", make_star_tables(fact)),
    )
    stream = StreamHarness(spark, tmp_path, CORRECTIONS, start)
    steps = [
        (update_row(1, 9, 1, region="Hills", sales="-1"), [("Coast", 20, 2)]),
        (update_row(2, 5, 1, region="Hills", sales="7"), [("Hills", 7, 1)]),
        (update_row(3, 4, 1, region="Plains"), [("Hills", 7, 1)]),
    ]
    for correction, expected in steps:
        kpis_df = stream.deliver([correction]).catch_up().read("category_kpis")
        assert values(kpis_df, "region", "total_sales", "number_of_lines") == expected


def test_late_arriving_line_reassigns_order_to_earlier_month(spark, tmp_path):
    lines = [
        fact_row(1, order_id="a", order_date_key=20150301),
        fact_row(2, order_id="a", order_date_key=20150401),
        fact_row(3, order_id="a", order_date_key=20150131),
    ]
    dimensions = write_tables(tmp_path / "warehouse", make_star_tables(lines))
    start = partial(start_monthly_kpis, dimensions=dimensions)
    stream = StreamHarness(spark, tmp_path, FACT, start)
    for line, expected in zip(
        lines, [("March", 10, 1), ("March", 20, 1), ("January", 30, 1)]
    ):
        snapshot = stream.deliver([line]).catch_up()
        kpis_df = snapshot.read("monthly_kpis")
        assert values(kpis_df, "month_name", "total_sales", "number_of_orders") == [
            expected
        ]
        assert list(snapshot.tables) == ["monthly_kpis"]


def test_backfill_runs_multiple_micro_batches(spark, odd):
    updates_df = spark.read.parquet(f"{odd}/{UPDATES.name}.parquet")
    assert backfill(updates_df, UPDATES, start_update_quality).notes["batch"] == 2
