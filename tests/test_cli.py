"""Tests for CLI argument parsing, job dispatch and exit codes."""

from __future__ import annotations

import inspect
from functools import partial

import pytest

from sparkmart import cli
from sparkmart.schema import FEED
from tests.comparing import assert_same_rows
from tests.rows import (
    fact_row,
    feed_row,
    make_dataframe,
    make_star_tables,
    write_tables,
)


@pytest.fixture
def run(spark):
    return partial(cli.main, spark=spark)


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_command_arguments_match_job_signature(command):
    job, arguments = cli.COMMANDS[command]
    required = ["1" for name in arguments.split() if not name.startswith("--")]
    parsed = vars(cli.build_parser().parse_args([command, *required]))
    for common_arg in ("job", "rows", "save"):
        del parsed[common_arg]
    inspect.signature(job).bind("spark", **parsed)


def test_strict_load_reports_failed_checks_and_exits_nonzero(run, odd, target, capsys):
    assert run(["strict-load", odd, target]) == 1
    captured = capsys.readouterr()
    assert "missing_value, bad_date" in captured.err and "|too_long" in captured.out


def test_failed_reconciliation_reports_counts(run, odd, target, capsys):
    assert run(["reconcile", odd, target]) == 1
    assert " PASS, " in capsys.readouterr().err


def test_kpi_and_sql_commands_query_warehouse(run, tmp_path, capsys):
    warehouse = write_tables(tmp_path, make_star_tables([fact_row(1, sales="12.5")]))
    assert run(["period-kpis", warehouse, "quarter", "--start", "2015-02-01"]) == 0
    assert "|2015-01-01" in capsys.readouterr().out
    assert (
        run(
            ["sql", warehouse, "SELECT total_sales FROM kpi_summary(region => 'Coast')"]
        )
        == 0
    )
    assert "|12.5000" in capsys.readouterr().out
    assert run(["kpis", warehouse, "--start", "2016-01-02", "--end", "2016-01-01"]) == 1


def test_read_sheet_converts_csv_export_to_feed(spark, run, tmp_path, target):
    header = ",".join(FEED.columns).title().replace("_", " ").replace("Sub ", "Sub-")
    csv_path = tmp_path / "orders.csv"
    csv_path.write_text(
        f"{header}\n{','.join(map(str, feed_row(1).values()))}\n", "utf-8-sig"
    )
    assert run(["read-sheet", str(csv_path), "--save", target]) == 0
    assert_same_rows(
        spark.read.parquet(target), make_dataframe(spark, FEED, [feed_row(1)])
    )
