"""Tests for CSV extract ingestion against a reference parser. The malformed files are synthetic."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256
from random import Random

import pyarrow.parquet as pq
import pytest

from sparkmart.plans.ingest import (
    ingest_extract_files,
    ingest_extract_folder,
    landed_feed,
    load_delivered_extracts,
    load_extract_folder,
    read_extract_rows,
)
from sparkmart.schema import EXTRACTS, FEED, STAR_TABLES
from sparkmart.sources.publishing import Snapshot
from sparkmart.sources.tables import create_small_dataframe
from tests.comparing import assert_same_rows
from tests.rows import (
    fact_row,
    feed_row,
    make_dataframe,
    make_star_tables,
    values,
    write_tables,
)

HEADER = ",".join(FEED.columns)
LINE = ",".join(map(str, feed_row(1).values()))


def split_records(text: str) -> list[list[str] | None]:
    """Parse CSV text into lists of fields, using None for a record with an unclosed quote."""
    records, fields, pos = [], [], 0
    while pos < len(text) or fields:
        field = ""
        if text.startswith('"', pos):
            pos += 1
            while not text.startswith('"', pos) or text.startswith('""', pos):
                if pos == len(text):
                    return [*records, None]
                field += text[pos]
                pos += 2 if text[pos] == '"' else 1
            pos += 1
        while pos < len(text) and not text.startswith((",", "\n", "\r\n"), pos):
            field, pos = field + text[pos], pos + 1
        fields.append(field)
        if not text.startswith(",", pos):
            records, fields = [*records, fields], []
        pos += 2 if text.startswith("\r\n", pos) else 1
    return records


def read_file(
    csv_text: str | None, declared_rows: int | None
) -> tuple[str, list | None]:
    header, *rest = split_records((csv_text or "").removeprefix("\ufeff")) or [None]
    if header != list(FEED.columns):
        return "bad_header", None
    records = [record for record in rest if record is None or "".join(record).strip()]
    if any(record is None or len(record) != len(header) for record in records):
        return "malformed", None
    return (
        "accepted" if declared_rows in (None, len(records)) else "wrong_count"
    ), records


def _make_malformed_files(count: int) -> list[dict]:
    rng = Random(3)
    fields = [
        "",
        "",
        "a",
        " b ",
        '""',
        '" "',
        '"x,""y""\r\n"',
        'a"b',
        '"a"b"',
        "c\\",
        "\r",
        "\xa0",
    ]

    def make_record() -> str:
        if rng.random() < 0.25:
            blanks = ["", " ", '""', '"\n" ', "\N{IDEOGRAPHIC SPACE}"]
            return ",".join(rng.choices(blanks, k=rng.randrange(23)))
        return ",".join(rng.choices(fields, k=rng.choices([21, 20, 22], [30, 1, 1])[0]))

    def make_csv() -> str:
        quoted_bom_header = "\N{BYTE ORDER MARK}" + HEADER.replace("row_id", '"row_id"')
        headers = [HEADER, quoted_bom_header, HEADER + ",", "\n" + HEADER]
        lines = rng.choices(headers, [9, 4, 1, 1])
        lines += [make_record() for _ in range(rng.randrange(5))]
        content = "".join(line + rng.choice(["\n", "\r\n"]) for line in lines)
        return content[: len(content) - rng.choice([0, 0, 1, 2, rng.randrange(30)])]

    texts = [
        None,
        "",
        "\ufeff",
        HEADER,
        HEADER.upper(),
        f'{HEADER}\n" ',
        f"{HEADER}\n\n\n",
    ]
    texts += [
        f'{HEADER}\n"{"long, " * 50_000}"{"," * 20}',
        *(make_csv() for _ in range(count)),
    ]
    return [
        {
            "file_name": f"{n}.csv",
            "declared_rows": rng.choice([None, None, 1]),
            "csv_text": text,
        }
        for n, text in enumerate(texts)
    ]


@pytest.fixture(params=["garbled", "delivered"])
def extracts(request, medium) -> list[dict]:
    if request.param == "garbled":
        return _make_malformed_files(1500)
    return pq.read_table(f"{medium}/{EXTRACTS.name}.parquet").to_pylist()


def test_statuses_and_rows_match_reference_parser(spark, extracts, target):
    expected_statuses = Counter()
    expected_rows = Counter()
    for name, declared_rows, text in (file.values() for file in extracts):
        status, records = read_file(text, declared_rows)
        digest = None if text is None else sha256(text.encode()).hexdigest()
        expected_statuses[
            name, status, None if records is None else len(records), digest
        ] += 1
        if status == "accepted":
            expected_rows.update(
                (name, *(field or None for field in record)) for record in records
            )
    assert len({status for _, status, _, _ in expected_statuses}) == 4

    extracts_df = make_dataframe(spark, EXTRACTS, extracts)
    assert (
        Counter(values(ingest_extract_files(spark, extracts_df, target)))
        == expected_statuses
    )
    assert Counter(values(read_extract_rows(spark, extracts_df))) == expected_rows
    assert Counter(values(Snapshot(spark, target).read("landed_rows"))) == expected_rows


def test_rerun_is_idempotent_and_ingests_corrected_file(spark, tmp_path, target):
    folder = tmp_path / "delivery"
    folder.mkdir()
    (folder / "north branch.csv").write_bytes(f"\ufeff{HEADER}\r\n{LINE}\r\n".encode())
    (folder / "south.csv").write_text(f"{HEADER}\n{LINE[:40]}")
    (folder / "west.csv").write_text(f"{HEADER}\n{LINE}\n")
    (folder / "void.csv").touch()
    manifest_df = create_small_dataframe(
        spark, [("west.csv", 2)], "file_name string, declared_rows bigint"
    )
    rejected = [
        ("south.csv", "malformed"),
        ("void.csv", "bad_header"),
        ("west.csv", "wrong_count"),
    ]
    for _ in range(2):
        ingest_extract_folder(spark, str(folder), target, manifest_df)
        snapshot = Snapshot(spark, target)
        assert values(snapshot.read("landed_rows"), "file_name") == ["north branch.csv"]
        assert (
            sorted(values(snapshot.read("refused_files"), "file_name", "status"))
            == rejected
        )

    (folder / "south.csv").write_text(f"{HEADER}\n{LINE}")
    ingest_extract_folder(spark, str(folder), target, manifest_df)
    landed_df = Snapshot(spark, target).read("landed_rows")
    assert sorted(values(landed_df, "file_name")) == ["north branch.csv", "south.csv"]
    assert values(landed_feed(spark, target)) == [tuple(feed_row(1).values())] * 2


def csv_text(*rows: dict) -> str:
    return "\n".join([HEADER, *(",".join(map(str, row.values())) for row in rows)])


def test_reports_every_file_and_ingests_new_content_under_reused_name(
    spark, tmp_path, target
):
    folder = tmp_path / "delivery"
    folder.mkdir()
    (folder / "a+b %41.txt").touch()
    for row_id in (1, 2, 2, 1):
        (folder / "B.CSV").write_text(csv_text(feed_row(row_id)))
        statuses = values(
            ingest_extract_folder(spark, str(folder), target), "file_name", "status"
        )
        assert sorted(statuses) == [
            ("B.CSV", "accepted"),
            ("a+b %41.txt", "bad_header"),
        ]
    assert sorted(values(landed_feed(spark, target), "row_id")) == [1, 2]


def test_load_is_idempotent_and_accounts_for_every_record(spark, tmp_path, target):
    source = write_tables(tmp_path / "in", make_star_tables([fact_row(7)]))
    folder = tmp_path / "new"
    folder.mkdir()
    north = csv_text(
        feed_row(7), feed_row(" +09 ", sales="2.5", customer_id="C-9"), feed_row(3)
    )
    south = csv_text(feed_row("003"), feed_row("4.0"), feed_row(8))
    for name, text in {
        "a.csv": north,
        "B.csv": north,
        "c.csv": south,
        "d.csv": "?",
    }.items():
        (folder / name).write_text(text)
    assert sorted(values(load_extract_folder(spark, source, str(folder), target))) == [
        ("B.csv", "accepted", 1, 1, 1, 2.5, 9),
        ("a.csv", "resent", 0, 0, 0, 0, None),
        ("c.csv", "accepted", 2, 0, 1, 10, 8),
        ("d.csv", "bad_header", 0, 0, 0, 0, None),
    ]
    first_snapshot = Snapshot(spark, target)
    assert not any(
        values(load_extract_folder(spark, source, str(folder), target), "loaded_rows")
    )
    for name in (
        *(table.name for table in STAR_TABLES),
        "refused_files",
        "rejected_records",
    ):
        assert_same_rows(Snapshot(spark, target).read(name), first_snapshot.read(name))

    (folder / "c.csv").write_text(csv_text(feed_row(20)))
    rerun_df = load_extract_folder(spark, source, str(folder), target)
    assert ("c.csv", 1) in values(rerun_df, "file_name", "loaded_rows")


def test_load_counts_reconcile_with_source_row_counts(spark, medium):
    source_counts = dict(
        values(ingest_extract_files(spark, medium), "file_name", "data_rows")
    )
    results = load_delivered_extracts(spark, medium).collect()
    assert len(results) == len(source_counts) and "resent" in {
        file.status for file in results
    }
    for name, status, *counts, _, _ in results:
        assert sum(counts) == (source_counts[name] if status == "accepted" else 0)
