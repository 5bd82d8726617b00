"""Tests for atomic publishing, scratch storage and concurrent step execution."""

from __future__ import annotations

import shutil
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from sparkmart.errors import InputValidationError, PublishConflictError, SparkmartError
from sparkmart.session import run_concurrently
from sparkmart.sources.publishing import Publication, Snapshot
from sparkmart.sources.scratch import new_scratch_folder, get_checkpoint_folder, staging
from tests.rows import values


def publish(spark, target, **row_counts: int) -> None:
    with Publication(spark, target) as publication:
        for name, row_count in row_counts.items():
            publication.write(name, spark.range(row_count))


def get_row_counts(snapshot: Snapshot) -> dict[str, int]:
    return {name: snapshot.read(name).count() for name in snapshot.tables}


def test_publish_is_atomic_and_preserves_snapshot_isolation(spark, target):
    publish(spark, target, a=1, b=1, c=1)
    old_snapshot = Snapshot(spark, target)
    with Publication(spark, target) as publication:
        publication.write("a", spark.range(2))
        publication.append("b", spark.range(2))
        assert get_row_counts(Snapshot(spark, target)) == {"a": 1, "b": 1, "c": 1}
    assert get_row_counts(Snapshot(spark, target)) == {"a": 2, "b": 3, "c": 1}
    assert get_row_counts(old_snapshot) == {"a": 1, "b": 1, "c": 1}


def test_failed_publish_removes_only_its_own_files(spark, target):
    publish(spark, target, a=1)
    paths_before = sorted(Path(target).rglob("*"))
    with pytest.raises(KeyboardInterrupt), Publication(spark, target) as publication:
        publication.write("a", spark.range(2))
        raise KeyboardInterrupt
    assert sorted(Path(target).rglob("*")) == paths_before


def test_uncommitted_write_is_not_visible_and_is_listed_as_unused(spark, target):
    uncommitted = Publication(spark, target)
    uncommitted.write("a", spark.range(9))
    with pytest.raises(InputValidationError):
        Snapshot(spark, target).read("a")
    publish(spark, target, a=1)
    assert get_row_counts(Snapshot(spark, target)) == {"a": 1}
    assert Snapshot(spark, target).unused_folders() == uncommitted.tables["a"].folders


def test_concurrent_publish_raises_conflict_for_stale_writer(spark, target):
    with pytest.raises(PublishConflictError), Publication(
        spark, target
    ) as stale_writer:
        stale_writer.write("a", spark.range(9))
        publish(spark, target, a=1)
    assert get_row_counts(Snapshot(spark, target)) == {"a": 1}


def test_files_can_be_replaced_and_target_can_be_copied(spark, tmp_path):
    original_path = str(tmp_path / "first one")
    copy_path = str(tmp_path / "second")
    with Publication(spark, original_path) as publication:
        publication.write("t", spark.range(3).selectExpr("id", "id AS part"), "part")
    with Publication(spark, original_path) as publication:
        rewrite_df = publication.take_files("t", lambda df: df.filter("id > 0"))
        publication.append("t", rewrite_df.selectExpr("id + 10 AS id", "part"))
    shutil.copytree(original_path, copy_path)
    copied_df = Snapshot(spark, copy_path).read("t")
    assert sorted(values(copied_df)) == [(0, 0), (11, 1), (12, 2)]
    assert all("/second/" in file for file in copied_df.inputFiles())


def test_staging_writes_under_checkpoint_root_and_cleans_up_on_exit(spark):
    with staging(spark) as stage:
        file = Path(urlparse(stage(spark.range(3)).inputFiles()[0]).path)
        assert file.exists()
    assert not file.exists()
    checkpoint_root = Path(urlparse(spark.sparkContext.getCheckpointDir()).path).parent
    assert file.is_relative_to(checkpoint_root)
    assert new_scratch_folder(spark, "x") != new_scratch_folder(spark, "x")


def _session_without_checkpoint_folder(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_cluster_session_requires_checkpoint_folder():
    with pytest.raises(SparkmartError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(_session_without_checkpoint_folder("yarn"))


def test_local_session_falls_back_to_temporary_folder(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = _session_without_checkpoint_folder("local[2]")
    folder = get_checkpoint_folder(session)
    assert Path(folder).parent == tmp_path
    session.sparkContext.setCheckpointDir.assert_called_once_with(folder)


def test_run_concurrently_skips_pending_steps_after_failure(spark):
    started = []
    steps = {
        "first": lambda: started.append(1),
        "bad": lambda: 1 / 0,
        "last": started.clear,
    }
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, steps, width=1)
    assert started == [1]


def test_source_change_drops_derived_table_from_new_version_only(spark, target):
    publish(spark, target, a=1, a__sorted=1, b=1)
    publish(spark, target, b=2)
    publish(spark, target, a=2)
    assert get_row_counts(Snapshot(spark, target)) == {"a": 2, "b": 2}
    assert get_row_counts(Snapshot(spark, target, version=2)) == {
        "a": 1,
        "a__sorted": 1,
        "b": 2,
    }
    with pytest.raises(InputValidationError, match="no version 4"):
        Snapshot(spark, target, version=4)
