"""Intermediate results that outlive any executor, kept under ``spark.checkpoint.dir``."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from sparkmart.errors import SparkmartError
from sparkmart.sources.files import ManagedFolder

_lock = Lock()
_application_folders: dict[str, ManagedFolder] = {}


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise SparkmartError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="sparkmart-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def _get_application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _application_folders:
            folder = ManagedFolder(spark, get_checkpoint_folder(spark), "sparkmart-")
            folder.remove_at_exit()
            _application_folders[app_id] = folder
        return _application_folders[app_id].path


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    return ManagedFolder(spark, _get_application_folder(spark), f"{prefix}-").path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame to avoid recomputation and keep its partitions stable."""
    _get_application_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, parent: str | None = None, **options: str) -> DataFrame:
    """Materialize a DataFrame as Parquet for column pruning and accurate planner size estimates."""
    spark = rows.sparkSession
    path = ManagedFolder(spark, parent or _get_application_folder(spark), "stage-").path
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield a ``stage`` function whose output is deleted when the context exits."""
    folder = ManagedFolder(spark, _get_application_folder(spark), "job-")
    try:
        yield partial(stage, parent=folder.path)
    finally:
        folder.remove()
