"""Executor-side file I/O on shared storage, for formats that have no Spark data source."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from sparkmart.errors import PublishConflictError
from sparkmart.sources import files

_BUFFER_BYTES = 1 << 20


def prepare_output_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path of an output folder. Raise if the folder is not empty."""
    if files.list_names(spark, folder):
        raise PublishConflictError(f"{folder} is not empty")
    return files.qualify_path(spark, folder)


def _resolve_filesystem(address: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path, escaping it and mapping s3a/s3n to s3."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", address), safe=":/@"))


def open_file(address: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(address)
    return fs.open_input_file(path)


def get_part_file_name(suffix: str) -> str:
    """Return the current partition's file name, which is stable across task attempts."""
    return f"part-{TaskContext.get().partitionId():06d}{suffix}"


@contextmanager
def create_file(address: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file, then rename it on success.

    A failed task leaves no visible partial file, and a retried task overwrites its own output.
    """
    fs, path = _resolve_filesystem(address)
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid4().hex}.draft"
    fs.create_dir(folder)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, path)
