"""Atomic publishing of multiple Parquet tables.

Every write goes to a new folder, ``<target>/<table>/run=<id>``. Readers use the latest manifest
in ``<target>/_versions``, which lists the folders of each table, so a single file rename commits
all tables together. Published folders are never modified or deleted. A table named
``<table>__<purpose>`` is derived from ``<table>`` and is dropped whenever that base table changes.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.errors import InputValidationError, PublishConflictError
from sparkmart.session import run_concurrently
from sparkmart.sources import files
from sparkmart.sources.scratch import new_scratch_folder

_VERSIONS_FOLDER = "_versions"
_RUN_PREFIX = "run="


@dataclass(frozen=True)
class StoredTable:
    """A table's manifest entry.

    ``folders`` lists one folder per run and partition. A partially rewritten folder is listed as
    its remaining files instead.
    """

    ddl: str
    folders: list[str]
    partition_by: str | None = None
    key_shares: dict[str, list] | None = None

    def read(self, spark: SparkSession, *extra_columns: str) -> DataFrame:
        """Read the table, adding ``extra_columns`` expressions such as ``_metadata`` fields."""

        def scan(folders: list[str], **options: str) -> DataFrame:
            df = spark.read.schema(self.ddl).options(**options).parquet(*folders)
            return df.selectExpr("*", *extra_columns) if extra_columns else df

        if not (self.partition_by and self.folders):
            return scan(self.folders)
        by_base_path = defaultdict(list)
        for folder in self.folders:
            by_base_path[folder.rpartition(f"/{_RUN_PREFIX}")[0]].append(folder)
        dfs = (
            scan(folders, basePath=base).drop("run")
            for base, folders in by_base_path.items()
        )
        return reduce(DataFrame.unionByName, dfs)

    def moved(self, old: str, new: str) -> StoredTable:
        """Return a copy of this entry with the path prefix ``old`` replaced by ``new``."""
        folders = [
            new + f[len(old) :] if f.startswith(f"{old}/") else f for f in self.folders
        ]
        return replace(self, folders=folders)


class Snapshot:
    """A target's tables at one version (the latest by default), isolated from later commits."""

    def __init__(self, spark: SparkSession, target: str, version: int | None = None):
        self.spark = spark
        self.target = files.qualify_path(spark, str(target))
        self.version = 0
        self.tables: dict[str, StoredTable] = {}
        self.notes: dict[str, Any] = {}
        names = files.list_names(spark, f"{self.target}/{_VERSIONS_FOLDER}")
        versions = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        if version is not None and version not in versions:
            raise InputValidationError(f"{self.target} has no version {version}")
        if versions:
            self.version = version or versions[-1]
            manifest = json.loads(
                files.read_text(spark, self._manifest_path(self.version))
            )
            self.notes = manifest["notes"]
            self.tables = {
                name: StoredTable(**entry).moved(".", self.target)
                for name, entry in manifest["tables"].items()
            }

    def read(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise InputValidationError(f"{self.target} has no published table {name}")
        return self.tables[name].read(self.spark)

    def not_yet_in(self, name: str, rows: DataFrame, *keys: str) -> DataFrame:
        """Return rows whose key is not in the table (null-safe), for idempotent appends."""
        if name not in self.tables:
            return rows
        seen = self.read(name).selectExpr(
            *(f"{column} AS seen_{column}" for column in keys)
        )
        return rows.join(
            seen, F.expr(" AND ".join(f"{c} <=> seen_{c}" for c in keys)), "left_anti"
        )

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from old versions and aborted runs, for retention cleanup."""
        referenced = {
            re.sub(f"(.*/{_RUN_PREFIX}[^/]+)/.*", r"\1", folder)
            for table in self.tables.values()
            for folder in table.folders
        }
        run_folders = (
            f"{self.target}/{name}/{run}"
            for name in files.list_names(self.spark, self.target)
            for run in files.list_names(self.spark, f"{self.target}/{name}")
            if run.startswith(_RUN_PREFIX)
        )
        return [folder for folder in run_folders if folder not in referenced]

    def _manifest_path(self, version: int) -> str:
        return f"{self.target}/{_VERSIONS_FOLDER}/{version:012d}.json"


class Publication(Snapshot):
    """A transaction that publishes the next version of a target. Use it as a context manager.

    Reads include uncommitted writes, so they can be validated first. Exiting the block commits
    them; an exception rolls them back. Tables that are not written carry over unchanged. If no
    target is given, a new scratch folder is used.
    """

    def __init__(self, spark: SparkSession, target: str | None):
        super().__init__(spark, target or new_scratch_folder(spark, "trial"))
        self._written: list[files.ManagedFolder] = []

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        **options: str,
    ) -> DataFrame:
        """Overwrite a table and return a DataFrame over the written files."""
        self.tables[name] = self._store(name, rows, partition_by, **options)
        return self.read(name)

    def write_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently, and return the written tables."""

        def build_and_write(name: str) -> DataFrame:
            return self.write(name, builders[name]())

        return run_concurrently(
            self.spark, {name: partial(build_and_write, name) for name in builders}
        )

    def append(self, name: str, rows: DataFrame, **options: str) -> DataFrame:
        """Append rows without rewriting existing files; return a DataFrame over the new files."""
        existing = self.tables.get(name, StoredTable("", []))
        added = self._store(name, rows, existing.partition_by, **options)
        self.tables[name] = replace(
            existing, ddl=added.ddl, folders=existing.folders + added.folders
        )
        return added.read(self.spark)

    def take_files(
        self, name: str, filter_rows: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Remove files containing matching rows from the manifest, for a copy-on-write update.

        Return all rows in those files, so the caller can modify and re-append them.
        """
        table = self.tables[name]
        matched_df = filter_rows(table.read(self.spark, "_metadata.file_path AS _file"))
        file_rows = matched_df.select("_file").distinct().collect()
        matched_files = {
            files.qualify_path(self.spark, unquote(uri)) for (uri,) in file_rows
        }
        ancestors = {
            path[:end]
            for path in matched_files
            for end, char in enumerate(path)
            if char == "/"
        }

        def list_retained_paths(path: str) -> list[str]:
            if path not in ancestors:
                return [] if path in matched_files else [path]
            children = (
                n
                for n in files.list_names(self.spark, path)
                if not n.startswith(("_", "."))
            )
            return [
                p for child in children for p in list_retained_paths(f"{path}/{child}")
            ]

        retained_paths = [
            path for folder in table.folders for path in list_retained_paths(folder)
        ]
        self.tables[name] = replace(table, folders=retained_paths)
        self._drop_derived(name)
        return replace(table, folders=sorted(matched_files)).read(self.spark)

    def __enter__(self) -> Publication:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is None and self._commit():
            return
        for folder in self._written:
            folder.remove()
        if exc_type is None:
            raise PublishConflictError(
                f"another writer published to {self.target} during this run"
            )

    def _drop_derived(self, name: str) -> None:
        for derived in [
            other for other in list(self.tables) if other.startswith(f"{name}__")
        ]:
            del self.tables[derived]

    def _store(
        self, name: str, rows: DataFrame, partition_by: str | None, **options: str
    ) -> StoredTable:
        run = files.ManagedFolder(
            self.spark, f"{self.target}/{name}", f"{_RUN_PREFIX}v{self.version + 1}-"
        )
        self._written.append(run)
        self._drop_derived(name)
        rows.write.options(**options).parquet(run.path, partitionBy=partition_by)
        ddl = ", ".join(
            f"{field.name} {field.dataType.simpleString()}" for field in rows.schema
        )
        if not partition_by:
            return StoredTable(ddl, [run.path])
        names = files.list_names(self.spark, run.path)
        folders = [
            f"{run.path}/{entry}"
            for entry in names
            if entry.startswith(f"{partition_by}=")
        ]
        return StoredTable(ddl, folders, partition_by)

    def _commit(self) -> bool:
        tables = {
            name: asdict(t.moved(self.target, ".")) for name, t in self.tables.items()
        }
        manifest = json.dumps(
            {"tables": tables, "notes": self.notes}, indent=1, sort_keys=True
        )
        return files.create_text(
            self.spark, self._manifest_path(self.version + 1), manifest
        )
