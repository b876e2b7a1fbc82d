"""Parquet tables with atomic commits.

New rows are always written to a new directory. A small manifest lists each table's directories, and
changes become visible to readers only when the next manifest is published. A job that fails before
then leaves the previous version intact. Each store supports only one writer at a time.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession

from tallyworks.sources import folders
from tallyworks.sources.files import write_parquet
from tallyworks.sources.tables import Table

# Compact a partition once it has this many appends, to keep the manifest small.
MAX_APPENDS = 64

_DEFAULT_PARTITION = "all"


class Snapshot:
    """The latest committed version of the tables at ``path``, plus any uncommitted changes.

    ``properties`` holds small job metadata values that are committed together with the tables.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._manifests = f"{path}/manifests"
        manifest = {"version": 0, "properties": {}, "tables": {}}
        if manifest_files := folders.children(spark, self._manifests):
            manifest = json.loads(
                folders.read_small_file(
                    spark, f"{self._manifests}/{manifest_files[-1]}"
                )
            )
        self.version: int = manifest["version"]
        self.properties: dict[str, int] = manifest["properties"]
        self._folders: dict[str, dict[str, str]] = manifest["tables"]

    def partitions(self, table: Table) -> list[str]:
        """Return the table's sorted partition names."""
        return sorted(set(map(_partition_of, self._folders.get(table.name, {}))))

    def read(self, table: Table, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the table, or only the given partitions. The result is empty if the table was never written."""
        selected = set(self.partitions(table) if partitions is None else partitions)
        entries = self._folders.get(table.name, {})
        return self._read_folders(
            table,
            [
                entries[name]
                for name in sorted(entries)
                if _partition_of(name) in selected
            ],
        )

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        self.drop(table)
        self.append(table, rows)

    def replace_partitions(
        self,
        table: Table,
        partitions: Iterable[str],
        rows: DataFrame,
        partition_by: Column,
    ) -> None:
        """Replace ``partitions`` with ``rows``. Partition values must be dates, numbers or path-safe strings.

        Other existing partitions are not read or rewritten, so ``rows`` must not contain data for them.
        """
        self.drop(table, partitions)
        remaining_partitions = set(self.partitions(table))
        if conflicts := remaining_partitions.intersection(
            self.append_partitions(table, rows, partition_by)
        ):
            raise ValueError(
                f"Rows for partitions of {table.name} that are not replaced: {sorted(conflicts)}"
            )

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append rows to an unpartitioned table and return a DataFrame over the written files."""
        directory = self._next_folder(table)
        write_parquet(rows, f"{self._path}/{directory}")
        self._enter(table, {_DEFAULT_PARTITION: directory})
        return self._read_folders(table, [directory])

    def append_partitions(
        self, table: Table, rows: DataFrame, partition_by: Column, gather: bool = True
    ) -> list[str]:
        """Append rows and return the names of the partitions written. See ``write_parquet`` for ``gather``."""
        directory = self._next_folder(table)
        target = f"{self._path}/{directory}"
        write_parquet(
            rows.withColumn("part", partition_by), target, ["part"], gather=gather
        )
        new_dirs = {
            name.removeprefix("part="): f"{directory}/{name}"
            for name in folders.children(self._spark, target)
        }
        self._enter(table, new_dirs)
        return list(new_dirs)

    def drop(self, table: Table, partitions: Iterable[str] | None = None) -> None:
        """Drop the given partitions (default: all). Their files stay in storage; see :meth:`superseded_paths`."""
        dropped = set(self.partitions(table) if partitions is None else partitions)
        entries = self._folders.get(table.name, {})
        remaining = {
            name: directory
            for name, directory in entries.items()
            if _partition_of(name) not in dropped
        }
        self._folders = self._folders | {table.name: remaining}

    def merge_appends(
        self,
        table: Table,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        at_least: int | None = None,
    ) -> list[str]:
        """Compact partitions with ``at_least`` or more appends, applying ``merge_fn``, and return their names."""
        append_counts = Counter(map(_partition_of, self._folders.get(table.name, {})))
        partitions_to_compact = sorted(
            name for name, n in append_counts.items() if n >= (at_least or MAX_APPENDS)
        )
        for name in partitions_to_compact:
            directory = self._next_folder(table)
            write_parquet(
                merge_fn(self.read(table, [name])).hint("rebalance"),
                f"{self._path}/{directory}",
            )
            self.drop(table, [name])
            self._enter(table, {name: directory})
        return partitions_to_compact

    def publish(self) -> None:
        """Commit all pending changes atomically by writing a new manifest."""
        self.version += 1
        manifest = {
            "version": self.version,
            "properties": self.properties,
            "tables": self._folders,
        }
        name = f"{_format_version(self.version)}.json"
        folders.write_small_file_atomically(
            self._spark, self._manifests, name, json.dumps(manifest, indent=1)
        )

    def superseded_paths(self) -> list[str]:
        """Return the manifests and data directories of earlier versions that this version does not reference.

        They are not deleted here because readers may still be using an earlier version.
        """
        referenced = {
            directory
            for table in self._folders.values()
            for directory in table.values()
        }
        unreferenced = [
            f"manifests/{name}" for name in self._earlier_children("manifests")
        ]
        for table in self._folders:
            for directory in (
                f"{table}/{name}" for name in self._earlier_children(table)
            ):
                subdirs = {
                    f"{directory}/{part}"
                    for part in folders.children(
                        self._spark, f"{self._path}/{directory}"
                    )
                }
                if subdirs & referenced:
                    unreferenced += sorted(subdirs - referenced)
                elif directory not in referenced:
                    unreferenced.append(directory)
        return [f"{self._path}/{path}" for path in unreferenced]

    def _enter(self, table: Table, new_dirs: dict[str, str]) -> None:
        """Register new directories. The mappings are copy-on-write, so shallow copies are unaffected."""
        entries = {
            f"{name}@{uuid.uuid4().hex[:12]}": directory
            for name, directory in new_dirs.items()
        }
        self._folders = self._folders | {
            table.name: self._folders.get(table.name, {}) | entries
        }

    def _read_folders(self, table: Table, directories: list[str]) -> DataFrame:
        paths = [f"{self._path}/{directory}" for directory in directories]
        return (
            self._spark.read.schema(table.schema).parquet(*paths)
            if paths
            else table.empty(self._spark)
        )

    def _earlier_children(self, directory: str) -> list[str]:
        names = folders.children(self._spark, f"{self._path}/{directory}")
        return [name for name in names if name < _format_version(self.version)]

    def _next_folder(self, table: Table) -> str:
        return (
            f"{table.name}/{_format_version(self.version + 1)}-{uuid.uuid4().hex[:12]}"
        )


def _format_version(version: int) -> str:
    return f"{version:010d}"


def _partition_of(entry: str) -> str:
    return entry.partition("@")[0]
