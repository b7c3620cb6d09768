"""A directory of Parquet tables with atomic multi-table transactions.

Parquet cannot be updated in place, and overwriting a directory deletes it before the new rows are durable. So
every write goes to a new directory, and a small versioned manifest lists the directories that make up each
table. Readers follow the latest manifest; committing the next one is a single rename.
"""

from __future__ import annotations

import copy
import json
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, collect_set, count, lit
from pyspark.sql.types import StructType

from crowdtape.storage.files import COMPRESSION_OPTIONS, Location, WorkFolder

PARTITION_COLUMN = "period"
UNDATED_PARTITION = "undated"


@dataclass(frozen=True)
class Table:
    """A table definition. `period`, if set, returns the date expression used to partition the rows."""

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    period: Callable[[], Column] | None = None

    def partition(self) -> Column:
        """Return the expression for a row's partition value: an ISO date, or `undated`."""
        return (
            coalesce(self.period().cast("string"), lit(UNDATED_PARTITION))
            if self.period
            else lit(UNDATED_PARTITION)
        )

    def gather(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by partition to avoid small files, while still splitting very large partitions across tasks."""
        if not self.period:
            return rows
        with_partition_df = rows.withColumn(PARTITION_COLUMN, self.partition())
        return with_partition_df.hint("rebalance", PARTITION_COLUMN).drop(
            PARTITION_COLUMN
        )


@dataclass(frozen=True)
class WriteResult:
    """The number of rows written and the partitions that were appended to or overwritten."""

    rows: int = 0
    partitions: frozenset[str] = frozenset()

    def __add__(self, other: WriteResult) -> WriteResult:
        return WriteResult(self.rows + other.rows, self.partitions | other.partitions)


class ConcurrentWriteError(RuntimeError):
    """Another job committed first. None of this job's writes are visible, so it is safe to retry."""


def _version_file(root: Location, version: int) -> Location:
    return root / f"versions/{version:012d}.json"


class Snapshot:
    """All tables as of one version, and the progress markers committed with them. Version 0 is empty."""

    def __init__(self, root: Location, version: int):
        self.spark = root.spark
        self._root = root
        self.version = version
        manifest = (
            json.loads(_version_file(root, version).read_text()) if version else {}
        )
        self.marks: dict[str, Any] = manifest.get("marks", {})
        self._folders: dict[str, dict[str, list[str]]] = manifest.get("tables", {})
        self._listed: dict[tuple[str, ...], DataFrame] = {}

    def partitions(self, table: Table) -> list[str]:
        """Return the table's sorted partition names, or an empty list if it has no rows."""
        return sorted(self._folders.get(table.name, {}))

    def partitions_between(
        self, table: Table, start_date: date, end_date: date
    ) -> list[str]:
        """Return the partitions that may overlap the inclusive date range. Each is named after its first day."""
        candidates = [
            name
            for name in self.partitions(table)
            if name != UNDATED_PARTITION and name <= end_date.isoformat()
        ]
        lower_bound = max(
            (name for name in candidates if name <= start_date.isoformat()), default=""
        )
        return [name for name in candidates if name >= lower_bound]

    def paths(self, table: Table, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the table's Parquet directories, optionally limited to the given partitions."""
        partition_dirs = self._folders.get(table.name, {})
        selected = sorted(partition_dirs if partitions is None else partitions)
        return [
            f"{self._root.path}/{table.name}/{folder}"
            for name in selected
            for folder in partition_dirs.get(name, [])
        ]

    def superseded_paths(self) -> list[str]:
        """Return the directories from this or an earlier version that no table references any more.

        Jobs never delete them, as active readers may still need them. They can be removed once those readers finish.
        """
        unreferenced = []
        for table_name, partitions in self._folders.items():
            table_dir, referenced = self._root / table_name, {
                folder for folders in partitions.values() for folder in folders
            }
            for write_dir in table_dir.names():
                if (version_match := re.match(r"v(\d+)-", write_dir)) and int(
                    version_match[1]
                ) <= self.version:
                    existing = {
                        f"{write_dir}/{name}"
                        for name in (table_dir / write_dir).names()
                        if name.startswith(PARTITION_COLUMN)
                    }
                    unreferenced += [
                        f"{table_dir.path}/{folder}"
                        for folder in sorted(existing - referenced)
                    ]
        return unreferenced

    def read(self, table: Table, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the table, optionally limited to the given partitions. A table that was never written is empty."""
        return self._read_paths(table, self.paths(table, partitions))

    def _read_paths(self, table: Table, paths: list[str]) -> DataFrame:
        if not paths:
            # limit(0) tells the optimizer that the relation is empty, so it eliminates joins with this table.
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in table.schema
            )
            return self.spark.range(0).select(*null_columns).limit(0)
        # Data directories are immutable, so reuse the DataFrame to avoid listing their files again.
        if (cache_key := tuple(paths)) not in self._listed:
            self._listed[cache_key] = self.spark.read.schema(table.schema).parquet(
                *paths
            )
        return self._listed[cache_key]


class Transaction(Snapshot):
    """A snapshot that also sees its own uncommitted writes. Different tables may be written in parallel."""

    def __init__(self, root: Location, version: int):
        super().__init__(root, version)
        self._published = copy.deepcopy((self._folders, self.marks))
        self._made: list[WorkFolder] = []

    def write(
        self,
        table: Table,
        rows: DataFrame,
        replacing: Iterable[str] = (),
        gathered: bool = False,
    ) -> WriteResult:
        """Append rows to the table, dropping the previous contents of the partitions in `replacing`.

        Set `gathered` to skip the shuffle when the rows are already clustered by partition, as after `Table.gather`.
        """
        write_dir = WorkFolder(self._root / table.name, f"v{self.version + 1}")
        self._made.append(write_dir)
        rows = rows.select(table.schema.names).to(table.schema)
        rows = (rows if gathered else table.gather(rows)).withColumn(
            PARTITION_COLUMN, table.partition()
        )
        metrics = Observation()
        observed_df = rows.observe(
            metrics,
            count("*").alias("rows"),
            collect_set(PARTITION_COLUMN).alias("names"),
        )
        observed_df.write.options(**COMPRESSION_OPTIONS).partitionBy(
            PARTITION_COLUMN
        ).parquet(write_dir.path)

        replacing, written_partitions = frozenset(replacing), metrics.get["names"]
        if not written_partitions:
            write_dir.remove()
        if written_partitions or replacing:
            current_dirs = self._folders.get(table.name, {})
            updated_dirs = {
                name: list(folders)
                for name, folders in current_dirs.items()
                if name not in replacing
            }
            for name in written_partitions:
                updated_dirs.setdefault(name, []).append(
                    f"{write_dir.name}/{PARTITION_COLUMN}={name}"
                )
            self._folders[table.name] = updated_dirs
        return WriteResult(metrics.get["rows"], replacing.union(written_partitions))

    def written(self, table: Table) -> DataFrame:
        """Return the table's rows that were written by this transaction."""
        write_paths = tuple(folder.path for folder in self._made)
        return self._read_paths(
            table, [path for path in self.paths(table) if path.startswith(write_paths)]
        )

    def publish(self) -> None:
        """Commit all writes and progress markers atomically. No version is created if nothing changed."""
        if (self._folders, self.marks) == self._published:
            return
        version = self.version + 1
        staging_dir = WorkFolder(self._root, "draft")
        try:
            manifest_file = staging_dir / "version.json"
            manifest_file.create(
                json.dumps(
                    {"version": version, "marks": self.marks, "tables": self._folders}
                ).encode()
            )
            manifest_file.move_to(_version_file(self._root, version))
        except FileExistsError as error:
            self.discard()
            raise ConcurrentWriteError(
                f"Version {version} of {self._root.path} was published by another job"
            ) from error
        finally:
            staging_dir.remove()

    def discard(self) -> None:
        """Roll back by deleting the directories that this transaction wrote."""
        for folder in self._made:
            folder.remove()


class Warehouse:
    """A collection of versioned tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root.rstrip("/"))
        self._seen_version = 0

    def _latest_version(self) -> int:
        """Probe forward from the last known version, so that a long-running stream does not list every manifest."""
        version = self._seen_version
        if not _version_file(self.root, version).exists():
            manifest_names = (self.root / "versions").names()
            version = (
                int(manifest_names[-1].removesuffix(".json")) if manifest_names else 0
            )
        while _version_file(self.root, version + 1).exists():
            version += 1
        self._seen_version = version
        return version

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot, for consistent reads across tables."""
        return Snapshot(self.root, self._latest_version())

    def read(self, table: Table) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits, or rolls back if it raises."""
        transaction = Transaction(self.root, self._latest_version())
        try:
            yield transaction
        except Exception:
            transaction.discard()
            raise
        transaction.publish()
