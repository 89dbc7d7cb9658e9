"""Parquet tables with atomic writes.

Overwriting a Parquet folder deletes the old rows before the new ones exist. Instead, each write goes to
a new folder, and a small numbered commit file then lists the folders that make up the table::

    dm_account_turnover_f/
        write=w5c1f.../on_date=2018-01-09/part-....parquet
        _commits/0000000001.json

As a result, a failed job leaves the table unchanged, a job can read the table it overwrites, and existing
DataFrames keep reading their snapshot. Files are never deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import reduce
from itertools import zip_longest
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc

from tallyhouse.folders import Folder
from tallyhouse.operators.merge import upsert
from tallyhouse.schemas import TableSpec

PartitionValue = date | int | str
CommitMetadata = Mapping[str, Any]

_UNPARTITIONED = ""


@dataclass(frozen=True)
class Commit:
    """A table snapshot. ``folders`` is keyed by partition value; an empty list marks an empty partition.

    ``amendments`` lists merge-on-read folders, oldest first, whose rows replace earlier rows with the same key.
    """

    number: int = 0
    schema: str | None = None
    attached: str | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    amendments: dict[str, list[str]] = field(default_factory=dict)


class Table:
    """A versioned Parquet table. Every write accepts ``notes``, metadata committed atomically with the data."""

    def __init__(self, spark: SparkSession, spec: TableSpec, location: str) -> None:
        self.spark = spark
        self.spec = spec
        self.folder = Folder(spark, location)
        self._commits = Folder(spark, self.folder.path("_commits"))
        commit_files = self._commits.find("*.json")
        self._latest = self._load(commit_files[-1]) if commit_files else Commit()
        self._last_scan: tuple[list[str], DataFrame | None] = [], None

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def version(self) -> int:
        """The latest commit number, incremented on every write."""
        return self._current().number

    @property
    def notes(self) -> CommitMetadata:
        return self._current().notes

    @property
    def pieces(self) -> dict[str, int]:
        """The folder count for each written partition, including empty partitions."""
        commit = self._current()
        partitions = commit.folders.keys() | commit.amendments.keys()
        return {
            value: len(commit.folders.get(value, []) + commit.amendments.get(value, []))
            for value in partitions
        }

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists:
            self.publish(self._current())

    def attach(self, location: str) -> None:
        """Create the table from an existing Parquet dataset without copying or modifying its files."""
        if self.exists:
            raise FileExistsError(f"{self.spec.full_name} already exists")
        self.publish(
            replace(self._current(), attached=Folder(self.spark, location).location)
        )

    def read(self, partitions: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``. Later writes do not affect the result."""
        commit = self._current()
        selected = None if partitions is None else {str(value) for value in partitions}
        base_df = self._read_unamended(commit, selected)
        amendments = (
            folders
            for value, folders in commit.amendments.items()
            if selected is None or value in selected
        )
        layers = [
            self._scan(list(filter(None, folders))).withColumn("_layer", lit(layer))
            for layer, folders in enumerate(zip_longest(*amendments))
        ]
        return (
            upsert(base_df, reduce(DataFrame.union, layers), self.spec.key, ["_layer"])
            if layers
            else base_df
        )

    def count_by_partition(self, partitions: Iterable[PartitionValue]) -> Counter:
        """Return the row count per partition, read from the Parquet footers."""
        return Counter(
            dict(self.read(partitions).groupBy(self.spec.partition).count().collect())
        )

    def overwrite(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Replace all rows."""
        self.publish(self.draft(df), notes)

    def overwrite_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[PartitionValue],
        notes: CommitMetadata | None = None,
    ) -> None:
        """Overwrite only the given partitions. Any that have no rows in ``df`` become empty."""
        self.publish(self.draft(df, partitions), notes)

    def draft(
        self, df: DataFrame, partitions: Iterable[PartitionValue] | None = None
    ) -> Commit:
        """Stage an overwrite of the whole table or the given partitions without committing it."""
        commit = self._current()
        written = self._write(df)
        if partitions is None:
            return replace(commit, attached=None, folders=written, amendments={})
        cleared = {str(value): [] for value in partitions}
        if unexpected := written.keys() - cleared.keys():
            raise ValueError(
                f"{self.spec.full_name}: rows outside the replaced partitions: {sorted(unexpected)}"
            )
        amendments = {
            value: folders
            for value, folders in commit.amendments.items()
            if value not in cleared
        }
        return replace(
            commit, folders=commit.folders | cleared | written, amendments=amendments
        )

    def publish(self, staged: Commit, notes: CommitMetadata | None = None) -> None:
        """Commit a staged write. Fails if the table has changed since staging began."""
        commit = replace(
            staged,
            number=staged.number + 1,
            schema=self.spec.ddl,
            notes={**staged.notes, **(notes or {})},
        )
        self._commits.publish_text(
            _commit_name(commit.number), json.dumps(asdict(commit))
        )
        self._latest = commit

    def append(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Append rows to the table."""
        commit = self._current()
        if commit.attached and self.spec.partition:
            # A partition is read from either the attached dataset or the table's own folders, never both.
            self.overwrite(
                self.read().unionByName(df.select(*self.spec.columns)), notes
            )
            return
        updated = {
            value: commit.folders.get(value, []) + folders
            for value, folders in self._write(df).items()
        }
        self.publish(replace(commit, folders=commit.folders | updated), notes)

    def amend(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Upsert rows by key, writing only ``df``. Amendments are merged on read until an overwrite compacts them."""
        commit = self._current()
        folders = dict(commit.folders)
        amendments = dict(commit.amendments)
        for value, written in self._write(df).items():
            if commit.attached or folders.get(value):
                amendments[value] = amendments.get(value, []) + written
            else:
                folders[value] = written
        self.publish(replace(commit, folders=folders, amendments=amendments), notes)

    def annotate(self, notes: CommitMetadata) -> None:
        """Commit metadata without changing any rows."""
        self.publish(self._current(), notes)

    def unused_folders(self) -> list[str]:
        """List folders orphaned by overwrites and failed writes. Safe to delete while no job is using the table."""
        commit = self._current()
        used = {
            folder
            for folders in (*commit.folders.values(), *commit.amendments.values())
            for folder in folders
        }
        pattern = (
            f"write=*/{self.spec.partition}=*" if self.spec.partition else "write=*"
        )
        return [
            self.folder.path(folder)
            for folder in self.folder.find(pattern)
            if folder not in used
        ]

    def _read_unamended(self, commit: Commit, partitions: set[str] | None) -> DataFrame:
        selected = commit.folders.keys() if partitions is None else partitions
        folders = sorted(
            folder for value in selected for folder in commit.folders.get(value, [])
        )
        if not commit.attached:
            return self._scan(folders)
        attached_df = self.spark.read.schema(self.spec.ddl).parquet(commit.attached)
        if self.spec.partition:
            attached_df = attached_df.filter(
                f"NOT {self._in_partitions(commit.folders)}"
            )
        if partitions is not None:
            attached_df = attached_df.filter(self._in_partitions(partitions))
        return (
            self._scan(folders).unionByName(attached_df)
            if folders
            else attached_df.selectExpr(*self.spec.columns)
        )

    def _scan(self, folders: list[str]) -> DataFrame:
        """Read the given folders. They are immutable, so the last scan is reused to avoid listing files again."""
        if not folders:
            return self.spark.createDataFrame([], self.spec.ddl).limit(0)
        cached_folders, df = self._last_scan
        if cached_folders != folders:
            reader = self.spark.read.schema(self.spec.ddl).option(
                "basePath", self.folder.location
            )
            df = reader.parquet(*map(self.folder.path, folders)).selectExpr(
                *self.spec.columns
            )
            self._last_scan = folders, df
        return df

    def _write(self, df: DataFrame) -> dict[str, list[str]]:
        """Write rows to a new folder, which is not visible to readers until it is committed."""
        write_dir = f"write=w{uuid.uuid4().hex}"
        partition_col = self.spec.partition
        df = df.selectExpr(*self.spec.casts)
        if not partition_col:
            df.write.parquet(self.folder.path(write_dir), compression="zstd")
            return {_UNPARTITIONED: [write_dir]}
        # Rebalance by week when rows repeat daily, so the repeated values compress well in the shuffle.
        rebalance_key = (
            trunc(partition_col, "week")
            if self.spec.repeats_daily
            else col(partition_col)
        )
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        rebalanced_df = (
            df.withColumn("_batch", rebalance_key)
            .hint("rebalance", col("_batch"))
            .drop("_batch")
        )
        rebalanced_df.write.parquet(
            self.folder.path(write_dir), partitionBy=partition_col, compression="zstd"
        )
        return {
            folder.rpartition("=")[2]: [folder]
            for folder in self.folder.find(f"{write_dir}/{partition_col}=*")
        }

    def _in_partitions(self, values: Iterable[str]) -> str:
        partition_type = next(
            column.type
            for column in self.spec.fields
            if column.name == self.spec.partition
        )
        literals = ", ".join(f"CAST('{value}' AS {partition_type})" for value in values)
        return f"({self.spec.partition} IN ({literals}))" if literals else "false"

    def _current(self) -> Commit:
        while self._commits.has(name := _commit_name(self._latest.number + 1)):
            self._latest = self._load(name)
        return self._latest

    def _load(self, name: str) -> Commit:
        return Commit(**json.loads(self._commits.read_text(name)))


def _commit_name(version: int) -> str:
    return f"{version:010d}.json"
