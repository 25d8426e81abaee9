"""Parquet table store with atomic multi-table commits.

Spark cannot update Parquet in place or commit several writes atomically. Each write therefore goes to
a new folder, and a small versioned manifest lists the folders that make up each table. Renaming the next
manifest into place commits all pending writes at once. Nothing is overwritten or deleted, so a
failed job leaves the tables unchanged and concurrent readers are unaffected.

    <location>/manifests/0000000007.json
    <location>/<table>/rows-<id>/[utc_day=2021-01-02/]part-*.parquet

The store assumes a single writer; a concurrent writer fails on commit.
"""

import json
import posixpath
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from wickyard.functions.times import utc_date
from wickyard.schemas import DATE
from wickyard.scratch import new_output_folder
from wickyard.sources.filesystem import FileSystem, make_unique_path
from wickyard.sources.tables import create_local_dataframe

MAX_FOLDERS_PER_DAY = 32
MAX_FILES_COPIED_PER_DAY = 32
_ROWS_DIR = "rows"
_PARTITION_COLUMN = "utc_day"
# A table without `dated_by` is tracked as a single partition with this name.
_DEFAULT_PARTITION = "all"


@dataclass(frozen=True)
class Table:
    """A table's name and schema.

    If `dated_by` is set, the table is partitioned by that column's UTC date. Its files are then sorted
    by `sorted_by`, which enables data skipping for filters on those columns.
    """

    name: str
    schema: StructType
    dated_by: str | None = None
    sorted_by: tuple[str, ...] = ()

    def day(self) -> Column:
        """Return the expression for a row's partition date."""
        is_date = self.schema[self.dated_by].dataType == DATE
        return col(self.dated_by) if is_date else utc_date(self.dated_by)

    def days_of(self, df: DataFrame) -> list[date]:
        """Collect the distinct partition dates in `df`. Only one value per date reaches the driver."""
        return [day for (day,) in df.select(self.day()).distinct().collect()]


class TableStore:
    """The latest committed tables at `location`, plus this instance's uncommitted writes.

    `notes` holds small JSON metadata values that are committed with the tables. After a failure,
    reopen the store to discard uncommitted changes.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._manifests = f"{self.location}/manifests"
        self._files = FileSystem(spark, location)
        self._open_latest()

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return table.name in self._folders

    def read(self, table: Table, days: Iterable[date | str] | None = None) -> DataFrame:
        """Read the table, optionally pruned to the partitions in `days`. A missing table reads as empty."""
        partitions = self._folders.get(table.name, {})
        folders = [
            folder
            for day in (partitions if days is None else days)
            for folder in partitions.get(str(day), [])
        ]
        if not folders:
            return create_local_dataframe(self.spark, table.schema)
        return self.spark.read.schema(table.schema).parquet(
            *(f"{self.location}/{folder}" for folder in folders)
        )

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        self._folders.setdefault(table.name, {})

    def clear(self, table: Table) -> None:
        """Truncate the table."""
        self._folders[table.name] = {}

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the whole table with `df`."""
        self._folders[table.name] = self._write(table, df)

    def replace_days(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the date partitions present in `df`."""
        self._folders[table.name] = {
            **self._folders.get(table.name, {}),
            **self._write(table, df),
        }

    def append(self, table: Table, df: DataFrame) -> None:
        """Append `df`. Existing rows are rewritten only to compact partitions fragmented by many appends."""
        self._add_folders(table, self._write(table, df))

    def revise_days(
        self,
        table: Table,
        days: Sequence[date],
        retained_df: DataFrame,
        new_df: DataFrame,
    ) -> None:
        """Overwrite the `days` partitions with `retained_df`, a subset of their rows, and append `new_df`.

        `new_df` may contain any date. Existing rows are already clustered by date, so `retained_df` is
        copied without a shuffle, except for partitions with too many files, which are compacted.
        """
        file_counts = Counter(
            posixpath.basename(posixpath.dirname(path))
            for path in retained_df.inputFiles()
        )
        if fragmented_days := [
            day
            for day in days
            if file_counts[f"{_PARTITION_COLUMN}={day}"] > MAX_FILES_COPIED_PER_DAY
        ]:
            needs_compaction = table.day().isin(fragmented_days)
            retained_df, new_df = retained_df.filter(~needs_compaction), new_df.select(
                *retained_df.columns
            ).union(retained_df.filter(needs_compaction))
        written_partitions = self._write(table, new_df, retained_df)
        for day in days:
            self._folders[table.name].pop(str(day), None)
        self._add_folders(table, written_partitions)

    def upsert(
        self, table: Table, df: DataFrame, keys: Sequence[str]
    ) -> list[date] | None:
        """Upsert `df` on `keys`, rewriting only the affected partitions. Return their dates, or None if unpartitioned.

        `df` is read several times, so it should be cheap to scan.
        """
        days = table.days_of(df) if table.dated_by else None
        existing_df = self.read(table, days)
        retained_df = existing_df.join(
            df, [existing_df[key].eqNullSafe(df[key]) for key in keys], "left_anti"
        )
        self.replace_days(table, retained_df.unionByName(df))
        return days

    def prepare(self) -> str:
        """Persist a prepared manifest for the pending writes, without making them visible to readers."""
        path = make_unique_path(self._manifests, self._next_version()) + ".ready"
        self._files.write_new(
            path, json.dumps({"tables": self._folders, "notes": self.notes}).encode()
        )
        return path

    def publish(self) -> None:
        """Atomically commit all pending writes."""
        self._files.rename_new(
            self.prepare(), f"{self._manifests}/{self._next_version()}.json"
        )
        self.version += 1

    def finish_interrupted(self) -> bool:
        """Complete the commit prepared by an interrupted job, if any. Call this before writing."""
        for name in self._files.names_in(self._manifests):
            if (
                name.startswith(self._next_version())
                and name.endswith(".ready")
                and self._is_complete(name)
            ):
                self._files.rename_new(
                    f"{self._manifests}/{name}",
                    f"{self._manifests}/{self._next_version()}.json",
                )
                self._open_latest()
                return True
        return False

    def unused_paths(self) -> list[str]:
        """List superseded or uncommitted paths. They are safe to delete in this order while no job is running.

        Manifests come first, so a prepared commit cannot be completed after its data is deleted.
        """
        referenced = {
            folder
            for partitions in self._folders.values()
            for folders in partitions.values()
            for folder in folders
        }
        referenced_parents = {posixpath.dirname(folder) for folder in referenced}

        def find_unreferenced(parent: str) -> Iterator[str]:
            for name in self._files.names_in(f"{self.location}/{parent}"):
                if (folder := f"{parent}/{name}") in referenced_parents:
                    yield from find_unreferenced(folder)
                elif folder not in referenced and name.startswith(
                    (_ROWS_DIR, _PARTITION_COLUMN)
                ):
                    yield f"{self.location}/{folder}"

        manifests = self._files.names_in(self._manifests)
        stale_manifests = (
            name
            for name in manifests
            if name < f"{self.version:010d}" or name.endswith(".ready")
        )
        folders = (path for table in self._folders for path in find_unreferenced(table))
        return [*(f"{self._manifests}/{name}" for name in stale_manifests), *folders]

    def _open_latest(self) -> None:
        committed = [
            name
            for name in self._files.names_in(self._manifests)
            if name.endswith(".json")
        ]
        manifest = (
            self._read_manifest(committed[-1])
            if committed
            else {"tables": {}, "notes": {}}
        )
        self.version = int(committed[-1].removesuffix(".json")) if committed else 0
        self.notes: dict[str, Any] = manifest["notes"]
        self._folders: dict[str, dict[str, list[str]]] = manifest["tables"]

    def _read_manifest(self, name: str) -> dict[str, Any]:
        return json.loads(self._files.read_bytes(f"{self._manifests}/{name}"))

    def _is_complete(self, name: str) -> bool:
        try:
            self._read_manifest(name)
        except json.JSONDecodeError:
            return False
        return True

    def _next_version(self) -> str:
        return f"{self.version + 1:010d}"

    def _add_folders(
        self, table: Table, written_partitions: dict[str, list[str]]
    ) -> None:
        partitions = self._folders.setdefault(table.name, {})
        for day, folders in written_partitions.items():
            partitions.setdefault(day, []).extend(folders)
        if fragmented_days := [
            day
            for day, folders in partitions.items()
            if len(folders) > MAX_FOLDERS_PER_DAY
        ]:
            self.replace_days(table, self.read(table, fragmented_days))

    def _write(
        self, table: Table, df: DataFrame, retained_df: DataFrame | None = None
    ) -> dict[str, list[str]]:
        folder = make_unique_path(table.name, _ROWS_DIR)
        path = f"{self.location}/{folder}"
        df = df.select(*table.schema.names).to(table.schema)
        if table.dated_by is None:
            df.write.parquet(path)
            return {_DEFAULT_PARTITION: [folder]}
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        partitioned_df = df.withColumn(_PARTITION_COLUMN, table.day()).hint(
            "rebalance", _PARTITION_COLUMN
        )
        if retained_df is not None:
            partitioned_df = (
                retained_df.withColumn(_PARTITION_COLUMN, table.day())
                .select(*partitioned_df.columns)
                .union(partitioned_df)
            )
        partitioned_df.sortWithinPartitions(
            _PARTITION_COLUMN, *table.sorted_by
        ).write.partitionBy(_PARTITION_COLUMN).parquet(path)
        partition_folders = [
            name
            for name in self._files.names_in(path)
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): [f"{folder}/{name}"]
            for name in partition_folders
        }


def open_store(spark: SparkSession, location: str | None, label: str) -> TableStore:
    """Open the store at `location`, defaulting to a new one named after `label` in the shared folder."""
    return TableStore(spark, location or new_output_folder(spark, label))


def publish_table(
    df: DataFrame, name: str, location: str | None, dated_by: str | None = None
) -> DataFrame:
    """Overwrite table `name` with `df`, commit, and read the table back."""
    table = Table(name, df.schema.toNullable(), dated_by)
    store = open_store(df.sparkSession, location, name)
    store.replace(table, df)
    store.publish()
    return store.read(table)
