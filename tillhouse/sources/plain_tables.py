"""Plain Parquet tables with idempotent appends, upserts, and full or per-partition overwrites.

A table directory holds only current rows, so any reader can load it by path. Writes are staged in a sibling ``home``
directory and committed by rename; an interrupted commit is completed the next time the table is used.
Writes are versioned, and versions that are already committed are skipped. Each table supports one writer at a time.

Overwritten files are deleted if the same run wrote them. Files from earlier runs are never deleted: they are archived
under ``displaced`` in the home directory and are no longer read.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tillhouse.sources.folders import Folder, OwnedFolder, persisted

# Boolean tombstone column for upserts: true deletes the row's key from the table.
REMOVED = "is_removed"

# The partition column of keyed tables and append logs, and the column that identifies each write within a log's day.
PART = "part"
_WRITE_NO = "write_no"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PENDING, _STORED = "pending-", "stored-"

# Partition values in Spark's string format. They are numbers, dates or null, so they need no escaping.
Partitions = Sequence[str | None]


class PlainTable:
    """A table in which each write overwrites either all rows or selected partitions."""

    def __init__(
        self,
        folder: Folder,
        partition_by: str | None = None,
        home: Folder | None = None,
    ):
        self.folder = folder
        self.partition_by = partition_by
        self.home = home or folder.parent / f"_{folder.name}"
        self._own_paths: set[str] = set()

    def version(self) -> int:
        """Complete any interrupted commit and return the latest version, or -1 before the first write."""
        names = self.home.names()
        for pending_version in _parse_sequence_numbers(names, _PENDING):
            self._move_in(pending_version)
            return pending_version
        return max(_parse_sequence_numbers(names, _STORED), default=-1)

    def exists(self) -> bool:
        return self.version() >= 0

    def partitions(self) -> list[str]:
        """Return the values of the existing partitions."""
        prefix = f"{self.partition_by}="
        return [
            name.removeprefix(prefix)
            for name in self.folder.names()
            if name.startswith(prefix)
        ]

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the others."""
        if not self.exists():
            raise FileNotFoundError(f"no table at {self.folder.path}")
        folders = (
            [self.folder]
            if partitions is None
            else [self.folder / name for name in self._names(partitions)]
        )
        schema = self.folder.read_schema()
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.path
        )
        df = reader.parquet(*(folder.path for folder in folders if folder.exists()))
        return df.select(*(name for name in schema.names if name != PART))

    def replace(
        self,
        df: DataFrame,
        version: int | None = None,
        partitions: Partitions | None = None,
    ) -> bool:
        """Overwrite the table, or only the given partitions, which must cover every row of ``df``.

        Returns False without evaluating ``df`` if the version is already committed.
        """
        latest_version = self.version()
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            return False
        partition_by = [self.partition_by] if self.partition_by else []
        # Coalesce small partitions and split skewed ones, so that the file count scales with the data size.
        rebalanced_df = df.hint("rebalance", *partition_by) if partition_by else df
        staging_name = (
            f"{_PENDING}{version}.{'whole' if partitions is None else 'parts'}"
        )
        self.home.write_rows(
            staging_name, rebalanced_df, partition_by, self._names(partitions or ())
        )
        self._own_paths.add((self.home / staging_name).path)
        self._move_in(version)
        return True

    def _names(self, partitions: Partitions) -> list[str]:
        return [
            f"{self.partition_by}={_NULL_PARTITION if value is None else value}"
            for value in partitions
        ]

    def _move_in(self, version: int) -> None:
        marker = self.home / f"{_STORED}{version}"
        for previous_version in set(
            _parse_sequence_numbers(self.home.names(), _STORED)
        ) - {version}:
            (self.home / f"{_STORED}{previous_version}").move_to(marker)
        marker.create()

        staged_table, staged_partitions = (
            self.home / f"{_PENDING}{version}.{scope}" for scope in ("whole", "parts")
        )
        if staged_table.exists():
            self._put(staged_table, self.folder)
        else:
            for name in staged_partitions.names():
                self._put_entry(staged_partitions / name, version)
            self._displace(staged_partitions)

    def _put_entry(self, entry: Folder, version: int) -> None:
        self._put(entry, self.folder / entry.name)

    def _put(self, source: Folder, target: Folder) -> None:
        if target.exists():
            self._displace(target)
        if self._is_own(source) and not self._is_own(target):
            self._own_paths.add(target.path)
        source.move_to(target)
        self._own_paths.discard(source.path)

    def _displace(self, folder: Folder) -> None:
        # Always rename before deleting, so that a crash never leaves a partially deleted directory in the table.
        archive_dir = OwnedFolder.reserve(self.home / "displaced", uuid.uuid4().hex)
        folder.move_to(archive_dir)
        if self._is_own(folder):
            archive_dir.remove()
        self._own_paths.discard(folder.path)

    def _is_own(self, folder: Folder) -> bool:
        return not self._own_paths.isdisjoint(
            (folder.path, folder.path.rpartition("/")[0])
        )


class KeyedTable(PlainTable):
    """A table with one row per key, where an upsert rewrites only the affected partitions.

    ``part`` is the partition expression. It defaults to a hash of the keys; a date suits time-correlated keys.
    """

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str],
        part: Column | None = None,
        home: Folder | None = None,
    ):
        super().__init__(folder, PART, home)
        self.keys = tuple(keys)
        self.part = hash_partition(keys) if part is None else part

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the partitions that the rows of ``df`` map to."""
        return self.read(distinct_partition_values(df, self.part))

    def upsert(self, changes: DataFrame, version: int | None = None) -> bool:
        """Upsert ``changes`` into the affected partitions and delete the keys flagged as ``REMOVED``.

        A row that moves to another partition needs a tombstone in its old partition. Returns False without
        evaluating ``changes`` if the version is already committed.
        """
        latest_version = self.version()
        if version is not None and version <= latest_version:
            return False
        upserts = (
            changes.filter(~col(REMOVED)).drop(REMOVED)
            if REMOVED in changes.columns
            else changes
        )
        if latest_version < 0:
            return self.replace(upserts.withColumn(PART, self.part), version)
        with persisted(changes):
            partitions = distinct_partition_values(changes, self.part)
            target = self.read(partitions)
            unchanged = target.join(
                changes,
                [target[key].eqNullSafe(changes[key]) for key in self.keys],
                "left_anti",
            )
            return self.replace(
                unchanged.unionByName(upserts).withColumn(PART, self.part),
                version,
                partitions,
            )


class AppendLog(PlainTable):
    """An append-only table partitioned by ``date_col``, so that lookback queries scan only the requested days."""

    def __init__(self, folder: Folder, date_col: Column):
        super().__init__(folder, PART)
        self._day = date_col

    def append(self, df: DataFrame, version: int) -> bool:
        """Append ``df``. Returns False without evaluating it if the version is already committed."""
        return self.replace(df.withColumn(PART, self._day), version, partitions=())

    def read_write(self, version: int) -> DataFrame:
        """Read the rows appended by one version. This checks every date partition, so it is intended for restarts."""
        folders = (
            self.folder / name / f"{_WRITE_NO}={version}"
            for name in self._names(self.partitions())
        )
        reader = self.folder.spark.read.schema(self.folder.read_schema())
        return reader.parquet(
            *(folder.path for folder in folders if folder.exists())
        ).drop(PART)

    def _put_entry(self, entry: Folder, version: int) -> None:
        if entry.name.startswith(f"{PART}="):
            entry.move_to(self.folder / entry.name / f"{_WRITE_NO}={version}")
        else:
            super()._put_entry(entry, version)


def hash_partition(keys: Sequence[str], num_partitions: int = 16) -> Column:
    """Return an expression that hashes the key columns into one of ``num_partitions`` partitions."""
    return pmod(xxhash64(*keys), lit(num_partitions))


def distinct_partition_values(df: DataFrame, partition_expr: Column) -> Partitions:
    """Collect the distinct partition values. Cardinality is bounded by the date range or a fixed partition count."""
    values_df = df.select(partition_expr.alias("value")).distinct()
    return [
        row.value for row in values_df.select(col("value").cast("string")).collect()
    ]


def _parse_sequence_numbers(names: Sequence[str], prefix: str) -> list[int]:
    return [
        int(name.removeprefix(prefix).partition(".")[0])
        for name in names
        if name.startswith(prefix)
    ]
