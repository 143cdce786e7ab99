"""Append-only Parquet tables written as named loads.

Each load is written atomically to its own subfolder. A load whose name already exists is skipped, so writes are
idempotent and a restarted job neither loses nor duplicates rows. Each table supports one writer at a time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.functions.schemas import (
    TypeConflictResolver,
    conform_to_schema,
    is_read_compatible,
    merge_types,
)
from tillhouse.sources.folders import Folder

LOAD_ID = "load_id"


class AppendTable:
    """An append-only table of named loads, laid out as ``load_id=<name>/<partition>=<value>/``.

    The schema is stored alongside the data and evolves with each load: existing rows read new fields as null, and
    numeric types are widened on read. Any other type change is rejected unless a ``settle`` resolver handles it.
    """

    def __init__(
        self,
        folder: Folder,
        partition_by: Sequence[str] = (),
        settle: TypeConflictResolver | None = None,
    ):
        self.folder = folder
        self.partition_by = tuple(partition_by)
        self._settle = settle
        self._schemas = folder / "_schemas"

    def _schema_files(self) -> list[str]:
        return [name for name in self._schemas.names() if name.endswith(".json")]

    def schema(self) -> StructType | None:
        """Return the merged schema of all loads, partition columns last, or None if the table does not exist."""
        files = self._schema_files()
        return self._schemas.read_schema(files[-1]) if files else None

    def declare(self, schema: StructType) -> None:
        """Create the table if it does not exist, and merge ``schema`` into the table schema."""
        current_schema = self.schema() or StructType()
        merged_schema = merge_types(
            current_schema, self._with_load_id(schema), self.folder.name, self._settle
        )
        if merged_schema != current_schema:
            self._schemas.write_text(
                f"{len(self._schema_files()):06d}.json", merged_schema.json()
            )

    def loads(self) -> list[str]:
        prefix = f"{LOAD_ID}="
        return [
            name.removeprefix(prefix)
            for name in self.folder.names()
            if name.startswith(prefix)
        ]

    def has_load(self, load_id: str | int) -> bool:
        return self._load_folder(load_id).exists()

    def partitions_of(self, load_ids: Iterable[str | int]) -> list[str]:
        """Return the first partition column's distinct values in the given loads, as encoded in the folder names."""
        folder_names = (
            name for load_id in load_ids for name in self._load_folder(load_id).names()
        )
        return sorted({name.partition("=")[2] for name in folder_names if "=" in name})

    def row_count(self, load_id: str | int) -> int:
        """Return the row count of a load from its Parquet footers."""
        reader = self.folder.spark.read.schema(f"{LOAD_ID} string").option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self._load_folder(load_id).path).count()

    def append(self, df: DataFrame, load_id: str | int) -> bool:
        """Write ``df`` as the named load. Return False without evaluating ``df`` if the load already exists."""
        if self.has_load(load_id):
            return False
        self.declare(df.schema)
        self.folder.write_rows(self._load_folder(load_id).name, df, self.partition_by)
        return True

    def read_load(self, load_id: str | int) -> DataFrame:
        return self.folder.read_rows(self._load_folder(load_id).name)

    def read(
        self, load_ids: Sequence[str | int] | None = None, extra: Sequence[Column] = ()
    ) -> DataFrame:
        """Read the whole table, or only the given loads without listing the files of the others.

        ``extra`` columns are evaluated directly on the scan, so they can reference file metadata.
        """
        schema, dfs = self.schema(), []
        for read_schema, group_load_ids in self.readable_groups(load_ids).items():
            scan = self._scan(group_load_ids, read_schema)
            dfs.append(
                scan.select(
                    *(
                        ["*"]
                        if read_schema == schema
                        else conform_to_schema(scan, read_schema, schema)
                    ),
                    *extra,
                )
            )
        return reduce(DataFrame.unionByName, dfs).drop(LOAD_ID)

    def readable_groups(
        self, load_ids: Sequence[str | int] | None = None
    ) -> dict[StructType, Sequence[str | int] | None]:
        """Group load ids by the schema their files can be read with. None means all loads.

        This is the table schema, except after a type change that the Parquet reader does not support.
        """
        history = [self._schemas.read_schema(name) for name in self._schema_files()]
        if not history:
            raise FileNotFoundError(f"no table at {self.folder.path}")
        schema, groups = history[-1], defaultdict(list)
        if not all(is_read_compatible(old_schema, schema) for old_schema in history):
            for load_id in self.loads() if load_ids is None else load_ids:
                load_schema = self._with_load_id(
                    self._load_folder(load_id).read_schema().toNullable()
                )
                groups[
                    schema if is_read_compatible(load_schema, schema) else load_schema
                ].append(load_id)
        return groups or {schema: load_ids}

    def _with_load_id(self, schema: StructType) -> StructType:
        return StructType(
            [field for field in schema if field.name not in self.partition_by]
            + [StructField(LOAD_ID, StringType())]
            + [schema[name] for name in self.partition_by]
        )

    def _scan(
        self, load_ids: Sequence[str | int] | None, schema: StructType
    ) -> DataFrame:
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.path
        )
        folders = (
            [self.folder] if load_ids is None else map(self._load_folder, load_ids)
        )
        return reader.parquet(*(folder.path for folder in folders))

    def _load_folder(self, load_id: str | int) -> Folder:
        return self.folder / f"{LOAD_ID}={load_id}"


class TimeIndexedTable(AppendTable):
    """An append table that indexes each load's min and max timestamp, so time range queries can skip other loads.

    Times are given as microseconds since the epoch.
    """

    def __init__(
        self,
        folder: Folder,
        time_column: str,
        partition_by: Sequence[str] = (),
        settle: TypeConflictResolver | None = None,
    ):
        super().__init__(folder, partition_by, settle)
        self.time_column = time_column
        self._spans: dict[str, list[int]] = {}

    def during(self, time_ranges: Sequence[tuple[int, int]]) -> DataFrame | None:
        """Return the rows within any of the inclusive time ranges, or None if no load overlaps them."""
        self._note_spans()
        load_ids = [
            load_id
            for load_id, span in self._spans.items()
            if span
            and any(span[0] <= end and span[1] >= start for start, end in time_ranges)
        ]
        return (
            self.read(load_ids).filter(
                _in_time_ranges(col(self.time_column), time_ranges)
            )
            if load_ids
            else None
        )

    def _note_spans(self) -> None:
        index_folder = self.folder / "_spans"
        if not self._spans:
            entries = (
                name.split("@")
                for name in index_folder.names()
                if not name.startswith("_")
            )
            self._spans = {load_id: list(map(int, span)) for load_id, *span in entries}
        for load_id in set(self.loads()) - self._spans.keys():
            span = (
                self.read_load(load_id)
                .agg(
                    *(
                        unix_micros(agg_fn(self.time_column))
                        for agg_fn in (F.min, F.max)
                    )
                )
                .first()
            )
            self._spans[load_id] = [bound for bound in span if bound is not None]
            index_folder.write_text(
                "@".join(map(str, (load_id, *self._spans[load_id]))), ""
            )


def _in_time_ranges(
    timestamp: Column, time_ranges: Sequence[tuple[int, int]]
) -> Column:
    """Build a range predicate for Parquet pushdown, as a balanced OR tree that stays shallow for years of daily ranges."""
    if mid := len(time_ranges) // 2:
        return _in_time_ranges(timestamp, time_ranges[:mid]) | _in_time_ranges(
            timestamp, time_ranges[mid:]
        )
    return timestamp.between(
        *(timestamp_micros(lit(bound)) for bound in time_ranges[0])
    )
