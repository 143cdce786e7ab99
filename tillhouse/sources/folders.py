"""Directory utilities for Hadoop-compatible file systems, and shared working directories for jobs."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_SCHEMA_FILE = "_schema.json"


@dataclass(frozen=True)
class Folder:
    """A path on a Hadoop-compatible file system. Writes are atomic if directory renames are atomic, as on HDFS."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> Folder:
        return Folder(self.spark, self.absolute()._hadoop_path.getParent().toString())

    def absolute(self) -> Folder:
        """Return this location with a fully qualified path, which resolves the same way in every session."""
        return Folder(
            self.spark, self._file_system.makeQualified(self._hadoop_path).toString()
        )

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _hadoop_path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def create(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def move_to(self, target: Folder) -> None:
        """Move this directory or file to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(f"{target.path} was written by another job")
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Fetch the listing as one "{path,path}" string: JVM calls are slow, and streaming tables have many entries.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._file_system.listStatus(self._hadoop_path)
        )
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(f",{listing[1:-1]}".split(f",{self.absolute().path}/")[1:])

    def read_text(self, name: str) -> str:
        stream = self._file_system.open((self / name)._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        with self.adding(name) as staging_file:
            stream = self._file_system.create(staging_file._hadoop_path, False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

    def read_schema(self, name: str = _SCHEMA_FILE) -> StructType:
        return StructType.fromJson(json.loads(self.read_text(name)))

    def has_schema(self) -> bool:
        """Return whether this directory contains the schema file written by ``write_rows``."""
        return (self / _SCHEMA_FILE).exists()

    def read_rows(self, name: str) -> DataFrame:
        """Read a dataset written by ``write_rows``, preserving the original column order."""
        schema = (self / name).read_schema()
        return (
            self.spark.read.schema(schema)
            .parquet((self / name).path)
            .select(*schema.names)
        )

    def write_rows(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        partition_dirs: Sequence[str] = (),
    ) -> None:
        """Atomically create a Parquet dataset. Each task writes one file per partition value it holds.

        The directories in ``partition_dirs`` are created even if they receive no rows.
        """
        with self.adding(name) as staging_dir:
            rows.write.partitionBy(*partition_by).parquet(staging_dir.path)
            staging_dir.write_text(_SCHEMA_FILE, rows.schema.json())
            for partition_dir in partition_dirs:
                (staging_dir / partition_dir).create()

    def stage(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a new table in this directory and read it back.

        This truncates the lineage in a way that survives executor loss, and gives the optimizer size statistics.
        """
        path = (self / uuid.uuid4().hex).path
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    @contextmanager
    def adding(self, name: str) -> Iterator[Folder]:
        """Yield a hidden staging path that is renamed to ``name`` if the block succeeds."""
        staging_path = OwnedFolder.reserve(self, f"_draft-{uuid.uuid4().hex}")
        try:
            yield staging_path
            staging_path.move_to(self / name)
        except Exception:
            staging_path.remove()
            raise


class OwnedFolder(Folder):
    """A directory created by this process. Only these directories may be deleted."""

    @classmethod
    def reserve(cls, parent: Folder, name: str) -> OwnedFolder:
        folder = cls(parent.spark, (parent / name).path)
        if folder.exists():
            raise FileExistsError(f"{folder.path} exists already")
        return folder

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)


def shared_root(spark: SparkSession) -> Folder:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path) / "tillhouse"


def work_folder(spark: SparkSession, work_dir: str | None = None) -> Folder:
    """Return a job's working directory: ``work_dir`` to resume from earlier runs, otherwise a new shared directory."""
    return (
        Folder(spark, str(work_dir))
        if work_dir
        else shared_root(spark) / f"run-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[Folder]:
    """Yield a temporary shared directory for intermediate tables and delete it on exit."""
    folder = OwnedFolder.reserve(shared_root(spark), f"scratch-{uuid.uuid4().hex}")
    try:
        yield folder
    finally:
        folder.remove()


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
