"""Runs Arrow functions in Spark tasks and stages intermediate results in the cluster's shared storage."""

from __future__ import annotations

import io
import math
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tillhouse.llm.arrays import to_binary_array, binary_to_matrix, starts_run
from tillhouse.llm.files import new_file
from tillhouse.llm.words import SLICE_BYTES, text_slices
from tillhouse.operators.joins import input_bytes
from tillhouse.session import default_settings
from tillhouse.sources.folders import Folder, scratch_folder, work_folder

# Columnar task output, keyed by column name. Missing columns are filled with nulls.
Columns = Mapping[str, np.ndarray | pa.Array | Sequence]
Batches = Iterator[pa.RecordBatch]

# Spark settings for the steps that an operator executes eagerly.
_STEP_SETTINGS = {
    # Each step materializes its output, so its shuffle files can be cleaned up as soon as it finishes.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small, since the JVM and Python hold several copies of each in memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "6m",
}

# Spark's size estimate is at least this large when the input size is unknown.
_UNKNOWN_BYTES = 1 << 60

_SEGMENT_CELLS = 4096
_BYTES_PER_COUNT_TASK = 512 << 20

_ship_lock = threading.Lock()
_shipped_to = weakref.WeakSet()


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Folder]:
    """Yield a shared scratch directory for an operator's intermediate tables, and delete it on exit."""
    with default_settings(spark, _STEP_SETTINGS), scratch_folder(spark) as scratch:
        yield scratch


def write_and_reload(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and read it back. The data survives workspace cleanup."""
    with default_settings(df.sparkSession, _STEP_SETTINGS):
        return work_folder(df.sparkSession).stage(df)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(df: DataFrame, target_bytes: int) -> int:
    """Estimate the partition count for about ``target_bytes`` of stored input each, with at least one per core."""
    spark, size = df.sparkSession, input_bytes(df)
    num_partitions = (
        get_shuffle_partitions(spark)
        if size >= _UNKNOWN_BYTES
        else math.ceil(size / target_bytes)
    )
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's record batches and convert the columns it yields to ``schema``."""
    _ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def run(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            if num_rows := len(next(iter(columns.values()))):
                arrays = [
                    _to_arrow_array(columns.get(field.name), field.type, num_rows)
                    for field in arrow_schema
                ]
                yield pa.record_batch(arrays, schema=arrow_schema)
        _release_arrow_memory()

    return df.mapInArrow(run, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    *,
    order: Sequence[str | Column] = (),
    several: bool = False,
    numbered: int | None = None,
) -> DataFrame:
    """Apply ``func`` to each group's sorted rows or, if ``several`` is set, to batches of complete groups.

    The caller must bound the group size and ensure that keys are non-null. Small inputs can be compute-heavy here, so
    groups are shuffled into a fixed number of partitions, which AQE does not coalesce. If ``numbered`` is set, there
    must be a single key in ``[0, numbered)``, and each group gets its own partition.
    """

    def run(batches: Batches) -> Iterator[Columns]:
        for batch in _rebatch_by_group(batches, keys):
            starts = [0] if several else _find_group_starts(batch, keys)
            for start, end in pairwise([*starts, len(batch)]):
                yield from func(batch[start:end])

    if numbered:
        partitioned = df.repartitionById(numbered, col(*keys).cast("int"))
    else:
        partitioned = df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    return map_batches(partitioned.sortWithinPartitions(*keys, *order), run, schema)


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], np.ndarray | pa.Array | Sequence],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Build a scalar Arrow UDF that applies ``func`` to slices of a text column, treating nulls as empty strings."""
    _ship_package(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def run(texts: pa.Array) -> pa.Array:
        results = [
            _to_arrow_array(func(chunk), arrow_type, len(chunk))
            for _, chunk in text_slices(texts, slice_bytes)
        ]
        _release_arrow_memory()
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(run, return_type)


def aggregate_counters(
    df: DataFrame,
    accumulate: Callable[[pa.Array, np.ndarray], None],
    num_counters: int,
    downcast: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> np.ndarray:
    """Aggregate a fixed-size array of counters over the ``text`` column.

    ``accumulate`` updates a task's counters in place from a slice of texts. The partial counts are then shuffled and
    summed by segment, and ``downcast`` may convert each sum to a smaller dtype, so the driver collects only one small
    array.
    """
    num_segments = math.ceil(num_counters / _SEGMENT_CELLS)
    schema = "segment int, counts binary"

    def count_partition(batches: Batches) -> Iterator[Columns]:
        counters = np.zeros((num_segments, _SEGMENT_CELLS), np.int64)
        for batch in batches:
            for _, chunk in text_slices(batch["text"]):
                accumulate(chunk, counters.reshape(-1)[:num_counters])
        nonzero_segments = np.flatnonzero(counters.any(axis=1))
        for segment_ids in np.array_split(
            nonzero_segments, 1 + len(nonzero_segments) // 64
        ):
            yield {
                "segment": segment_ids,
                "counts": to_binary_array(counters[segment_ids]),
            }

    def merge_counts(batches: Batches) -> Iterator[Columns]:
        sums = {}
        for batch in batches:
            for segment, counts in zip(
                batch["segment"].to_pylist(),
                binary_to_matrix(batch["counts"], np.int64),
            ):
                sums[segment] = sums.get(segment, 0) + counts
        yield {
            "segment": list(sums),
            "counts": [downcast(counts).tobytes() for counts in sums.values()],
        }

    inputs = df.select("text").coalesce(
        estimate_partition_count(df, _BYTES_PER_COUNT_TASK)
    )
    summed = map_batches(
        map_batches(inputs, count_partition, schema).repartition("segment"),
        merge_counts,
        schema,
    )
    totals = np.tile(downcast(np.zeros(_SEGMENT_CELLS, np.int64)), (num_segments, 1))
    for segment, counts in summed.collect():
        totals[segment] = np.frombuffer(counts, totals.dtype)
    return totals.reshape(-1)[:num_counters]


def _release_arrow_memory() -> None:
    """Release unused Arrow memory, since reused Python workers would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()


def _to_arrow_array(
    values: np.ndarray | pa.Array | Sequence | None,
    arrow_type: pa.DataType,
    length: int,
) -> pa.Array:
    if values is None:
        return pa.nulls(length, arrow_type)
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )


def _find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    return np.flatnonzero(
        starts_run(*(batch[key].to_numpy(zero_copy_only=False) for key in keys))
    )


def _rebatch_by_group(batches: Batches, keys: Sequence[str]) -> Batches:
    """Realign sorted batches to group boundaries so that no group spans multiple batches."""
    buffered = []
    for batch in batches:
        if last_start := _find_group_starts(batch, keys)[-1]:
            yield pa.concat_batches([*buffered, batch[:last_start]])
            buffered = []
        elif buffered and not buffered[-1].select(keys)[:1].equals(
            batch.select(keys)[:1]
        ):
            yield pa.concat_batches(buffered)
            buffered = []
        buffered.append(batch[last_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per context, unless it was loaded from an archive Spark distributed."""
    package = Path(__file__).parents[1]
    sc = spark.sparkContext
    with _ship_lock:
        if sc in _shipped_to or not package.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        folder = work_folder(spark).absolute()
        path = (folder / f"{package.name}-{folder.name}.zip").path
        with new_file(path) as file:
            file.write(buffer.getvalue())
        sc.addPyFile(quote(path, safe=":/@"))
        _shipped_to.add(sc)
