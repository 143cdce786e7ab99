"""Spark session configuration tuned for the library's jobs. Job results do not depend on these settings."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the INT96 default, this type has Parquet statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # With the default of 100, jobs or micro-batches with many steps repeatedly recompile the same generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Listing a few months of day partitions on the driver is faster than a listing job (the default above 32 paths).
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Recording a Python call site for every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Session config key: the target rows per task when an ETL stage reads a load, and the maximum rows per output file.
ROWS_PER_TASK = "spark.tillhouse.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 400_000


def build_session(
    app_name: str = "tillhouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Create a session with the recommended settings, extended or overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def size_tasks_by_row_count(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Temporarily size scan tasks by a load's row count and cap output files at the per-task row target.

    A partitioned write sorts all rows in a task, and order lines compress so well that a byte-based split holds
    millions of them. Scans cannot split a row group, so file size is capped for the benefit of the next stage.
    """
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK, str(_DEFAULT_ROWS_PER_TASK)))
    task_count = max(
        math.ceil(row_count / rows_per_task), spark.sparkContext.defaultParallelism
    )
    settings = {
        "spark.sql.files.minPartitionNum": str(task_count),
        "spark.sql.files.maxRecordsPerFile": str(rows_per_task),
    }
    return default_settings(spark, settings)
