"""Parquet and Kafka streaming sources, and a Kafka sink."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillhouse.functions.schemas import conform_to_schema
from tillhouse.sources.folders import Folder
from tillhouse.sources.tables import LOAD_ID, AppendTable

_BATCH_BYTES_PER_CORE = 256 << 20

# By default Spark ignores files more than a week older than the newest one, which can skip moved or restored files.
_UNLIMITED_FILE_AGE = "365000d"


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size for a stream.

    If ``every`` is set, e.g. to ``"30 seconds"``, the stream runs until stopped. Otherwise it processes the available
    data and terminates. Each micro-batch is limited to ``files_per_batch`` files, or 256 MB per core by default, so
    that a large backlog is committed incrementally.
    """

    every: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = Pace()


def parquet_stream(
    location: Folder, schema: StructType, trigger: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    reader = location.spark.readStream.schema(schema).option(
        "maxFileAge", _UNLIMITED_FILE_AGE
    )
    if trigger.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger.files_per_batch)
    else:
        num_cores = location.spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", num_cores * _BATCH_BYTES_PER_CORE)
    # The file source accepts only directories and globs, so match a single file with a glob pattern.
    return reader.parquet(
        (location.parent / f"{{{location.name}}}").path
        if location.is_file()
        else location.path
    )


def read_stream_with_casts(
    table: AppendTable, trigger: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Stream a table, casting older loads whose Parquet types cannot be read with the current schema.

    Each legacy schema is a separate source. Spark cannot add sources to a checkpoint, so use this for streams started
    after the type change. Streams that consumed the older loads before the change should keep using ``parquet_stream``.
    """
    schema, load_id = table.schema(), col(LOAD_ID)
    legacy_groups = {
        read_schema: ids
        for read_schema, ids in table.readable_groups().items()
        if read_schema != schema
    }
    is_legacy = load_id.isin([name for ids in legacy_groups.values() for name in ids])
    df = parquet_stream(table.folder, schema, trigger).filter(~is_legacy)
    for read_schema, ids in legacy_groups.items():
        legacy_df = parquet_stream(table.folder, read_schema, trigger).filter(
            load_id.isin(ids)
        )
        df = df.unionByName(
            legacy_df.select(*conform_to_schema(legacy_df, read_schema, schema))
        )
    return df.drop(LOAD_ID)


def kafka_options(
    servers: str, topic: str, options: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Build Kafka source options that start at the latest offsets and continue if brokers delete unread records.

    Use ``options`` to extend or override the defaults and to pass ``kafka.*`` security settings.
    """
    defaults = {"startingOffsets": "latest", "failOnDataLoss": "false"}
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        **defaults,
        **(options or {}),
    }


def from_kafka_records(kafka_records: DataFrame) -> DataFrame:
    """Rename Kafka source columns to match the ``order_frames`` schema."""
    return kafka_records.select(
        col("key").alias("record_key"),
        col("value").alias("frame"),
        "topic",
        col("partition").alias("kafka_partition"),
        col("offset").alias("kafka_offset"),
        col("timestamp").alias("kafka_ts"),
        col("timestampType").alias("timestamp_type"),
    )


def read_kafka_frames(
    spark: SparkSession,
    servers: str,
    topic: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream frames from a Kafka topic. Requires the ``spark-sql-kafka`` package."""
    return from_kafka_records(
        spark.readStream.format("kafka")
        .options(**kafka_options(servers, topic, options))
        .load()
    )


def to_kafka_records(frames: DataFrame) -> DataFrame:
    """Convert frames to Kafka sink rows. Null frames are dropped because Kafka treats them as tombstones."""
    return frames.filter("frame IS NOT NULL").select(
        col("record_key").alias("key"), col("frame").alias("value")
    )


def send_frames(
    frames: DataFrame,
    servers: str,
    topic: str,
    options: Mapping[str, str] | None = None,
) -> None:
    """Write frames to Kafka from all executors, with at-least-once delivery. Requires ``spark-sql-kafka``."""
    sink_options = {
        "kafka.bootstrap.servers": servers,
        "topic": topic,
        **(options or {}),
    }
    to_kafka_records(frames).write.format("kafka").options(**sink_options).save()
