"""Helpers for starting streaming queries, writing their output to tables and awaiting termination."""

from __future__ import annotations

import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.session import default_settings
from tillhouse.sources.catalog import publish
from tillhouse.sources.folders import Folder
from tillhouse.sources.plain_tables import KeyedTable, PlainTable
from tillhouse.sources.streams import Pace

# Per-order state outgrows the heap, so use the RocksDB state store unless the session overrides it.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchWriter = Callable[[DataFrame, int], None]


def _start_query(
    writer: DataStreamWriter, output_folder: Folder, trigger: Pace
) -> StreamingQuery:
    # Store the checkpoint with the output so that batch IDs and table versions stay in sync.
    writer = writer.option("checkpointLocation", (output_folder / "_checkpoint").path)
    writer = writer.queryName(
        f"{output_folder.name}-{zlib.crc32(output_folder.path.encode()):08x}"
    )
    writer = (
        writer.trigger(processingTime=trigger.every)
        if trigger.every
        else writer.trigger(availableNow=True)
    )
    # The query keeps its own copy of the settings.
    with default_settings(output_folder.spark, STATE_DEFAULTS):
        return writer.start()


def for_each_batch(
    stream: DataFrame,
    write_batch: BatchWriter,
    output_folder: Folder,
    trigger: Pace,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch(batch_df, batch_id)`` for each micro-batch. The last batch may be replayed after a restart."""
    return _start_query(
        stream.writeStream.outputMode(mode).foreachBatch(write_batch),
        output_folder,
        trigger,
    )


def append_to_parquet(
    stream: DataFrame, folder: Folder, trigger: Pace
) -> StreamingQuery:
    """Append a stream to a Parquet folder, exactly once, through Spark's file sink."""
    return _start_query(
        stream.writeStream.format("parquet").option("path", folder.path),
        folder,
        trigger,
    )


def sync_aggregate_to_table(
    aggregate: DataFrame, table: PlainTable, trigger: Pace, namespace: str | None = None
) -> StreamingQuery:
    """Sync a streaming aggregate to a table, and update its catalog entry if a ``namespace`` is given.

    For a keyed table, each micro-batch upserts only the changed groups. A table without keys is fully overwritten.
    """
    write, mode = (
        (table.upsert, "update")
        if isinstance(table, KeyedTable)
        else (table.replace, "complete")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not write(batch_df, batch_id):
            consume_batch(batch_df)
        if namespace:
            publish(table, namespace)

    return for_each_batch(aggregate, write_batch, table.home, trigger, mode)


def consume_batch(batch_df: DataFrame) -> None:
    """Send an already written micro-batch to the no-op sink. Spark commits its state only if the batch is consumed."""
    batch_df.write.format("noop").mode("append").save()


def wait_for(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. On the first failure, stop the remaining queries and raise the error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()
