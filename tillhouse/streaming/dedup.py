"""Streaming deduplication by key."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit, timestamp_micros, unix_micros

from tillhouse.domain import ORDER_FIELDS, ROW_KEY_COLUMNS
from tillhouse.operators.orders import filter_not_null
from tillhouse.sources.folders import work_folder
from tillhouse.sources.shop import Shop, Source
from tillhouse.sources.streams import AVAILABLE_NOW, Pace
from tillhouse.streaming.runtime import append_to_parquet, wait_for


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], forget_after: str | None = None
) -> DataFrame:
    """Emit one full row per key in the micro-batch where it first appears, dropping duplicates however late they arrive.

    Streaming ``dropDuplicates`` shuffles every row, so a heavily duplicated key would skew a single task. To limit
    this, rows are first deduplicated within each Arrow batch.

    ``forget_after``, such as ``"30 days"``, is a state TTL: a key is evicted that long after it was read and can then be
    emitted again. The watermark uses processing time, so no row is ever dropped as late.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", pa.array(np.arange(batch.num_rows))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    locally_deduped = stream.mapInArrow(deduplicate_batches, stream.schema)
    if forget_after is None:
        return locally_deduped.dropDuplicates(keys)
    # Halve the TTL because the delay applies twice: once to the key's expiry time and once as the watermark lag.
    delay = _halve_duration(forget_after, stream.sparkSession)
    watermarked = locally_deduped.withColumn(
        "_read_at", current_timestamp()
    ).withWatermark("_read_at", delay)
    return watermarked.dropDuplicatesWithinWatermark(keys).drop("_read_at")


def _halve_duration(duration: str, spark: SparkSession) -> str:
    end = timestamp_micros(lit(0)) + lit(duration).cast("interval")
    (micros,) = spark.range(1).select(unix_micros(end)).first()
    if micros is None:
        raise ValueError(f"{duration!r} is not a duration such as '30 days'")
    return f"{micros // 2} microseconds"


def stream_dedup_orders(
    spark: SparkSession,
    source: Source,
    *,
    forget_after: str | None = None,
    work_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append the first record read for each order to ``unique_orders`` exactly once, ignoring resends and replays.

    The state retains every order id unless ``forget_after`` sets a TTL beyond which no duplicates are expected.
    """
    records = filter_not_null(Shop(spark, source).record_stream(pace), "order_id")
    columns = dict.fromkeys(("order_id", *ROW_KEY_COLUMNS, *ORDER_FIELDS))
    orders = deduplicate_stream(records.select(*columns), ["order_id"], forget_after)
    folder = work_folder(spark, work_dir) / "unique_orders"
    wait_for(append_to_parquet(orders, folder, pace))
    return spark.read.schema(orders.schema).parquet(folder.path)
