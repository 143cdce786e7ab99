"""Encode bronze orders for republishing to a Kafka topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from tillhouse.domain import KAFKA_POSITION_COLUMNS
from tillhouse.operators.frames import to_frame
from tillhouse.operators.orders import current_orders, flatten
from tillhouse.sources.folders import work_folder
from tillhouse.sources.plain_tables import PlainTable
from tillhouse.sources.shop import FIXED_SCHEMAS, Shop, Source

_SOURCE_METADATA_COLUMNS = (*KAFKA_POSITION_COLUMNS, "kafka_ts", "timestamp_type")


def encode_orders_as_frames(
    spark: SparkSession,
    source: Source,
    *,
    version_no: int | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Write each order's latest state as a frame keyed by order ID, to backfill a new topic or replay to a consumer.

    Frames use schema ``version_no`` (default: latest) and the ``order_frames`` table layout; ``send_frames`` publishes
    them to Kafka. The frame is null if the order violates that schema, such as with a null in a non-nullable field.
    """
    shop = Shop(spark, source)
    records = flatten(shop.table("bronze_orders"))
    if records.isEmpty():
        return spark.createDataFrame([], FIXED_SCHEMAS["order_frames"])
    version = shop.registry().version(version_no)
    schema = version.record.spark_type
    existing_columns = [
        name for name in schema.names if name in records.columns and name != "order_id"
    ]
    missing_columns = {
        field.name: lit(None).cast(field.dataType)
        for field in schema
        if field.name not in records.columns
    }
    orders = current_orders(
        records, *_SOURCE_METADATA_COLUMNS, *existing_columns
    ).withColumns(missing_columns)

    frames_table = PlainTable(work_folder(spark, work_dir) / "outgoing_frames")
    key = col("order_id").cast("binary")
    frame = to_frame(struct(*schema.names), version)
    frames_table.replace(
        orders.select(
            key.alias("record_key"), frame.alias("frame"), *_SOURCE_METADATA_COLUMNS
        )
    )
    return frames_table.read()
