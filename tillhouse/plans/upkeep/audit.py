"""Completeness and reconciliation audits for the bronze table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, lead

from tillhouse.domain import KAFKA_POSITION_COLUMNS
from tillhouse.functions.values import holds
from tillhouse.operators.orders import (
    current_orders,
    with_arrival_day,
    deduplicate_replays,
)
from tillhouse.operators.sequences import with_window_columns
from tillhouse.sources.folders import work_folder
from tillhouse.sources.shop import Shop, Source

# Sort offsets in blocks of this size to avoid skew, since one Kafka partition can hold most of the table.
_OFFSETS_PER_BLOCK = 1 << 14


def offset_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return the Kafka offset ranges missing from bronze, with the arrival times before and after each gap.

    Ingestion continues when the brokers have deleted unconsumed records; this report exposes that data loss.
    """
    offsets = (
        Shop(spark, source)
        .table("bronze_orders")
        .groupBy(*KAFKA_POSITION_COLUMNS)
        .agg(F.min("kafka_ts").alias("kafka_ts"))
    )
    boundaries = with_window_columns(
        work_folder(spark).stage(_offset_run_boundaries(offsets)),
        by=["topic", "kafka_partition"],
        order=["kafka_offset"],
        previous={"lower": col("kafka_offset"), "before_ts": col("kafka_ts")},
    )
    lower = col("lower")
    upper = col("kafka_offset")
    return boundaries.filter(col("starts_run") & (upper - lower > 1)).select(
        "topic",
        "kafka_partition",
        (lower + 1).alias("first_missing"),
        (upper - 1).alias("last_missing"),
        (upper - lower - 1).alias("missing_count"),
        "before_ts",
        col("kafka_ts").alias("after_ts"),
    )


def _offset_run_boundaries(offsets: DataFrame) -> DataFrame:
    """Return the first and last offset of each consecutive run within a block. Gaps can only occur between runs."""
    offset = col("kafka_offset")
    block = expr(f"kafka_offset div {_OFFSETS_PER_BLOCK}")
    block_window = Window.partitionBy(block, "topic", "kafka_partition").orderBy(offset)
    boundary_flags = {
        "starts_run": ~holds(offset - lag(offset).over(block_window) == 1),
        "ends_run": ~holds(lead(offset).over(block_window) - offset == 1),
    }
    return offsets.withColumns(boundary_flags).filter("starts_run OR ends_run")


def reconcile_records_to_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each arrival day's row count into replays, rows without an id, superseded versions and current orders.

    Also counts the lines of current orders, and the orders that have no lines and therefore never reach silver.
    """
    records = Shop(spark, source).records()
    deduplicated = deduplicate_replays(
        records, "batch_id", "kafka_ts", "order_id", "line_count"
    )
    orders = current_orders(deduplicated, "kafka_ts", "line_count")

    record_counts = (
        with_arrival_day(records)
        .groupBy("arrival_day")
        .agg(count("*").alias("record_count"))
    )
    deduplicated_counts = (
        with_arrival_day(deduplicated)
        .groupBy("arrival_day")
        .agg(count("*").alias("originals"), count("order_id").alias("identified"))
    )
    order_counts = (
        with_arrival_day(orders)
        .groupBy("arrival_day")
        .agg(
            count("*").alias("current_count"),
            count_if(col("line_count") == 0).alias("itemless_orders"),
            F.sum("line_count").alias("current_lines"),
        )
    )
    daily_counts = (
        record_counts.join(deduplicated_counts, "arrival_day", "left")
        .join(order_counts, "arrival_day", "left")
        .fillna(0)
    )
    return daily_counts.select(
        "arrival_day",
        "record_count",
        (col("record_count") - col("originals")).alias("replayed_count"),
        (col("originals") - col("identified")).alias("unidentified_count"),
        (col("identified") - col("current_count")).alias("superseded_count"),
        "current_count",
        "itemless_orders",
        "current_lines",
    )
