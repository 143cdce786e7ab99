"""Timeout detection for pending payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, lit, struct, when

from tillhouse.domain import RECENCY_COLUMNS
from tillhouse.functions.times import DAY, day_start, add_seconds, to_utc_date
from tillhouse.functions.values import holds
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.orders import filter_not_null
from tillhouse.sources.folders import scratch_folder, work_folder
from tillhouse.sources.plain_tables import (
    REMOVED,
    AppendLog,
    KeyedTable,
    PlainTable,
    distinct_partition_values,
)
from tillhouse.sources.shop import Shop, Source
from tillhouse.sources.streams import AVAILABLE_NOW, Pace
from tillhouse.streaming.runtime import consume_batch, for_each_batch, wait_for

SETTLED_STATUSES = ("PAID", "FAILED")


def stream_pending_payment_timeouts(
    spark: SparkSession,
    source: Source,
    *,
    timeout_seconds: int = DAY,
    work_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of orders that were neither paid nor failed within ``timeout_seconds`` of first being pending.

    Stream time is the latest arrival time seen so far. Orders that are not yet due are kept in a pending table, so they
    are reported once stream time passes their deadline, even if they have no further records. A late record updates or
    retracts a reported timeout.
    """
    timeouts = KeyedTable(
        work_folder(spark, work_dir) / "payment_timeouts",
        ["order_id"],
        to_utc_date("pending_since"),
    )
    pending_table = PlainTable(timeouts.home / "watch_list")
    stream_time = PlainTable(timeouts.home / "clock")
    settlements = AppendLog(timeouts.home / "settlements", to_utc_date("kafka_ts"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= pending_table.version():
            consume_batch(batch_df)
            return
        with scratch_folder(spark) as scratch:
            events = scratch.stage(batch_df)
            settlements.append(
                filter_not_null(events, "order_id", "kafka_ts").select(
                    "order_id", "kafka_ts"
                ),
                batch_id,
            )
            arrivals = (
                events.select("kafka_ts").union(stream_time.read())
                if stream_time.exists()
                else events
            )
            stream_time.replace(
                arrivals.agg(F.max("kafka_ts").alias("kafka_ts")), batch_id
            )

            changed_orders = filter_not_null(events, "pending_since").withColumn(
                "deadline", add_seconds("pending_since", timeout_seconds)
            )
            orders = _with_settlement(changed_orders, settlements)
            if pending_table.exists():
                orders = orders.unionByName(
                    pending_table.read().join(changed_orders, "order_id", "left_anti")
                )
            orders = scratch.stage(orders)

            is_overdue = col("deadline") < stream_time.read().scalar()
            unsettled = orders.filter(~holds(col("settled_at") <= col("deadline")))
            timed_out = unsettled.filter(is_overdue).withColumn(REMOVED, lit(False))
            timeouts.upsert(
                timed_out.unionByName(
                    _build_retractions(changed_orders), allowMissingColumns=True
                ),
                batch_id,
            )
            pending_table.replace(unsettled.filter(~is_overdue), batch_id)

    payment_events = _extract_payment_events(Shop(spark, source).record_stream(trigger))
    wait_for(
        for_each_batch(payment_events, write_batch, timeouts.home, trigger, "update")
    )
    return timeouts.read()


def _extract_payment_events(records: DataFrame) -> DataFrame:
    """Combine payment updates and arrival times into one stream.

    A row with ``pending_since`` is a payment update for an order that was ever pending; ``days`` lists the arrival
    dates of all its payment updates. A row with ``kafka_ts`` is emitted for every record to advance stream time; its
    ``order_id`` is set only if the record settles the order.
    """
    status = col("payment_status")
    first_pending = F.min(
        when(status == "PENDING", struct(*RECENCY_COLUMNS, "customer_id"))
    )
    payments = (
        filter_not_null(records, "order_id")
        .filter(status.isin("PENDING", *SETTLED_STATUSES))
        .groupBy("order_id")
        .agg(
            first_pending["customer_id"].alias("customer_id"),
            first_pending["kafka_ts"].alias("pending_since"),
            collect_set(to_utc_date("kafka_ts")).alias("days"),
        )
    )
    arrivals = records.select(
        "kafka_ts",
        when(status.isin(*SETTLED_STATUSES), col("order_id")).alias("order_id"),
    )
    return filter_not_null(payments, "pending_since").unionByName(
        arrivals, allowMissingColumns=True
    )


def _with_settlement(pending_orders: DataFrame, settlements: AppendLog) -> DataFrame:
    """Add ``settled_at``, the first settlement at or after ``pending_since``, reading only the orders' date partitions."""
    matching_settlements = lookup_join(
        settlements.read(distinct_partition_values(pending_orders, explode("days"))),
        pending_orders.select("order_id", "pending_since"),
        "order_id",
        "left_semi",
        condition=col("kafka_ts") >= col("pending_since"),
    )
    first_settlements = matching_settlements.groupBy("order_id").agg(
        F.min("kafka_ts").alias("settled_at")
    )
    return pending_orders.select(
        "order_id", "customer_id", "pending_since", "deadline"
    ).join(first_settlements, "order_id", "left")


def _build_retractions(pending_orders: DataFrame) -> DataFrame:
    """Build tombstones for the orders' previously reported timeouts, one per date partition that could contain them."""
    order_days = pending_orders.select("order_id", explode("days").alias("day"))
    return order_days.select(
        "order_id", day_start("day").alias("pending_since"), lit(True).alias(REMOVED)
    )
