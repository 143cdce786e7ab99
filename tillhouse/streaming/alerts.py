"""Real-time alerts on the order stream.

Both jobs count distinct orders, so they keep one state entry per order. ``forget_after`` sets a TTL that bounds the
state, as in ``deduplicate_stream``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, trunc

from tillhouse.domain import HIGH_VALUE_LIMIT, HOURLY_LIMIT
from tillhouse.functions.times import truncate_to_hour, to_utc_date
from tillhouse.operators.enrichment import with_usd
from tillhouse.operators.orders import filter_not_null
from tillhouse.sources.folders import persisted, work_folder
from tillhouse.sources.plain_tables import KeyedTable
from tillhouse.sources.shop import Shop, Source
from tillhouse.sources.streams import AVAILABLE_NOW, Pace
from tillhouse.streaming.dedup import deduplicate_stream
from tillhouse.streaming.runtime import (
    consume_batch,
    for_each_batch,
    sync_aggregate_to_table,
    wait_for,
)

REQUIRED_FIELDS = (
    "order_id",
    "order_date",
    "customer_id",
    "shipping_address",
    "total_amount",
)


def stream_fraud_alerts(
    spark: SparkSession,
    source: Source,
    *,
    limit: int = HOURLY_LIMIT,
    forget_after: str | None = None,
    work_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain one alert per customer and clock hour with more than ``limit`` distinct orders.

    The alert is written in the micro-batch that exceeds the limit. Subsequent orders, however late, update its count.
    """
    records = filter_not_null(
        Shop(spark, source).record_stream(pace), "order_id", "order_ts"
    )
    order_keys = records.select(
        "customer_id", truncate_to_hour("order_ts").alias("window_start"), "order_id"
    )
    folder = work_folder(spark, work_dir) / "live_fraud_alerts"
    alerts = KeyedTable(
        folder, ["customer_id", "window_start"], part=to_utc_date("window_start")
    )
    orders = deduplicate_stream(order_keys, order_keys.columns, forget_after)
    hourly_counts = orders.groupBy(*alerts.keys).agg(count("*").alias("order_count"))
    wait_for(
        sync_aggregate_to_table(
            hourly_counts.filter(col("order_count") > limit), alerts, pace
        )
    )
    return alerts.read()


def stream_quality_alerts(
    spark: SparkSession,
    source: Source,
    *,
    high_value_limit: float = HIGH_VALUE_LIMIT,
    alert_share: float = 0.1,
    forget_after: str | None = None,
    work_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count records with missing fields, duplicate order ids and outlier USD amounts per arrival hour.

    ``is_alert`` is true while any of the three counts exceeds ``alert_share`` of the hour's records. Exchange rates are
    reloaded for every micro-batch.
    """
    shop = Shop(spark, source)
    month = trunc(to_utc_date("hour_start"), "month")
    monitor = KeyedTable(
        work_folder(spark, work_dir) / "quality_monitor", ["hour_start"], part=month
    )
    amount_usd = col("total_amount_usd")
    metrics = {
        "record_count": count("has_id"),
        "missing_count": count_if("is_incomplete"),
        "duplicate_count": count_if("has_id") - count_if("is_first"),
        "outlier_count": count_if((amount_usd <= 0) | (amount_usd > high_value_limit)),
    }
    max_error_rate = greatest(
        "missing_count", "duplicate_count", "outlier_count"
    ) / col("record_count")

    def write_batch(batch_df: DataFrame, epoch_id: int) -> None:
        if epoch_id <= monitor.version():
            consume_batch(batch_df)
            return
        with persisted(batch_df):
            by_hour = with_usd(batch_df, shop.rates()).groupBy("hour_start")
            new_counts = by_hour.agg(
                *(expr.alias(name) for name, expr in metrics.items())
            )
            all_counts = (
                new_counts.union(monitor.read_around(new_counts).drop("is_alert"))
                if monitor.exists()
                else new_counts
            )
            hourly_counts = all_counts.groupBy("hour_start").agg(
                *(F.sum(name).alias(name) for name in metrics)
            )
            monitor.upsert(
                hourly_counts.withColumn("is_alert", max_error_rate > alert_share),
                epoch_id,
            )

    records = shop.record_stream(pace).withColumn(
        "hour_start", truncate_to_hour("kafka_ts")
    )
    flagged = records.select(
        "hour_start",
        "total_amount",
        "payment_method",
        greatest(*(col(field).isNull() for field in REQUIRED_FIELDS)).alias(
            "is_incomplete"
        ),
        col("order_id").isNotNull().alias("has_id"),
    )
    order_keys = filter_not_null(records, "order_id").select("hour_start", "order_id")
    orders = deduplicate_stream(order_keys, order_keys.columns, forget_after)
    events = flagged.unionByName(
        orders.select("hour_start", lit(True).alias("is_first")),
        allowMissingColumns=True,
    )
    wait_for(for_each_batch(events, write_batch, monitor.home, pace))
    return monitor.read()
