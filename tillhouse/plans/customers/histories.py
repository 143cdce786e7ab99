"""Per-customer order history. A single customer may have far more orders than one task can sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_seconds, when

from tillhouse.domain import REGULAR_LIMIT, VIP_LIMIT
from tillhouse.functions.values import finite_or_zero, segment
from tillhouse.operators.joins import lookup_join, null_safe_join
from tillhouse.operators.orders import filter_not_null
from tillhouse.operators.sequences import with_window_columns
from tillhouse.sources.folders import work_folder
from tillhouse.sources.shop import Shop, Source


def running_orders_per_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order with the customer's running order count, running spend and time since their previous order."""
    orders = Shop(spark, source).orders("customer_id", "order_ts", "total_amount_usd")
    running_totals = with_window_columns(
        filter_not_null(orders, "customer_id", "order_ts"),
        by=["customer_id"],
        order=["order_ts", "order_id"],
        totals={
            "running_orders": lit(1),
            "running_usd": finite_or_zero("total_amount_usd"),
        },
        previous={"previous_ts": col("order_ts")},
    )
    gap_seconds = (unix_seconds("order_ts") - unix_seconds("previous_ts")).alias(
        "seconds_since_previous"
    )
    return running_totals.select(
        "order_id",
        "customer_id",
        "order_ts",
        "running_orders",
        "running_usd",
        gap_seconds,
    )


def customer_segments_by_order(
    spark: SparkSession,
    source: Source,
    *,
    regular_limit: int = REGULAR_LIMIT,
    vip_limit: int = VIP_LIMIT,
) -> DataFrame:
    """Segment customers by deduplicated order count and report when they reached each segment.

    To limit sorting, running totals cover only customers above a threshold and use counts pre-aggregated per second.
    """
    orders = work_folder(spark).stage(
        Shop(spark, source).orders("customer_id", "order_ts").drop("order_id")
    )
    order_counts = orders.groupBy("customer_id").agg(
        count("*").alias("order_count"), F.min("order_ts").alias("first_order_ts")
    )
    promoted_ids = order_counts.filter(
        col("order_count") > min(regular_limit, vip_limit)
    ).select("customer_id")
    promoted_orders = lookup_join(
        filter_not_null(orders, "order_ts"),
        promoted_ids,
        "customer_id",
        "left_semi",
        nulls_match=True,
    )
    counts_per_second = promoted_orders.groupBy("customer_id", "order_ts").count()
    running_totals = with_window_columns(
        counts_per_second,
        ["customer_id"],
        ["order_ts"],
        totals={"orders_so_far": col("count")},
    )

    def threshold_exceeded_at(limit: int) -> Column:
        return F.min(when(col("orders_so_far") > limit, col("order_ts")))

    promotion_times = running_totals.groupBy("customer_id").agg(
        threshold_exceeded_at(regular_limit).alias("regular_since"),
        threshold_exceeded_at(vip_limit).alias("vip_since"),
    )
    customers = null_safe_join(order_counts, promotion_times, ["customer_id"])
    return customers.select(
        "customer_id",
        "order_count",
        segment("order_count", regular_limit, vip_limit).alias("segment"),
        "first_order_ts",
        "regular_since",
        "vip_since",
    )
