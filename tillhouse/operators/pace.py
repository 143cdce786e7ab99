"""Order velocity metrics per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    unix_seconds,
)

from tillhouse.functions.times import (
    DAY,
    HOUR,
    truncate_to_hour,
    periods_since_epoch,
    add_seconds,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.orders import filter_not_null


def with_clock_hour(orders: DataFrame) -> DataFrame:
    """Add ``hour``, the order timestamp truncated to the hour."""
    return orders.withColumn("hour", truncate_to_hour("order_ts"))


def find_hourly_bursts(orders: DataFrame, threshold: int) -> DataFrame:
    """Return each ``customer_id`` and ``hour`` with more than ``threshold`` orders, and the order count as ``pace``."""
    orders_with_hour = with_clock_hour(
        filter_not_null(orders, "customer_id", "order_ts")
    )
    return (
        orders_with_hour.groupBy("customer_id", "hour")
        .agg(count("*").alias("pace"))
        .filter(col("pace") > threshold)
    )


def with_hourly_order_count(orders: DataFrame, all_orders: DataFrame) -> DataFrame:
    """Add ``pace``, the count of ``all_orders`` with the same customer and clock hour, or 0 if either is null.

    Most orders are their customer's only one in that hour, so only hours with multiple orders are joined.
    """
    join_keys = ["customer_id", "hour"]
    hourly_counts = find_hourly_bursts(all_orders, 1)
    joined = lookup_join(
        with_clock_hour(orders),
        hourly_counts,
        join_keys,
        skewed_like=with_clock_hour(all_orders),
    )
    default_count = (col("customer_id").isNotNull() & col("hour").isNotNull()).cast(
        "long"
    )
    return joined.withColumn("pace", coalesce("pace", default_count)).drop("hour")


def orders_in_trailing_hour(orders: DataFrame) -> DataFrame:
    """Compute ``orders_in_hour``, the trailing one-hour order count for each ``customer_id`` and ``order_ts``.

    Orders are pre-aggregated per second and partitioned by day, with the preceding hour replicated into each day.
    A window partition therefore has at most 90,000 rows, regardless of the customer's order volume.
    """
    counts_per_second = orders.groupBy("customer_id", "order_ts").count()
    order_day = periods_since_epoch("order_ts", DAY)
    partition_days = sequence(
        order_day, periods_since_epoch(add_seconds("order_ts", HOUR - 1), DAY)
    )
    window = Window.partitionBy("customer_id", "day").orderBy(unix_seconds("order_ts"))
    # Two cumulative sums take one pass each, whereas a sliding frame would be recomputed for every row.
    running_count = F.sum("count").over(
        window.rangeBetween(Window.unboundedPreceding, 0)
    )
    running_count_hour_ago = F.sum("count").over(
        window.rangeBetween(Window.unboundedPreceding, -HOUR)
    )
    return (
        counts_per_second.withColumn("day", explode(partition_days))
        .withColumn(
            "orders_in_hour", running_count - coalesce(running_count_hour_ago, lit(0))
        )
        .filter(col("day") == order_day)
        .select("customer_id", "order_ts", "orders_in_hour")
    )
