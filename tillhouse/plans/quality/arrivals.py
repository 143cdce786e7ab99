"""Data quality checks on record arrival latency and volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    get,
    sort_array,
    unix_seconds,
    when,
)

from tillhouse.functions.times import DAY, HOUR, truncate_to_hour, add_seconds
from tillhouse.functions.values import sum_if
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.orders import filter_not_null, with_arrival_day
from tillhouse.operators.sequences import with_window_columns
from tillhouse.operators.series import fill_missing_hours, explode_lags
from tillhouse.sources.folders import work_folder
from tillhouse.sources.shop import Shop, Source

_BASELINE_DAYS = 7


def arrival_delay_profile(
    spark: SparkSession, source: Source, *, late_seconds: int = HOUR
) -> DataFrame:
    """Summarize the delay in seconds from order time to arrival, per arrival day, to help choose watermarks.

    The median and 95th percentile are exact. They are computed from a cumulative count over each day's distinct
    delays, so no single task holds a full day of records.
    """
    records = with_arrival_day(
        filter_not_null(Shop(spark, source).records(), "order_ts")
    )
    delay = (unix_seconds("kafka_ts") - unix_seconds("order_ts")).alias("delay")
    delay_counts = work_folder(spark).stage(
        records.groupBy("arrival_day", delay).count()
    )
    daily_counts = delay_counts.groupBy("arrival_day").agg(
        F.sum("count").alias("record_count")
    )
    cumulative = with_window_columns(
        delay_counts, ["arrival_day"], ["delay"], totals={"at_or_below": col("count")}
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(
                col("at_or_below") * 100 >= col("record_count") * percent, col("delay")
            )
        )

    return (
        lookup_join(cumulative, daily_counts, "arrival_day", "inner")
        .groupBy("arrival_day", "record_count")
        .agg(
            sum_if(col("delay") < 0, "count").alias("early_count"),
            sum_if(col("delay") > late_seconds, "count").alias("late_count"),
            percentile(50).alias("median_delay"),
            percentile(95).alias("p95_delay"),
            F.max("delay").alias("max_delay"),
        )
    )


def dq_volume_anomalies(
    spark: SparkSession, source: Source, *, factor: float = 3
) -> DataFrame:
    """Detect surges and outages by comparing hourly arrivals with the same hour's median over the previous seven days.

    Hours with no arrivals are included. The first week is omitted because it has no complete baseline.
    """
    bronze = Shop(spark, source).table("bronze_orders")
    hourly_counts = fill_missing_hours(
        bronze.groupBy(truncate_to_hour("kafka_ts").alias("hour")).count(), "hour"
    )
    is_current = col("lag") == 0
    with_baseline = (
        explode_lags(hourly_counts, _BASELINE_DAYS)
        .groupBy(add_seconds("hour", col("lag") * DAY).alias("hour_start"))
        .agg(
            F.max(when(is_current, col("count"))).alias("record_count"),
            sort_array(collect_list(when(~is_current, col("count")))).alias("earlier"),
        )
        .filter(
            col("record_count").isNotNull() & (array_size("earlier") == _BASELINE_DAYS)
        )
    )
    count = col("record_count")
    median = get("earlier", _BASELINE_DAYS // 2)
    state = (
        when(count > median * factor, "surge")
        .when(count * factor < median, "drop")
        .otherwise("normal")
    )
    return with_baseline.select(
        "hour_start", count, median.alias("usual_count"), state.alias("volume_state")
    )
