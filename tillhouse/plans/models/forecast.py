"""Hourly order volume forecasting with daily and weekly seasonality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    sqrt,
    timestamp_seconds,
    try_divide,
    when,
)

from tillhouse.functions.times import HOUR, periods_since_epoch
from tillhouse.operators.orders import filter_not_null
from tillhouse.sources.folders import scratch_folder, work_folder
from tillhouse.sources.shop import Shop, Source

_WEEK_HOURS = 7 * 24

# An hour is excluded from training as an outlier if its order count exceeds _SURGE_FACTOR times the weighted median
# for that hour of the week, plus _SURGE_DEVIATIONS Poisson standard deviations.
_SURGE_FACTOR = 2
_SURGE_DEVIATIONS = 4

# An hour-of-week mean within this many standard errors of the hour-of-day and weekday baseline is shrunk fully to it.
_DEVIATION_STANDARD_ERRORS = 2.5


def order_volume_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Return forecast and actual order counts for each hour of the last seven days, trained on all earlier orders."""
    orders = filter_not_null(Shop(spark, source).orders("order_ts"), "order_ts")
    with scratch_folder(spark) as scratch:
        counts = scratch.stage(
            orders.groupBy(periods_since_epoch("order_ts", HOUR).alias("hour")).count()
        )
        min_hour, max_hour = counts.agg(F.min("hour"), F.max("hour")).first()
        forecast_start = (
            0 if max_hour is None else (max_hour // 24 + 1) * 24 - _WEEK_HOURS
        )
        counts = counts.withColumn("hour", col("hour") - forecast_start)

        horizon = spark.range(
            0, 0 if max_hour is None else _WEEK_HOURS, numPartitions=1
        ).toDF("hour")
        history = scratch.stage(
            _weighted_history(counts, (min_hour or 0) // 24 * 24 - forecast_start)
        )
        return work_folder(spark).stage(
            with_forecast(
                horizon.join(counts, "hour", "left").fillna(0), history
            ).select(
                timestamp_seconds((col("hour") + forecast_start) * HOUR).alias(
                    "hour_start"
                ),
                col("count").alias("actual_orders"),
                "forecast_orders",
            )
        )


def _weighted_history(counts: DataFrame, start_hour: int) -> DataFrame:
    """Return the zero-filled ``count`` and the ``weight`` of every negative ``hour`` offset in weeks with orders.

    A week's weight decays with age and scales with its number of active hours, so outlier dates have little effect.
    """
    weeks = (
        counts.filter("hour < 0")
        .groupBy(floor(col("hour") / _WEEK_HOURS).alias("week"))
        .count()
    )
    hours = sequence(col("week") * _WEEK_HOURS, (col("week") + 1) * _WEEK_HOURS - 1)
    weight = col("count") / F.pow(8 - col("week"), 3)
    grid = weeks.select(explode(hours).alias("hour"), weight.alias("weight")).filter(
        col("hour") >= start_hour
    )
    return grid.join(counts, "hour", "left").fillna(0)


def with_forecast(horizon: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``forecast_orders`` for each ``hour`` offset from zero (a midnight), given the weighted history before it.

    The forecast is a linear trend times a 168-hour seasonal profile. Peaks that recur weekly stay in the profile
    regardless of size. One-off spikes far above their hour-of-week median, such as flash sales, are excluded.
    """
    hour_of_week = pmod("hour", lit(_WEEK_HOURS))
    slot_window = Window.partitionBy("slot")
    cumulative_window = slot_window.orderBy("count")
    is_upper_half = 2 * F.sum("weight").over(cumulative_window) >= F.sum("weight").over(
        slot_window
    )
    ranked = history.withColumn("slot", hour_of_week).withColumn(
        "upper_half", when(is_upper_half, col("count"))
    )
    weighted_median = F.min("upper_half").over(slot_window)
    is_surge = col(
        "count"
    ) > _SURGE_FACTOR * weighted_median + _SURGE_DEVIATIONS * sqrt(weighted_median + 1)
    inliers = ranked.withColumn("is_surge", is_surge).filter("NOT is_surge")

    trend = _trend_factor(inliers)
    exposure = F.sum(col("weight") * trend)
    slot_stats = inliers.groupBy("slot").agg(
        try_divide(F.sum(col("weight") * col("count")), exposure).alias("own"),
        try_divide(F.sum(col("weight") ** 2 * trend), exposure**2).alias(
            "variance_per_order"
        ),
    )
    joined = horizon.withColumn("slot", hour_of_week).join(slot_stats, "slot", "left")
    return joined.select(
        *horizon.columns, (trend * _seasonal_profile()).alias("forecast_orders")
    )


def _trend_factor(history: DataFrame) -> Column:
    """Fit a linear trend multiplier that is 1 at the weighted mean ``hour``, with a baseline per hour of the week."""

    def weighted_slot_mean(column: str) -> Column:
        slot_window = Window.partitionBy("slot")
        return F.sum(col("weight") * col(column)).over(slot_window) / F.sum(
            "weight"
        ).over(slot_window)

    def weighted_sum(value: Column | int) -> Column:
        return F.sum(col("weight") * value)

    centred = history.withColumns(
        {
            "level": weighted_slot_mean("count"),
            "lead": F.round(col("hour") - weighted_slot_mean("hour"), 6),
        }
    )
    offset, level = col("lead"), col("level")
    slope, mean_hour = centred.agg(
        try_divide(
            weighted_sum(offset * (col("count") - level)),
            weighted_sum(offset**2 * level),
        ),
        weighted_sum(col("hour")) / weighted_sum(1),
    ).first()
    return greatest(1 + (slope or 0.0) * (col("hour") - (mean_hour or 0.0)), lit(0.0))


def _seasonal_profile() -> Column:
    """Estimate expected orders for a week of hourly rows by shrinking each slot mean (``own``) towards a baseline
    according to its sampling noise. The baseline is the hour-of-day mean scaled by a weekday factor.
    """
    hour_window, weekday_window = (
        Window.partitionBy(key) for key in (col("slot") % 24, floor(col("slot") / 24))
    )
    weekday_factor = try_divide(
        avg("own").over(weekday_window), avg("own").over(Window.partitionBy())
    )
    baseline = avg("own").over(hour_window) * coalesce(weekday_factor, lit(1.0))
    residual = col("own") - baseline
    noise_threshold = (
        _DEVIATION_STANDARD_ERRORS**2
        * col("variance_per_order")
        * greatest("own", baseline)
    )
    residual_weight = greatest(1 - try_divide(noise_threshold, residual**2), lit(0.0))
    return coalesce(baseline + residual_weight * residual, baseline, lit(0.0))
