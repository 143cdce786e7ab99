"""Transformations for aggregated results: rankings, shares and daily or hourly time series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    least,
    lit,
    row_number,
    sequence,
    timestamp_seconds,
    unix_date,
)

from tillhouse.functions.times import HOUR, periods_since_epoch

_SEQUENCE_CHUNK_SIZE = 10_000


def top_ranked(df: DataFrame, n: int, rank_col: str, *order_by: Column) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, ranked from 1. Each task emits only its local top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*")
    )


def fill_missing_days(series: DataFrame, day_col: str) -> DataFrame:
    """Add a zero-filled row for each missing date between the first and last dates of the series."""
    dates = _dense_range(series, unix_date(day_col)).select(
        date_from_unix_date("number").alias(day_col)
    )
    return dates.join(series, day_col, "left").fillna(0)


def fill_missing_hours(series: DataFrame, hour_col: str) -> DataFrame:
    """Add a zero-filled row for each missing hour between the first and last hours of the series."""
    hours = _dense_range(series, periods_since_epoch(hour_col, HOUR)).select(
        timestamp_seconds(col("number") * HOUR)
    )
    return hours.toDF(hour_col).join(series, hour_col, "left").fillna(0)


def _dense_range(series: DataFrame, period: Column) -> DataFrame:
    """Generate each ``number`` from the min to the max ``period``, chunked so an outlier cannot create a huge array."""
    bounds = series.agg(F.min(period).alias("least"), F.max(period).alias("greatest"))
    chunks = bounds.select(
        explode(sequence("least", "greatest", lit(_SEQUENCE_CHUNK_SIZE))).alias(
            "start"
        ),
        "greatest",
    )
    chunk_values = sequence(
        "start", least(col("start") + (_SEQUENCE_CHUNK_SIZE - 1), "greatest")
    )
    return chunks.select(explode(chunk_values).alias("number"))


def explode_lags(series: DataFrame, max_lag: int) -> DataFrame:
    """Replicate each row once per ``lag`` from 0 to ``max_lag``, inclusive.

    Grouping by the row's time plus its lag then yields trailing windows without sorting the series in a single task.
    """
    return series.withColumn("lag", explode(sequence(lit(0), lit(max_lag))))
