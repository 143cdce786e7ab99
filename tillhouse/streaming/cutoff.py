"""Hourly counts with bounded state and no dropped records.

A Spark watermark would also bound the state, but it silently drops late records and advances only between
micro-batches, so a backfill would count records that the live stream had dropped. Here the event-time clock advances
with every minute of arrival time, and late records are written to a separate table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, max_by, struct, when

from tillhouse.functions.times import (
    HOUR,
    MINUTE,
    truncate_to_hour,
    periods_since_epoch,
    add_seconds,
)
from tillhouse.functions.values import holds, sum_if
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.orders import filter_not_null
from tillhouse.operators.sequences import with_window_columns
from tillhouse.sources.folders import scratch_folder, work_folder
from tillhouse.sources.plain_tables import PlainTable
from tillhouse.sources.shop import Shop, Source
from tillhouse.sources.streams import AVAILABLE_NOW, Pace
from tillhouse.sources.tables import AppendTable
from tillhouse.streaming.runtime import for_each_batch, wait_for

# Records are pre-aggregated into cells, keyed by arrival minute and event-time hour.
_CELL_KEYS = ("minute", "window_start")


def stream_hourly_counts_with_cutoff(
    spark: SparkSession,
    source: Source,
    *,
    cutoff_seconds: int = 2 * HOUR,
    work_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count on-time and late records per hourly window of event time (``order_ts``).

    A window closes once a record arrives with an event time at least ``cutoff_seconds`` past its end. It then moves
    from ``open_hours``, the only state, to ``closed_hours``, and later records for it are appended to ``late_records``.
    """
    folder = work_folder(spark, work_dir)
    open_hours = PlainTable(folder / "open_hours")
    closed_hours = AppendTable(folder / "closed_hours")
    late_records = AppendTable(folder / "late_records")

    def is_window_closed(max_event_time: Column) -> Column:
        return holds(
            add_seconds("window_start", HOUR + cutoff_seconds) <= max_event_time
        )

    def write_batch(batch_df: DataFrame, epoch_id: int) -> None:
        if epoch_id <= open_hours.version():
            return
        with scratch_folder(spark) as scratch:
            cells = _aggregate_cells(
                batch_df, open_hours.read() if open_hours.exists() else None
            )
            cells = scratch.stage(_with_max_event_time(scratch.stage(cells)))
            is_late = col("is_new") & is_window_closed(col("clock"))
            late_df = lookup_join(
                batch_df,
                cells.filter(is_late).select(*_CELL_KEYS),
                _CELL_KEYS,
                "left_semi",
            )
            late_records.append(late_df.drop("minute"), epoch_id)

            hourly_counts = _roll_up_to_hours(cells.filter(~is_late))
            is_closed = is_window_closed(cells.agg(F.max("latest")).scalar())
            closed_hours.append(hourly_counts.filter(is_closed), epoch_id)
            open_hours.replace(hourly_counts.filter(~is_closed), epoch_id)

    records = filter_not_null(Shop(spark, source).record_stream(pace), "order_ts")
    windowed = records.withColumns(
        {
            "minute": periods_since_epoch("kafka_ts", MINUTE),
            "window_start": truncate_to_hour("order_ts"),
        }
    )
    wait_for(for_each_batch(windowed, write_batch, open_hours.home, pace))
    return _count_on_time_and_late(
        closed_hours.read().unionByName(open_hours.read()), late_records.read()
    )


def _aggregate_cells(records: DataFrame, open_hours: DataFrame | None) -> DataFrame:
    """Compute the record count and max event time of each new cell, and add each open window as an extra cell."""
    cells = records.groupBy(*_CELL_KEYS).agg(
        count("*").alias("records"), F.max("order_ts").alias("latest")
    )
    cells = cells.withColumn("is_new", lit(True))
    return (
        cells
        if open_hours is None
        else cells.unionByName(open_hours.withColumn("is_new", lit(False)))
    )


def _roll_up_to_hours(cells: DataFrame) -> DataFrame:
    """Roll up to one cell per hour. Its max event time and matching arrival minute restore the clock in the next batch."""
    return cells.groupBy("window_start").agg(
        F.sum("records").alias("records"),
        F.max("latest").alias("latest"),
        max_by("minute", struct("latest", -col("minute"))).alias("minute"),
    )


def _count_on_time_and_late(
    hourly_counts: DataFrame, late_records: DataFrame
) -> DataFrame:
    on_time_df = hourly_counts.select(
        "window_start", "records", lit(False).alias("is_late")
    )
    late_df = late_records.select(
        "window_start", lit(1).alias("records"), lit(True).alias("is_late")
    )
    return (
        on_time_df.union(late_df)
        .groupBy("window_start")
        .agg(
            F.sum("records").alias("record_count"),
            sum_if(~col("is_late"), "records").alias("counted_records"),
            sum_if(col("is_late"), "records").alias("late_records"),
        )
    )


def _with_max_event_time(cells: DataFrame) -> DataFrame:
    """Add ``clock``: the max event time across all earlier arrival minutes."""
    max_per_minute = cells.groupBy("minute").agg(F.max("latest").alias("latest"))
    # Each minute gets an opening row that reads the running max and a closing row that updates it.
    boundaries = max_per_minute.withColumn("is_closing", explode(lit([False, True])))
    closing_event_time = when(col("is_closing"), col("latest"))
    running_max = with_window_columns(
        boundaries, [], ["minute", "is_closing"], peaks={"clock": closing_event_time}
    )
    return lookup_join(
        cells, running_max.filter("NOT is_closing").select("minute", "clock"), "minute"
    )
