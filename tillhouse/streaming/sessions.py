"""Sessionization of customer orders by inactivity gap.

Spark's ``session_window`` either rewrites all sessions in every micro-batch, or emits only closed sessions and drops
late records. Here each micro-batch is aggregated into short spans, which are merged with adjacent stored sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from tillhouse.functions.times import (
    MINUTE,
    periods_since_epoch,
    add_seconds,
    to_utc_date,
)
from tillhouse.functions.values import holds
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.orders import filter_not_null
from tillhouse.sources.folders import scratch_folder, work_folder
from tillhouse.sources.plain_tables import (
    REMOVED,
    AppendLog,
    KeyedTable,
    distinct_partition_values,
)
from tillhouse.sources.shop import Shop, Source
from tillhouse.sources.streams import AVAILABLE_NOW, Pace
from tillhouse.streaming.dedup import deduplicate_stream
from tillhouse.streaming.runtime import consume_batch, for_each_batch, wait_for

_SESSION_COLUMNS = ("customer_id", "session_start", "session_end", "order_count")


def stream_customer_sessions(
    spark: SparkSession,
    source: Source,
    *,
    gap_seconds: int = 30 * MINUTE,
    work_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each customer's sessions, including open ones, with their distinct order counts.

    A gap of more than ``gap_seconds`` between order times starts a new session. A late record can merge two sessions.
    """
    folder = work_folder(spark, work_dir) / "sessions"
    sessions = KeyedTable(
        folder, ["customer_id", "session_start"], part=to_utc_date("session_end")
    )
    event_log = AppendLog(sessions.home / "sightings", to_utc_date("order_ts"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= sessions.version():
            consume_batch(batch_df)
            return
        with scratch_folder(spark) as scratch:
            events = scratch.stage(batch_df)
            event_log.append(events, batch_id)
            spans = _spans(events, gap_seconds)
            if sessions.exists():
                spans = spans.unionByName(
                    _read_adjacent_sessions(sessions, spans, gap_seconds)
                )
            sessionized = scratch.stage(_with_session_start(spans, gap_seconds))
            superseded = (
                sessionized.filter("is_stored")
                .select("customer_id", "start", "end", "order_count")
                .toDF(*_SESSION_COLUMNS)
            )
            merged = _merge(sessionized, event_log, gap_seconds).withColumn(
                REMOVED, lit(False)
            )
            sessions.upsert(
                merged.union(superseded.withColumn(REMOVED, lit(True))), batch_id
            )

    wait_for(
        for_each_batch(
            _extract_order_events(Shop(spark, source).record_stream(trigger)),
            write_batch,
            sessions.home,
            trigger,
        )
    )
    return sessions.read()


def _extract_order_events(records: DataFrame) -> DataFrame:
    """Emit a row for each new timestamp of a customer's order, plus a row with ``is_new_order`` set if the order is new."""
    valid_records = filter_not_null(
        records, "order_id", "customer_id", "order_ts"
    ).select("customer_id", "order_id", "order_ts")
    tagged = valid_records.withColumn("tag", explode(array("order_ts", lit(None))))
    deduplicated = deduplicate_stream(tagged, ["customer_id", "order_id", "tag"])
    return deduplicated.withColumn("is_new_order", col("tag").isNull()).drop("tag")


def _spans(events: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate events by customer and time bucket. A bucket is ``gap_seconds`` long, so its events share a session."""
    new_order_count = count_if("is_new_order")
    buckets = events.groupBy(
        "customer_id", periods_since_epoch("order_ts", gap_seconds).alias("slot")
    ).agg(
        F.min("order_ts").alias("start"),
        F.max("order_ts").alias("end"),
        new_order_count.alias("order_count"),
        (count("*") > 2 * new_order_count).alias("has_redated_order"),
    )
    return buckets.drop("slot").withColumn("is_stored", lit(False))


def _read_adjacent_sessions(
    sessions: KeyedTable, spans: DataFrame, gap_seconds: int
) -> DataFrame:
    """Read the stored sessions that the new spans may extend, and return them as spans.

    Partition pruning skips earlier days, and file statistics allow later ones to be skipped.
    """
    bounds = spans.groupBy("customer_id").agg(
        add_seconds(F.min("start"), -gap_seconds).alias("earliest"),
        add_seconds(F.max("end"), gap_seconds).alias("latest"),
    )
    overlaps = (col("session_end") >= col("earliest")) & (
        col("session_start") <= col("latest")
    )
    first_day, latest_micros = bounds.agg(
        to_utc_date(F.min("earliest")).cast("string"), unix_micros(F.max("latest"))
    ).first()
    days = [day for day in sessions.partitions() if first_day and day >= first_day]
    candidates = sessions.read(days).filter(
        col("session_start") <= timestamp_micros(lit(latest_micros).cast("long"))
    )
    return (
        lookup_join(candidates, bounds, "customer_id", "left_semi", condition=overlaps)
        .withColumnsRenamed({"session_start": "start", "session_end": "end"})
        .withColumns({"has_redated_order": lit(False), "is_stored": lit(True)})
    )


def _with_session_start(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Add ``session_start`` to each span. A customer has at most two spans per time bucket, regardless of order volume."""
    customer_window = Window.partitionBy("customer_id").orderBy("start", "is_stored")
    previous_max_end = F.max("end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_start = when(
        ~holds(col("start") <= add_seconds(previous_max_end, gap_seconds)), col("start")
    )
    marked_spans = spans.withColumn("session_start", new_session_start)
    return marked_spans.withColumn(
        "session_start", F.max("session_start").over(customer_window)
    )


def _merge(spans: DataFrame, event_log: AppendLog, gap_seconds: int) -> DataFrame:
    """Merge spans into one row per session.

    Span counts are additive unless an order may appear in two spans or was first seen elsewhere. This can happen when
    stored sessions are merged or an order is re-sent with a different timestamp. Those sessions are recounted from the
    event log.
    """
    sessions = spans.groupBy("customer_id", "session_start").agg(
        F.max("end").alias("session_end"),
        F.sum("order_count").alias("order_count"),
        (bool_or("has_redated_order") | (count_if("is_stored") > 1)).alias(
            "needs_recount"
        ),
    )
    to_recount = sessions.filter("needs_recount").drop("order_count")
    if not (
        days := distinct_partition_values(
            to_recount,
            explode(sequence(to_utc_date("session_start"), to_utc_date("session_end"))),
        )
    ):
        return sessions.select(*_SESSION_COLUMNS)
    buckets = sequence(
        periods_since_epoch("session_start", gap_seconds),
        periods_since_epoch("session_end", gap_seconds),
    )
    session_events = lookup_join(
        event_log.read(days).withColumn(
            "slot", periods_since_epoch("order_ts", gap_seconds)
        ),
        to_recount.withColumn("slot", explode(buckets)),
        ["customer_id", "slot"],
        "inner",
    )
    recounted = session_events.groupBy(*_SESSION_COLUMNS[:-1]).agg(
        count_distinct("order_id").alias("order_count")
    )
    return (
        sessions.filter("NOT needs_recount").select(*_SESSION_COLUMNS).union(recounted)
    )
