"""Streaming enrichment of order records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sequence

from tillhouse.domain import CRYPTOCURRENCIES, LOCATION_COLUMNS, ROW_KEY_COLUMNS
from tillhouse.functions.times import (
    HOUR,
    periods_since_epoch,
    add_seconds,
    to_utc_date,
)
from tillhouse.operators.dimensions import with_quoted_rate
from tillhouse.operators.enrichment import with_locations, with_quote
from tillhouse.operators.joins import lookup_join, prune_lookup
from tillhouse.operators.orders import filter_not_null
from tillhouse.plans.etl.stages import build_priced_records, build_silver_lines
from tillhouse.sources.folders import scratch_folder, work_folder
from tillhouse.sources.plain_tables import (
    AppendLog,
    KeyedTable,
    distinct_partition_values,
)
from tillhouse.sources.shop import Shop, Source
from tillhouse.sources.streams import AVAILABLE_NOW, Pace
from tillhouse.sources.tables import AppendTable
from tillhouse.streaming.runtime import for_each_batch, wait_for


def stream_bronze_to_gold(
    spark: SparkSession,
    source: Source,
    *,
    work_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Run both ETL stages on each micro-batch and append the order lines to ``live_gold``, partitioned by order day.

    Lookup tables are reloaded for every micro-batch, so new products, rates and locations need no restart. Locations
    are joined before the records are exploded into lines.
    """
    shop = Shop(spark, source)
    gold = AppendTable(
        work_folder(spark, work_dir) / "live_gold", partition_by=["order_day"]
    )

    def write_batch(batch_df: DataFrame, epoch_id: int) -> None:
        with scratch_folder(spark) as scratch:
            records = build_priced_records(batch_df, shop.rates())
            locations = prune_lookup(
                shop.places(), records, "shipping_address", scratch
            )
            gold.append(
                build_silver_lines(with_locations(records, locations), shop.products()),
                epoch_id,
            )

    wait_for(
        for_each_batch(
            shop.stream("bronze_orders", pace), write_batch, gold.folder, pace
        )
    )
    return gold.read().select(
        *ROW_KEY_COLUMNS,
        "line_no",
        "order_id",
        "order_ts",
        "customer_id",
        "product_id",
        "quantity",
        "item_name",
        "total_amount_usd",
        *LOCATION_COLUMNS,
    )


def stream_live_rate_conversion(
    spark: SparkSession,
    source: Source,
    *,
    max_age_seconds: int = 2 * HOUR,
    work_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Convert cryptocurrency records to USD at the latest quote fetched at most ``max_age_seconds`` before they arrived.

    Orders and quotes are separate streams, and either may lag. Each record is written immediately with the best
    available quote, if any, and upserted again when a quote for its time range arrives. A stream-stream join would
    instead buffer unmatched records until the watermark passes them, and drop late data.
    """
    shop = Shop(spark, source)
    converted = KeyedTable(
        work_folder(spark, work_dir) / "converted_orders",
        ROW_KEY_COLUMNS,
        part=to_utc_date("kafka_ts"),
    )
    quote_log = AppendLog(converted.home / "quotes", to_utc_date("fetched_at"))

    records = shop.record_stream(pace).filter(
        col("payment_method").isin(*CRYPTOCURRENCIES)
    )
    orders = records.select(
        *ROW_KEY_COLUMNS, "order_id", "payment_method", "total_amount", "kafka_ts"
    )
    quotes = filter_not_null(
        with_quoted_rate(shop.stream("rate_replies", pace)), "quoted_rate"
    )

    def write_batch(batch_df: DataFrame, epoch_id: int) -> None:
        with scratch_folder(spark) as scratch:
            events = scratch.stage(batch_df)
            pending, new_quotes = filter_not_null(events, "kafka_ts").select(
                *orders.columns
            ), filter_not_null(events, "quoted_rate")
            quote_log.append(new_quotes.select(*quotes.columns), epoch_id)
            if converted.exists():
                pending = pending.union(
                    _records_affected_by_quotes(
                        converted, new_quotes, max_age_seconds
                    ).select(*orders.columns)
                )
            days = distinct_partition_values(
                pending,
                _explode_days(
                    add_seconds("kafka_ts", -max_age_seconds), col("kafka_ts")
                ),
            )
            priced = with_quote(
                pending, quote_log.read(days), "kafka_ts", max_age_seconds
            )
            converted.upsert(
                priced.withColumn(
                    "order_usd", col("total_amount") * col("quoted_rate")
                ),
                epoch_id,
            )

    wait_for(
        for_each_batch(
            orders.unionByName(quotes, allowMissingColumns=True),
            write_batch,
            converted.home,
            pace,
        )
    )
    return converted.read().drop("total_amount", "kafka_ts")


def _records_affected_by_quotes(
    converted: KeyedTable, quotes: DataFrame, max_age_seconds: int
) -> DataFrame:
    """Return stored records from the hours in which any quote is valid, reading only the matching day partitions."""
    start = col("fetched_at")
    end = add_seconds("fetched_at", max_age_seconds)
    hours = quotes.select(
        explode(
            sequence(periods_since_epoch(start, HOUR), periods_since_epoch(end, HOUR))
        ).alias("hour")
    )
    existing = converted.read(
        distinct_partition_values(quotes, _explode_days(start, end))
    )
    by_hour = existing.withColumn("hour", periods_since_epoch("kafka_ts", HOUR))
    return lookup_join(by_hour, hours.distinct(), "hour", "left_semi")


def _explode_days(start: Column, end: Column) -> Column:
    return explode(sequence(to_utc_date(start), to_utc_date(end)))
