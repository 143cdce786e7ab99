"""Streaming aggregates that count each order once, using its latest record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window

from tillhouse.functions.times import to_utc_date, week_start
from tillhouse.operators.enrichment import with_category, with_usd
from tillhouse.operators.orders import explode_items, filter_not_null
from tillhouse.sources.folders import work_folder
from tillhouse.sources.shop import Shop, Source
from tillhouse.sources.streams import AVAILABLE_NOW, Pace
from tillhouse.streaming.revisions import OrderTotalsSpec, IncrementalTotals
from tillhouse.streaming.runtime import wait_for

_ENTRY_KEY = ("order_id", "kafka_ts")


def _materialize_totals(
    shop: Shop, name: str, spec: OrderTotalsSpec, work_dir: str | None, trigger: Pace
) -> DataFrame:
    table = IncrementalTotals(work_folder(shop.spark, work_dir) / name, spec)
    wait_for(table.start(shop.record_stream(trigger), trigger))
    return table.read()


def stream_customer_totals(
    spark: SparkSession,
    source: Source,
    *,
    work_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each customer's order count, total spend and latest order time, correcting them when an order is re-sent."""
    shop = Shop(spark, source)

    def build_entries(orders: DataFrame) -> DataFrame:
        return with_usd(orders, shop.rates()).select(
            *_ENTRY_KEY, "customer_id", "order_ts", "total_amount_usd"
        )

    spec = OrderTotalsSpec(
        fields=["customer_id", "order_ts", "total_amount", "payment_method"],
        entries=build_entries,
        keys=["customer_id"],
        sums={"total_usd": "total_amount_usd"},
        maxima={"last_order_ts": "order_ts"},
    )
    return _materialize_totals(shop, "customer_totals", spec, work_dir, trigger)


def stream_category_totals(
    spark: SparkSession,
    source: Source,
    *,
    work_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain order, line item and unit counts per product category. Unknown products have a null category."""
    shop = Shop(spark, source)

    def build_entries(orders: DataFrame) -> DataFrame:
        line_items = with_category(explode_items(orders), shop.products())
        return line_items.groupBy(*_ENTRY_KEY, "category").agg(
            count("*").alias("lines"), F.sum("quantity").alias("units")
        )

    spec = OrderTotalsSpec(
        fields=["order_items"],
        entries=build_entries,
        keys=["category"],
        sums={"line_count": "lines", "unit_count": "units"},
    )
    return _materialize_totals(shop, "category_totals", spec, work_dir, trigger)


def stream_order_status_counts(
    spark: SparkSession,
    source: Source,
    *,
    work_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain order counts by payment status and order status. A status update moves the order to its new group."""
    status_columns = ["payment_status", "order_status"]
    spec = OrderTotalsSpec(
        fields=status_columns,
        entries=lambda orders: orders.select(*_ENTRY_KEY, *status_columns),
        keys=status_columns,
    )
    return _materialize_totals(
        Shop(spark, source), "status_counts", spec, work_dir, trigger
    )


def stream_sales_windows(
    spark: SparkSession,
    source: Source,
    *,
    length: str = "1 hour",
    slide: str = "15 minutes",
    work_dir: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain order counts and sales over sliding windows of order time. Late-arriving orders are always counted."""
    shop = Shop(spark, source)

    def build_entries(orders: DataFrame) -> DataFrame:
        return with_usd(filter_not_null(orders, "order_ts"), shop.rates()).select(
            *_ENTRY_KEY, "order_ts", "total_amount_usd"
        )

    def assign_windows(entries: DataFrame) -> DataFrame:
        windowed = entries.withColumn("window", window("order_ts", length, slide))
        bounds = {"window_start": col("window.start"), "window_end": col("window.end")}
        return windowed.withColumns(bounds).drop("window")

    spec = OrderTotalsSpec(
        fields=["order_ts", "total_amount", "payment_method"],
        entries=build_entries,
        spread=assign_windows,
        keys=["window_start", "window_end"],
        part=week_start(to_utc_date("window_start")),
        sums={"total_usd": "total_amount_usd"},
    )
    return _materialize_totals(shop, "sales_windows", spec, work_dir, trigger)
