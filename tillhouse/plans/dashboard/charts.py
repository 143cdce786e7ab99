"""One job per dashboard chart. All jobs aggregate order lines as stored, without deduplication.

Each job reads the gold table at ``gold_dir`` or, if that is not set, only the required columns of the bronze table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, when

from tillhouse.domain import (
    HOURLY_LIMIT,
    PAYMENT_METHODS,
    REGULAR_LIMIT,
    TOP_N,
    VIP_LIMIT,
)
from tillhouse.functions.times import hour_of_day, to_utc_date
from tillhouse.operators import line_reports
from tillhouse.sources.order_lines import OrderLines
from tillhouse.sources.shop import Shop, Source

OTHER_METHODS = "other_methods"


def _suspects_by_day_and_hour(
    lines: OrderLines, limit: int, hour_format: str
) -> DataFrame:
    return line_reports.count_suspects_per_hour(
        line_reports.line_bursts(lines.counted(), limit)
    ).select(
        to_utc_date("window_start").cast("string").alias("window_day"),
        format_string(hour_format, hour_of_day("window_start")).alias("window_hour"),
        "number_of_customers",
    )


def fraud_suspects_by_hour(
    spark: SparkSession,
    source: Source,
    *,
    limit: int = HOURLY_LIMIT,
    gold_dir: str | None = None,
) -> DataFrame:
    """Count customers with more than ``limit`` order lines in an hour, by day and hour."""
    return _suspects_by_day_and_hour(
        OrderLines(spark, source, gold_dir), limit, "%02d:00:00"
    )


def fraud_heatmap(
    spark: SparkSession,
    source: Source,
    *,
    limit: int = HOURLY_LIMIT,
    gold_dir: str | None = None,
) -> DataFrame:
    """Pivot fraud suspect counts to one row per day with columns ``h00`` to ``h23``, null for hours with none."""
    suspects = _suspects_by_day_and_hour(
        OrderLines(spark, source, gold_dir), limit, "h%02d"
    )
    hour_columns = [f"h{hour:02d}" for hour in range(24)]
    return (
        suspects.groupBy("window_day")
        .pivot("window_hour", hour_columns)
        .sum("number_of_customers")
    )


def customer_segments(
    spark: SparkSession,
    source: Source,
    *,
    regular_limit: int = REGULAR_LIMIT,
    vip_limit: int = VIP_LIMIT,
    gold_dir: str | None = None,
) -> DataFrame:
    """Classify each customer as VIP, Regular or Normal by order line count."""
    return line_reports.segment_customers(
        OrderLines(spark, source, gold_dir).counted(), regular_limit, vip_limit
    )


def segment_totals(
    spark: SparkSession,
    source: Source,
    *,
    regular_limit: int = REGULAR_LIMIT,
    vip_limit: int = VIP_LIMIT,
    gold_dir: str | None = None,
) -> DataFrame:
    """Return each segment's customer count and share of all order lines."""
    customers = customer_segments(
        spark,
        source,
        regular_limit=regular_limit,
        vip_limit=vip_limit,
        gold_dir=gold_dir,
    )
    return line_reports.segment_sizes(customers)


def top_cities_by_usd(
    spark: SparkSession,
    source: Source,
    *,
    count: int = TOP_N,
    gold_dir: str | None = None,
) -> DataFrame:
    """Return the top cities by USD amount summed over order lines."""
    lines = OrderLines(spark, source, gold_dir)
    return line_reports.top_cities(
        lines.by_place(lines.priced(), line_reports.total_line_usd()), count
    )


def top_countries_by_lines(
    spark: SparkSession,
    source: Source,
    *,
    count: int = TOP_N,
    gold_dir: str | None = None,
) -> DataFrame:
    """Return the top countries by order line count."""
    lines = OrderLines(spark, source, gold_dir)
    return line_reports.top_countries(
        lines.by_place(lines.counted(), line_reports.total_lines()), count
    )


def country_map_counts(
    spark: SparkSession,
    source: Source,
    *,
    count: int = TOP_N,
    gold_dir: str | None = None,
) -> DataFrame:
    """Return every country on the world map, with a line count for the top countries and null for the rest."""
    top_countries = top_countries_by_lines(
        spark, source, count=count, gold_dir=gold_dir
    )
    countries = Shop(spark, source).table("map_countries")
    joined = countries.join(
        top_countries, col("country_name") == col("country"), "left"
    )
    return joined.select("country_name", "continent", "line_count")


def usd_by_method_and_day(
    spark: SparkSession, source: Source, *, gold_dir: str | None = None
) -> DataFrame:
    """Sum the USD amount over order lines by payment method and order day."""
    return line_reports.usd_per_method_and_day(
        OrderLines(spark, source, gold_dir).priced()
    )


def usd_method_day_pivot(
    spark: SparkSession, source: Source, *, gold_dir: str | None = None
) -> DataFrame:
    """Pivot daily line-level USD totals to one column per known payment method, plus one for all other methods."""
    method = col("payment_method")
    method_category = when(method.isin(*PAYMENT_METHODS), method).otherwise(
        OTHER_METHODS
    )
    return (
        usd_by_method_and_day(spark, source, gold_dir=gold_dir)
        .withColumn("payment_method", method_category)
        .groupBy("order_day")
        .pivot("payment_method", [*PAYMENT_METHODS, OTHER_METHODS])
        .sum("total_usd")
        .withColumnsRenamed(
            {name: name.lower().replace(" ", "_") for name in PAYMENT_METHODS}
        )
    )
