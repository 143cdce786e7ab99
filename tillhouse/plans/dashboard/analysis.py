"""Compute all dashboard reports in a single run."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tillhouse.domain import HOURLY_LIMIT
from tillhouse.functions.times import truncate_to_hour, day_start
from tillhouse.operators import line_reports
from tillhouse.operators.enrichment import with_locations
from tillhouse.operators.joins import one_to_one_join
from tillhouse.sources.catalog import ANALYSIS_NAMESPACE, replace_and_publish
from tillhouse.sources.folders import Folder, work_folder
from tillhouse.sources.order_lines import OrderLines
from tillhouse.sources.shop import Shop, Source


def analyze_orders(
    spark: SparkSession,
    source: Source,
    *,
    gold_dir: str | None = None,
    namespace: str = ANALYSIS_NAMESPACE,
    work_dir: str | None = None,
) -> DataFrame:
    """Run the full analysis on order lines from the gold table at ``gold_dir``, or from bronze if it is not set.

    Overwrites the ``fraud_bursts`` table and returns five reports as rows of (``report``, ``label``, ``period_start``,
    ``figure``):

    - 'fraud': number of suspected customers in the hour starting at ``period_start``;
    - 'segment': line count per customer segment;
    - 'city': USD total for each top city;
    - 'country': line count for each top country;
    - 'method': USD total per payment method for the day starting at ``period_start``.
    """
    lines = OrderLines(spark, source, gold_dir)
    fraud_table = work_folder(spark, work_dir) / "fraud_bursts"
    return analyze_lines(lines.priced(), fraud_table, namespace, lines.missing_places())


def analyze_current_orders(
    spark: SparkSession,
    source: Source,
    *,
    namespace: str = ANALYSIS_NAMESPACE,
    work_dir: str | None = None,
) -> DataFrame:
    """Return the five ``analyze_orders`` reports using only the latest record for each order.

    Line-level reports count an order's total once per item and again each time the order is resent. These order-level
    metrics avoid that overcounting. Overwrites the ``current_order_bursts`` table with the flagged hours.
    """
    shop = Shop(spark, source)
    fields = (
        "customer_id",
        "order_ts",
        "order_day",
        "payment_method",
        "shipping_address",
        "total_amount_usd",
    )
    orders = shop.orders(*fields).withColumn("line_count", lit(1))
    return analyze_lines(
        orders,
        work_folder(spark, work_dir) / "current_order_bursts",
        namespace,
        shop.places(),
    )


def analyze_lines(
    lines: DataFrame,
    fraud_table: Folder,
    namespace: str,
    locations: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the fraud table and return the five reports, scanning ``lines`` once.

    Pass ``locations`` if the lines have no city and country yet. The lookup is joined after aggregating by address.
    """
    location_columns = (
        ("city", "country") if locations is None else ("shipping_address",)
    )
    hourly_totals, customer_totals, location_totals, method_totals = _aggregate_totals(
        lines, location_columns
    )
    if locations is not None:
        location_totals = with_locations(location_totals, locations, one_to_one_join)
    bursts = replace_and_publish(
        line_reports.flag_bursts(hourly_totals), fraud_table, namespace
    )
    segments = line_reports.segment_sizes(line_reports.with_segment(customer_totals))
    reports = (
        _to_report_rows(
            "fraud",
            line_reports.count_suspects_per_hour(bursts),
            "number_of_customers",
            period=col("window_start"),
        ),
        _to_report_rows("segment", segments, "line_count", label="segment"),
        _to_report_rows(
            "city", line_reports.top_cities(location_totals), "total_usd", label="city"
        ),
        _to_report_rows(
            "country",
            line_reports.top_countries(location_totals),
            "line_count",
            label="country",
        ),
        _to_report_rows(
            "method",
            method_totals,
            "total_usd",
            label="payment_method",
            period=day_start("order_day"),
        ),
    )
    return reduce(DataFrame.union, reports)


def _aggregate_totals(
    lines: DataFrame, location_columns: Sequence[str]
) -> list[DataFrame]:
    """Total lines and USD in one pass by over-limit customer hour, customer, location, and payment method and day."""
    grouping_sets = [
        ["customer_id", "window_start"],
        ["customer_id"],
        list(location_columns),
        ["payment_method", "order_day"],
    ]
    keys = dict.fromkeys(key for grouping in grouping_sets for key in grouping)
    grouping_index = coalesce(
        *(
            when(F.grouping(grouping[-1]) == 0, i)
            for i, grouping in enumerate(grouping_sets)
        )
    )
    totals = work_folder(lines.sparkSession).stage(
        lines.withColumn("window_start", truncate_to_hour("order_ts"))
        .groupingSets(grouping_sets, *keys)
        .agg(
            grouping_index.alias("grouping_no"),
            line_reports.total_lines(),
            line_reports.total_line_usd(),
        )
        .filter((col("grouping_no") > 0) | (col("line_count") > HOURLY_LIMIT))
    )
    return [
        totals.filter(col("grouping_no") == i).select(
            *grouping, "line_count", "total_usd"
        )
        for i, grouping in enumerate(grouping_sets)
    ]


def _to_report_rows(
    report_name: str,
    df: DataFrame,
    metric_column: str,
    label: str | None = None,
    period: Column | None = None,
) -> DataFrame:
    return df.select(
        lit(report_name).alias("report"),
        (lit(None) if label is None else col(label)).cast("string").alias("label"),
        lit(period).cast("timestamp").alias("period_start"),
        col(metric_column).cast("double").alias("figure"),
    )
