"""Order velocity checks that detect unusually high hourly activity per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillhouse.domain import GOLD_STAGE, HOURLY_LIMIT
from tillhouse.functions.times import truncate_to_hour
from tillhouse.functions.values import sum_if
from tillhouse.operators.joins import lookup_join, with_membership_flag
from tillhouse.operators.line_reports import line_bursts, total_lines
from tillhouse.operators.orders import filter_not_null
from tillhouse.operators.pace import orders_in_trailing_hour
from tillhouse.sources.catalog import ANALYSIS_NAMESPACE, replace_and_publish
from tillhouse.sources.folders import work_folder
from tillhouse.sources.order_lines import OrderLines
from tillhouse.sources.shop import Shop, Source
from tillhouse.sources.tables import AppendTable


def detect_fraud_bursts(
    spark: SparkSession,
    source: Source,
    *,
    limit: int = HOURLY_LIMIT,
    gold_dir: str | None = None,
    save: bool = True,
    namespace: str = ANALYSIS_NAMESPACE,
    work_dir: str | None = None,
) -> DataFrame:
    """Return the hourly tumbling windows in which a customer has more than ``limit`` order lines.

    Reads lines from the gold table at ``gold_dir`` if given, otherwise from bronze. If ``save`` is true, the result
    overwrites the ``fraud_bursts`` table in ``namespace``, which alert rules monitor.
    """
    bursts = line_bursts(OrderLines(spark, source, gold_dir).counted(), limit)
    return (
        replace_and_publish(
            bursts, work_folder(spark, work_dir) / "fraud_bursts", namespace
        )
        if save
        else bursts
    )


def fraud_alert_digest(
    spark: SparkSession, source: Source, *, limit: int = HOURLY_LIMIT
) -> DataFrame:
    """Return one alert row per flagged customer, with a summary of their flagged hours and their contact details."""
    shop = Shop(spark, source)
    flagged_customers = (
        line_bursts(shop.lines(), limit)
        .groupBy("customer_id")
        .agg(
            count("*").alias("flagged_hours"),
            F.min("window_start").alias("first_hour"),
            F.max("window_start").alias("latest_hour"),
            F.max("line_count").alias("peak_lines"),
        )
    )
    return flagged_customers.join(
        shop.profiles().select("customer_id", "full_name", "email", "phone"),
        "customer_id",
        "left",
    )


def fraud_bursts_by_order(
    spark: SparkSession,
    source: Source,
    *,
    limit: int = HOURLY_LIMIT,
    namespace: str = ANALYSIS_NAMESPACE,
    work_dir: str | None = None,
) -> DataFrame:
    """Publish ``fraud_order_bursts``: hourly tumbling windows in which a customer has more than ``limit`` orders.

    Counting orders instead of lines avoids flagging a single order that has many lines or many duplicates.
    """
    orders = filter_not_null(
        Shop(spark, source).orders("customer_id", "order_ts", "total_amount_usd"),
        "order_ts",
    )
    bursts = (
        orders.groupBy(
            "customer_id", truncate_to_hour("order_ts").alias("window_start")
        )
        .agg(
            count("*").alias("order_count"),
            F.sum("total_amount_usd").alias("total_usd"),
        )
        .filter(col("order_count") > limit)
    )
    return replace_and_publish(
        bursts, work_folder(spark, work_dir) / "fraud_order_bursts", namespace
    )


def fraud_rolling_hour_velocity(
    spark: SparkSession, source: Source, *, limit: int = HOURLY_LIMIT
) -> DataFrame:
    """Return orders whose customer has more than ``limit`` orders in the trailing hour, including that order.

    The sliding window catches bursts that span a tumbling window boundary.
    """
    orders = filter_not_null(
        Shop(spark, source).orders("customer_id", "order_ts"), "customer_id", "order_ts"
    )
    over_limit = orders_in_trailing_hour(orders).filter(col("orders_in_hour") > limit)
    return lookup_join(orders, over_limit, ["customer_id", "order_ts"], "inner")


def new_fraud_alerts(
    spark: SparkSession,
    source: Source,
    *,
    limit: int = HOURLY_LIMIT,
    work_dir: str | None = None,
) -> DataFrame:
    """Return the customer-hours that now exceed ``limit`` lines but did not in the batches already loaded to gold.

    Previously flagged hours are backfilled into the alert table before the new ones are appended. The table is
    deduplicated by customer and hour, so a rerun without new data appends nothing.
    """
    shop = Shop(spark, source)
    alert_table = AppendTable(work_folder(spark, work_dir) / "fraud_alert_log")
    lines = with_membership_flag(
        filter_not_null(shop.lines(), "order_ts"),
        shop.finished_batches(GOLD_STAGE),
        "was_seen",
    )
    flagged = work_folder(spark).stage(
        lines.groupBy("customer_id", truncate_to_hour("order_ts").alias("window_start"))
        .agg(
            sum_if(col("was_seen"), "line_count").alias("previous_lines"), total_lines()
        )
        .filter(col("line_count") > limit)
    )
    was_flagged = col("previous_lines") > limit
    _append_new_alerts(alert_table, flagged.filter(was_flagged))
    _append_new_alerts(alert_table, flagged.filter(~was_flagged))
    return flagged.filter(~was_flagged)


def _append_new_alerts(alert_table: AppendTable, flagged: DataFrame) -> None:
    if alert_table.loads():
        existing = alert_table.read()
        join_condition = [
            flagged[key].eqNullSafe(existing[key])
            for key in ("customer_id", "window_start")
        ]
        flagged = flagged.join(existing, join_condition, "left_anti")
    if not flagged.isEmpty():
        alert_table.append(flagged, len(alert_table.loads()))
