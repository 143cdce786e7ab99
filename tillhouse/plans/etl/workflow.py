"""End-to-end lakehouse workflows in which each step reads the stored output of the previous step.

Each step starts only after the previous one succeeds and tracks its own progress. Workflows are therefore safe to
rerun after a failure, and a run without new input appends nothing.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    struct,
)

from tillhouse.domain import HOURLY_LIMIT, SILVER_STAGE
from tillhouse.functions.times import truncate_to_hour, to_utc_date
from tillhouse.operators.orders import filter_not_null
from tillhouse.plans.dashboard.analysis import analyze_orders
from tillhouse.plans.etl.dimensions import refresh_crypto_rates, refreshed_rates_table
from tillhouse.plans.etl.history import migrate_history
from tillhouse.plans.etl.stages import write_gold, write_silver
from tillhouse.plans.upkeep.batches import WorkingCopy
from tillhouse.sources.catalog import ANALYSIS_NAMESPACE, LAKE_NAMESPACE, publish
from tillhouse.sources.folders import work_folder
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.ledger import BatchLedger
from tillhouse.sources.plain_tables import PlainTable
from tillhouse.sources.shop import Shop, Source
from tillhouse.sources.tables import AppendTable
from tillhouse.streaming.ingest import ingest


def topic_to_fraud_alerts(
    spark: SparkSession,
    source: Source,
    *,
    limit: int = HOURLY_LIMIT,
    namespace: str = ANALYSIS_NAMESPACE,
    lake_namespace: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Ingest new frames, load them into silver and gold, refresh the fraud table from gold and record an alert.

    Only gold day partitions with new lines are recomputed. A non-empty fraud table produces one alert per gold table
    state. If ``lake_namespace`` is given, silver and gold are registered under it in the SQL catalog.
    """
    shop = Shop(spark, source)
    lake = Lakehouse(work_folder(spark, work_dir), lake_namespace)
    ingest(shop, lake.folder.path)
    write_silver(shop.with_table("bronze_orders", lake.bronze.folder), lake)
    write_gold(shop, lake)

    fraud_table = PlainTable(lake.folder / "gold_fraud_bursts")
    _update_bursts(fraud_table, lake.gold, limit)
    publish(fraud_table, namespace)
    bursts = fraud_table.read()

    alert = bursts.agg(
        count("*").alias("flagged_hours"),
        count_distinct(struct("customer_id")).alias("flagged_customers"),
        F.max("window_start").alias("latest_hour"),
        current_timestamp().alias("raised_at"),
    )
    AppendTable(lake.folder / "workflow_alerts").append(
        alert.filter("flagged_hours > 0"), len(lake.gold.loads())
    )
    return bursts


def _update_bursts(table: PlainTable, gold: AppendTable, limit: int) -> None:
    """Incrementally update flagged hours. Hourly windows never span days, so results for unchanged days are reused."""
    checkpoints = table.home / "counted"
    version = table.version()
    previous_state = (
        json.loads(checkpoints.read_text(str(version)))
        if (checkpoints / str(version)).exists()
        else {}
    )
    current_state = {"limit": limit, "loads": gold.loads()}
    if previous_state == current_state:
        return
    if previous_state.get("limit") == limit:
        changed_days = gold.partitions_of(
            set(current_state["loads"]) - set(previous_state["loads"])
        )
        unchanged_bursts = table.read().filter(
            ~to_utc_date("window_start").cast("string").isin(changed_days)
        )
        bursts = unchanged_bursts.union(
            _detect_bursts(
                gold.read().filter(col("order_day").cast("string").isin(changed_days)),
                limit,
            )
        )
    else:
        bursts = _detect_bursts(gold.read(), limit)
    # Write the checkpoint before the table, under a version that no interrupted attempt has used.
    version = len([name for name in checkpoints.names() if name.isdigit()])
    checkpoints.write_text(str(version), json.dumps(current_state))
    table.replace(bursts, version)


def _detect_bursts(lines: DataFrame, limit: int) -> DataFrame:
    return (
        filter_not_null(lines, "order_ts")
        .groupBy("customer_id", truncate_to_hour("order_ts").alias("window_start"))
        .agg(
            count("*").alias("line_count"),
            F.max("total_amount_usd").alias("max_usd"),
            count_distinct("country").alias("country_count"),
        )
        .filter(col("line_count") > limit)
    )


def history_to_dashboard(
    spark: SparkSession,
    source: Source,
    *,
    namespace: str = ANALYSIS_NAMESPACE,
    work_dir: str | None = None,
) -> DataFrame:
    """Load the migrated history and new orders into one gold table and run the full analysis on it.

    Returns the ``analyze_orders`` reports. Migrated lines have a date but no timestamp, so fraud detection skips them.
    """
    shop = Shop(spark, source)
    lake = Lakehouse(work_folder(spark, work_dir))
    migrated_shop = shop.with_table(
        "legacy_lines", migrate_history(shop, lake.folder).folder
    )
    write_silver(shop, lake)
    write_gold(shop, lake, migrated_shop.batches("legacy_lines"))
    write_gold(shop, lake)
    return analyze_orders(
        spark,
        {},
        gold_dir=lake.gold.folder.path,
        namespace=namespace,
        work_dir=lake.folder.path,
    )


def gold_reports_across_runs(
    spark: SparkSession,
    source: Source,
    *,
    namespace: str = LAKE_NAMESPACE,
    work_dir: str | None = None,
) -> DataFrame:
    """Run the ETL before and after a rate refresh, then aggregate the gold table by payment method and day.

    The first run loads the batches listed for silver in ``processed_batches`` at the original rates. The second run
    loads all remaining batches at the refreshed rates. Lines are never repriced, and each batch is purged from the
    bronze working copy as soon as it is written to silver.
    """
    shop = Shop(spark, source)
    lake = Lakehouse(work_folder(spark, work_dir), namespace)
    working_copy = WorkingCopy(lake.folder)
    rates_table = refreshed_rates_table(lake.folder)

    def run_etl(
        run_number: int, shop_with_rates: Shop, batch_ids: DataFrame | None = None
    ) -> None:
        working_copy.add_new_batches(shop.batches("bronze_orders"), batch_ids)
        write_silver(
            shop_with_rates.with_table("bronze_orders", working_copy.table.folder),
            lake,
            etl_run=run_number,
        )
        working_copy.purge(
            BatchLedger(lake.silver.folder).finished_batches().select("batch_id")
        )
        write_gold(shop_with_rates, lake)

    if not rates_table.exists():
        run_etl(1, shop, batch_ids=shop.finished_batches(SILVER_STAGE))
    refresh_crypto_rates(spark, source, work_dir=lake.folder.path)
    run_etl(2, shop.with_table("crypto_rates", rates_table.folder))

    return (
        lake.gold.read()
        .groupBy("payment_method", "order_day")
        .agg(
            count_if(col("etl_run") == 1).alias("first_run_lines"),
            count_if(col("etl_run") == 2).alias("second_run_lines"),
            F.sum("total_amount_usd").alias("total_usd"),
        )
    )
