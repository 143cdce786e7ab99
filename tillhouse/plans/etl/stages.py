"""The two scheduled ETL stages: bronze records to silver lines, and silver lines to gold lines.

Each stage logs processed batches instead of deleting them. Its input is never modified, so streams can keep reading
it, and reruns are idempotent: they read and write no rows.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillhouse.domain import GOLD_STAGE, LOCATION_COLUMNS, ROW_KEY_COLUMNS, SILVER_STAGE
from tillhouse.operators.enrichment import with_locations, with_products, with_usd
from tillhouse.operators.joins import (
    fits_broadcast,
    join_per_file,
    lookup_join,
    prune_lookup,
)
from tillhouse.operators.orders import (
    explode_items,
    repartition_by_day,
    with_order_time,
)
from tillhouse.session import size_tasks_by_row_count
from tillhouse.sources.catalog import publish_loads
from tillhouse.sources.folders import scratch_folder, work_folder
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.ledger import FILE, BatchInput, BatchLedger, Load
from tillhouse.sources.shop import Shop, Source
from tillhouse.sources.tables import AppendTable

log = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]

SILVER_COLUMNS = (
    "batch_id",
    "order_id",
    "order_ts",
    "order_day",
    "customer_id",
    "shipping_address",
    "total_amount",
    "payment_method",
    "payment_status",
    "order_status",
    "product_id",
    "quantity",
    "item_id",
    "item_name",
    "item_unit_price",
    "crypto_currency",
    "usd_rate",
    "total_amount_usd",
    "message",
)


def build_priced_records(bronze: DataFrame, rates: DataFrame) -> DataFrame:
    """Flatten bronze records, parse the order timestamp and convert the total to USD.

    All nested order fields are selected, so fields added by later schema versions propagate to downstream tables.
    """
    return with_usd(
        with_order_time(bronze.select(*ROW_KEY_COLUMNS, "parsed_value.*")).drop(
            "order_date"
        ),
        rates,
    )


def build_silver_lines(
    records: DataFrame, products: DataFrame, keep_itemless: bool = False
) -> DataFrame:
    """Explode priced records into one row per item with product details, partitioned by order day.

    Exploding duplicates the order fields, so repartition first unless the product join would shuffle the rows again.
    """
    if fits_broadcast(products):
        return with_products(
            explode_items(repartition_by_day(records, "order_day"), keep_itemless),
            products,
        )
    return repartition_by_day(
        with_products(explode_items(records, keep_itemless), products), "order_day"
    )


def build_gold_lines(
    silver: DataFrame, locations: DataFrame, is_gathered: bool = False
) -> DataFrame:
    """Enrich silver lines with locations, partitioned by order day. Legacy lines also get an order timestamp and day.

    Input files already clustered by day (``is_gathered``) need no shuffle if the locations can be broadcast, and one
    shuffle otherwise.
    """
    if is_gathered:
        return with_locations(
            silver,
            locations,
            lookup_join if fits_broadcast(locations) else join_per_file,
        )
    if "order_day" not in silver.columns:
        silver = with_order_time(silver).withColumn(
            "order_date", col("order_date").cast("string")
        )
    return repartition_by_day(with_locations(silver, locations), "order_day")


@dataclass
class RunReport:
    """Input and output row counts for a single run."""

    rows_read: int = 0
    rows_written: int = 0


def append_new_batches(
    source: BatchInput,
    transform: Transform,
    target: AppendTable,
    skip: DataFrame | None = None,
    feed: str = "main",
) -> RunReport:
    """Transform and append the rows not yet in ``target``, excluding the batches listed in ``skip``."""
    report = RunReport()

    def write_load(load: Load) -> None:
        load_name = f"{feed}-{load.number}"
        if not target.has_load(load_name):
            with size_tasks_by_row_count(target.folder.spark, load.row_count):
                report.rows_written += _append_load(
                    transform(load.rows), target, load_name
                )
            report.rows_read += load.row_count

    BatchLedger(target.folder, feed).process(source, write_load, skip)
    return _finalize_run(report, source.rows.drop(FILE), transform, target)


def append_new_loads(
    source: AppendTable, transform: Transform, target: AppendTable
) -> RunReport:
    """Read only the ``source`` loads missing from ``target``, then transform and append each under the same name."""
    report = RunReport()
    for load_name in sorted(set(source.loads()) - set(target.loads())):
        row_count = source.row_count(load_name)
        with size_tasks_by_row_count(target.folder.spark, row_count):
            report.rows_written += _append_load(
                transform(source.read([load_name])), target, load_name
            )
        report.rows_read += row_count
    return _finalize_run(report, source.read([]), transform, target)


def _append_load(df: DataFrame, target: AppendTable, load_name: str) -> int:
    """Append a new load to the table and return the row count observed during the write."""
    observation = Observation()
    target.append(df.observe(observation, count("*").alias("rows")), load_name)
    return observation.get["rows"]


def _finalize_run(
    report: RunReport, df: DataFrame, transform: Transform, target: AppendTable
) -> RunReport:
    """Log the run report. An empty run still declares the target schema so that readers can resolve its columns."""
    if not report.rows_read:
        target.declare(transform(df.limit(0)).schema)
    log.info("%s: %s", target.folder.path, report)
    return report


def write_silver(
    shop: Shop,
    lake: Lakehouse,
    skip: DataFrame | None = None,
    keep_itemless: bool = False,
    **stamps: int | str,
) -> RunReport:
    """Stage 1: append order lines from unprocessed bronze batches to silver.

    ``skip`` lists additional batch IDs to treat as processed, such as those recorded in another log. ``stamps`` are
    added to the new lines as literal columns.
    """

    def transform(records: DataFrame) -> DataFrame:
        lines = build_silver_lines(
            build_priced_records(records, shop.rates()), shop.products(), keep_itemless
        )
        return lines.withColumns({name: lit(value) for name, value in stamps.items()})

    report = append_new_batches(
        shop.batches("bronze_orders"), transform, lake.silver, skip
    )
    _publish(lake, lake.silver)
    return report


def write_gold(
    shop: Shop, lake: Lakehouse, history: BatchInput | None = None
) -> RunReport:
    """Stage 2: enrich new lines from silver, or from ``history`` if given, with locations and append them to gold."""
    with scratch_folder(shop.spark) as scratch:

        def transform(lines: DataFrame) -> DataFrame:
            locations = prune_lookup(shop.places(), lines, "shipping_address", scratch)
            return build_gold_lines(lines, locations, is_gathered=history is None)

        if history is None:
            report = append_new_loads(lake.silver, transform, lake.gold)
        else:
            report = append_new_batches(history, transform, lake.gold, feed="history")
    _publish(lake, lake.gold)
    return report


def _publish(lake: Lakehouse, table: AppendTable) -> None:
    if lake.namespace:
        publish_loads(table, lake.namespace)


STAGES = {SILVER_STAGE: write_silver, GOLD_STAGE: write_gold}


def refine_bronze_to_silver(
    spark: SparkSession,
    source: Source,
    *,
    keep_itemless: bool = False,
    namespace: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Append order lines from new bronze batches to the silver table and return the table.

    Records without items are dropped, or kept as one line with a null product if ``keep_itemless`` is set. If
    ``namespace`` is given, the table is registered under it in the SQL catalog.
    """
    lake = Lakehouse(work_folder(spark, work_dir), namespace)
    write_silver(Shop(spark, source), lake, keep_itemless=keep_itemless)
    return lake.silver.read().select(*SILVER_COLUMNS)


def enrich_silver_to_gold(
    spark: SparkSession,
    source: Source,
    *,
    namespace: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Enrich the silver lines in ``legacy_lines`` with locations, append them to gold and return the gold table.

    Migrated lines are also accepted. If ``namespace`` is given, the table is registered under it in the SQL catalog.
    """
    shop = Shop(spark, source)
    lake = Lakehouse(work_folder(spark, work_dir), namespace)
    write_gold(shop, lake, shop.batches("legacy_lines"))
    columns = [*shop.table("legacy_lines").columns, *LOCATION_COLUMNS]
    if "order_day" not in columns:
        columns.insert(columns.index("order_date") + 1, "order_day")
    return lake.gold.read().select(*columns)


def run_etl_stages(
    spark: SparkSession,
    source: Source,
    *,
    stages: Sequence[int] = (SILVER_STAGE, GOLD_STAGE),
    namespace: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Run the given ETL stages in order and aggregate the gold table by day and country.

    Each stage logs its input and output row counts. If ``namespace`` is given, the tables are registered under it in
    the SQL catalog as ``silver`` and ``gold``.
    """
    if unknown := sorted(set(stages) - STAGES.keys()):
        raise ValueError(
            f"unknown stage {unknown[0]!r}: {SILVER_STAGE} writes silver and {GOLD_STAGE} writes gold"
        )
    shop = Shop(spark, source)
    lake = Lakehouse(work_folder(spark, work_dir), namespace)
    for stage_no in stages:
        STAGES[stage_no](shop, lake)
    if lake.gold.schema() is None:
        lake.gold.declare(build_gold_lines(lake.silver.read([]), shop.places()).schema)
    return _summarize_lines(lake.gold.read(), "order_day", "country")


def resume_silver_after_stop(
    spark: SparkSession,
    source: Source,
    *,
    namespace: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Load batches not marked as finished in ``processed_batches`` into silver and return a summary per batch."""
    shop = Shop(spark, source)
    lake = Lakehouse(work_folder(spark, work_dir), namespace)
    finished_batches = shop.finished_batches(SILVER_STAGE)
    write_silver(shop, lake, skip=finished_batches)
    resumed_batches = (
        BatchLedger(lake.silver.folder)
        .finished_batches()
        .join(finished_batches, "batch_id", "left_anti")
    )
    batch_totals = _summarize_lines(lake.silver.read(), "batch_id")
    return resumed_batches.join(batch_totals, "batch_id", "left").fillna(
        0, ["line_count", "matched_lines"]
    )


def _summarize_lines(lines: DataFrame, *keys: str) -> DataFrame:
    return lines.groupBy(*keys).agg(
        count("*").alias("line_count"),
        count("item_id").alias("matched_lines"),
        F.sum("total_amount_usd").alias("total_usd"),
    )
