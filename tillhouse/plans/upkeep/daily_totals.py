"""Daily totals maintained incrementally instead of being fully recomputed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from tillhouse.domain import GOLD_STAGE
from tillhouse.functions.values import sum_if
from tillhouse.operators.enrichment import with_usd
from tillhouse.operators.joins import with_membership_flag
from tillhouse.operators.line_reports import total_line_usd
from tillhouse.operators.orders import flatten, with_order_time
from tillhouse.sources.folders import persisted, work_folder
from tillhouse.sources.ledger import BatchLedger, Load
from tillhouse.sources.plain_tables import KeyedTable
from tillhouse.sources.shop import Shop, Source

_MEASURES = ("old_lines", "new_lines", "total_usd")


def refresh_daily_totals_for_late_rows(
    spark: SparkSession, source: Source, *, work_dir: str | None = None
) -> DataFrame:
    """Store daily totals for the batches that have reached gold, then merge in all newer batches.

    Only days with new or late-arriving lines are rewritten, and no batch is counted twice. ``change_kind`` indicates
    whether the newer batches left a day unchanged ('kept'), modified it ('updated') or inserted it ('added').
    """
    shop = Shop(spark, source)
    table = KeyedTable(
        work_folder(spark, work_dir) / "daily_totals",
        ["order_day"],
        part=col("order_day"),
    )
    gold_batches = shop.finished_batches(GOLD_STAGE)

    def aggregate_by_day(bronze: DataFrame) -> DataFrame:
        records = with_membership_flag(
            with_order_time(flatten(bronze)), gold_batches, "is_old"
        )
        records_with_usd = with_usd(records.filter(col("line_count") > 0), shop.rates())
        return records_with_usd.groupBy("order_day").agg(
            sum_if(col("is_old"), "line_count").alias("old_lines"),
            sum_if(~col("is_old"), "line_count").alias("new_lines"),
            total_line_usd(),
        )

    def upsert_load(load: Load) -> None:
        with persisted(aggregate_by_day(load.rows)) as increments:
            table.upsert(
                (
                    _merge_daily_totals(increments, table.read_around(increments))
                    if table.exists()
                    else increments
                ),
                load.number,
            )

    ledger = BatchLedger(table.home)
    bronze = shop.batches("bronze_orders")
    ledger.process(bronze, upsert_load, only=gold_batches)
    ledger.process(bronze, upsert_load)

    change_kind = (
        when(col("new_lines") == 0, "kept")
        .when(col("old_lines") == 0, "added")
        .otherwise("updated")
    )
    daily_totals = (
        table.read()
        if table.exists()
        else aggregate_by_day(shop.table("bronze_orders"))
    )
    return daily_totals.withColumn("change_kind", change_kind)


def _merge_daily_totals(increments: DataFrame, existing_totals: DataFrame) -> DataFrame:
    """Add ``increments`` to the existing totals and return only the affected days."""
    combined = increments.withColumn("is_touched", lit(True)).unionByName(
        existing_totals, allowMissingColumns=True
    )
    sums = (F.sum(name).alias(name) for name in _MEASURES)
    daily_totals = combined.groupBy("order_day").agg(
        *sums, bool_or("is_touched").alias("is_touched")
    )
    return daily_totals.filter("is_touched").drop("is_touched")
