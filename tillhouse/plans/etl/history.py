"""Migrate legacy silver lines (unpartitioned, with string dates) to the current table layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    col,
    collect_list,
    flatten,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillhouse.domain import ORDER_FIELDS
from tillhouse.operators.orders import (
    explode_items,
    repartition_by_day,
    filter_not_null,
    with_order_time,
)
from tillhouse.plans.etl.stages import append_new_batches, build_priced_records
from tillhouse.sources.folders import Folder, work_folder
from tillhouse.sources.plain_tables import PlainTable
from tillhouse.sources.shop import Shop, Source
from tillhouse.sources.tables import AppendTable

# Euclid's algorithm takes at most this many steps on 64-bit integers.
_EUCLID_STEPS = 92


def migrate_history(shop: Shop, folder: Folder) -> PlainTable:
    """Write the legacy lines to the ``history_by_date`` table in ``folder``, partitioned by parsed order date."""
    migrated_table = PlainTable(folder / "history_by_date", partition_by="order_date")
    parsed_lines = with_order_time(shop.table("legacy_lines")).withColumn(
        "order_date", col("order_day")
    )
    migrated_table.replace(parsed_lines.drop("order_ts", "order_day"))
    return migrated_table


def migrate_history_by_date(
    spark: SparkSession, source: Source, *, work_dir: str | None = None
) -> DataFrame:
    """Rewrite ``legacy_lines`` partitioned by a date-typed ``order_date``, overwriting any previous migration.

    Lines with an invalid date are kept with a null date. The source table is not modified.
    """
    return migrate_history(Shop(spark, source), work_folder(spark, work_dir)).read()


def merge_history_with_new_lines(
    spark: SparkSession, source: Source, *, work_dir: str | None = None
) -> DataFrame:
    """Combine legacy and newly transformed lines in one silver table, distinguished by ``origin``.

    Legacy lines are written once and have no ``message`` column, so it reads as null for them. New lines are appended
    incrementally by batch, without rewriting the legacy files.
    """
    shop = Shop(spark, source)
    merged_table = AppendTable(
        work_folder(spark, work_dir) / "silver_with_history", partition_by=["order_day"]
    )

    def transform_legacy(legacy_lines: DataFrame) -> DataFrame:
        lines = with_order_time(legacy_lines).drop("order_date")
        return repartition_by_day(lines, "order_day").withColumn(
            "origin", lit("legacy")
        )

    def transform_bronze(bronze: DataFrame) -> DataFrame:
        records = repartition_by_day(
            build_priced_records(bronze, shop.rates()), "order_day"
        )
        return explode_items(records).withColumn("origin", lit("bronze"))

    append_new_batches(
        shop.batches("legacy_lines"), transform_legacy, merged_table, feed="history"
    )
    append_new_batches(shop.batches("bronze_orders"), transform_bronze, merged_table)
    return merged_table.read().select(
        "origin",
        "batch_id",
        "order_id",
        "order_ts",
        "order_day",
        "customer_id",
        "product_id",
        "quantity",
        "total_amount_usd",
        "message",
    )


def restore_orders_from_history(
    spark: SparkSession, source: Source, *, work_dir: str | None = None
) -> DataFrame:
    """Reconstruct orders from legacy lines, removing duplicate writes, and save them as ``restored_orders``.

    Lines that match on all order-level fields form one order. ``write_count``, the number of times it was written, is
    inferred as the greatest common divisor of its distinct items' row counts. Lines without an order ID are dropped.
    """
    fields = [name for name in ORDER_FIELDS if name != "message"]
    group_keys = [name for name in fields if name != "order_items"]
    lines = filter_not_null(Shop(spark, source).table("legacy_lines"), "order_id")
    item_counts = lines.groupBy(*group_keys, "product_id", "quantity").count()
    item_with_count = struct(struct("product_id", "quantity").alias("item"), "count")
    orders = item_counts.groupBy(*group_keys).agg(
        sort_array(collect_list(item_with_count)).alias("counted")
    )

    def repeat_item(entry: Column) -> Column:
        return array_repeat(
            entry["item"], (entry["count"] / col("write_count")).cast("int")
        )

    restored_table = PlainTable(work_folder(spark, work_dir) / "restored_orders")
    restored_table.replace(
        orders.withColumn(
            "write_count", _greatest_common_divisor(array_distinct("counted.count"))
        )
        .withColumn("order_items", flatten(transform("counted", repeat_item)))
        .select(*fields, "write_count")
    )
    return restored_table.read()


def _greatest_common_divisor(numbers: Column) -> Column:
    def euclid_step(pair: Column, _: Column) -> Column:
        return when(pair[1] == 0, pair).otherwise(array(pair[1], pair[0] % pair[1]))

    def gcd(left: Column, right: Column) -> Column:
        return aggregate(
            array_repeat(lit(0), _EUCLID_STEPS), array(left, right), euclid_step
        )[0]

    return aggregate(F.slice(numbers, 2, size(numbers)), numbers[0], gcd)
