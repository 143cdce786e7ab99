"""Data quality reports on missing values, duplicates, outliers, mismatched totals and failed lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    avg,
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnan,
    lit,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from tillhouse.domain import ORDER_FIELDS, KAFKA_POSITION_COLUMNS
from tillhouse.functions.values import is_blank, is_finite
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.orders import explode_items, filter_not_null, with_arrival_day
from tillhouse.sources.folders import work_folder
from tillhouse.sources.shop import Shop, Source

# Differences of up to half a cent are treated as floating-point error rather than a mismatch.
TOTAL_TOLERANCE = 0.005


def _first_and_last_seen() -> tuple[Column, Column]:
    return F.min("kafka_ts").alias("first_seen"), F.max("kafka_ts").alias("last_seen")


def dq_missing_values(spark: SparkSession, source: Source) -> DataFrame:
    """Count null and blank values for each arrival day and order field.

    A blank value is an empty or spaces-only string, an empty item list or a NaN total.
    """
    blank_checks = {
        "order_items": array_size("order_items") == 0,
        "total_amount": isnan("total_amount"),
    }
    field_stats = [
        struct(
            lit(name).alias("field_name"),
            count("*").alias("record_count"),
            count_if(col(name).isNull()).alias("null_count"),
            count_if(
                blank_checks[name] if name in blank_checks else is_blank(name)
            ).alias("blank_count"),
        )
        for name in ORDER_FIELDS
    ]
    return (
        with_arrival_day(Shop(spark, source).records())
        .groupBy("arrival_day")
        .agg(array(*field_stats).alias("fields"))
        .select("arrival_day", inline("fields"))
        .withColumn(
            "missing_share",
            (col("null_count") + col("blank_count")) / col("record_count"),
        )
    )


def dq_duplicate_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders with duplicate records and classify the cause.

    ``cause`` is 'changed' if the payloads differ, 'resent' if identical payloads appear at multiple Kafka offsets, and
    'replayed' if a batch was merely retried. Full payloads are compared, but only for duplicated order ids.
    """
    bronze = Shop(spark, source).table("bronze_orders")
    records = filter_not_null(
        bronze.select(
            "parsed_value.order_id", *KAFKA_POSITION_COLUMNS, "kafka_ts", "parsed_value"
        ),
        "order_id",
    )
    duplicates = work_folder(spark).stage(
        records.groupBy("order_id")
        .agg(
            count("*").alias("record_count"),
            count_distinct(*KAFKA_POSITION_COLUMNS).alias("position_count"),
            *_first_and_last_seen(),
        )
        .filter(col("record_count") > 1)
    )
    payload_counts = (
        lookup_join(
            records.select("order_id", "parsed_value"), duplicates, "order_id", "inner"
        )
        .groupBy(*duplicates.columns)
        .agg(count_distinct("parsed_value").alias("content_count"))
    )
    cause = when(col("content_count") > 1, "changed").when(
        col("position_count") > 1, "resent"
    )
    return payload_counts.select(
        "order_id",
        "record_count",
        "position_count",
        "content_count",
        cause.otherwise("replayed").alias("cause"),
        "first_seen",
        "last_seen",
    )


def dq_amount_outliers(
    spark: SparkSession, source: Source, *, z_limit: float = 3.0
) -> DataFrame:
    """Return orders whose total is more than ``z_limit`` standard deviations from their payment method's mean."""
    orders = (
        Shop(spark, source)
        .orders("payment_method", "total_amount")
        .filter(is_finite("total_amount"))
    )
    method_stats = (
        orders.groupBy("payment_method")
        .agg(
            avg("total_amount").alias("mean_amount"),
            stddev_samp("total_amount").alias("spread"),
            (F.min("total_amount") < F.max("total_amount")).alias("varies"),
        )
        .filter("varies")
    )
    z_score = try_divide(col("total_amount") - col("mean_amount"), "spread")
    return (
        lookup_join(orders, method_stats, "payment_method", "inner", nulls_match=True)
        .filter((F.abs(z_score) > z_limit) & ~isnan(z_score))
        .select(
            "order_id",
            "payment_method",
            "total_amount",
            "mean_amount",
            z_score.alias("z_score"),
        )
    )


def dq_total_mismatch(
    spark: SparkSession, source: Source, *, tolerance: float = TOTAL_TOLERANCE
) -> DataFrame:
    """Return USD orders whose stated total differs from the total computed from catalog prices.

    An order is checked only if every item has a quantity and a price.
    """
    shop = Shop(spark, source)
    orders = shop.orders("payment_method", "total_amount", "order_items").filter(
        is_finite("total_amount")
    )
    crypto_methods = shop.rates().select(col("crypto_currency").alias("payment_method"))
    lines = explode_items(
        lookup_join(orders, crypto_methods, "payment_method", "left_anti")
    )
    priced_lines = lookup_join(
        lines, shop.products().select("product_id", "unit_price"), "product_id"
    )
    return (
        priced_lines.groupBy("order_id", "total_amount")
        .agg(
            F.sum(col("quantity") * col("unit_price")).alias("catalog_total"),
            bool_and(col("quantity").isNotNull() & is_finite("unit_price")).alias(
                "is_priced"
            ),
        )
        .withColumn("difference", col("total_amount") - col("catalog_total"))
        .filter(col("is_priced") & (F.abs("difference") > tolerance))
        .drop("is_priced")
    )


def dq_lookup_misses(spark: SparkSession, source: Source) -> DataFrame:
    """Return the products, customers and addresses missing from their lookup tables, with affected record counts."""
    shop = Shop(spark, source)
    records = shop.records()
    geocoded = filter_not_null(shop.table("geocoder_replies"), "display_name")

    def find_unmatched_keys(
        lookup_name: str, join_key: Column, lookup_df: DataFrame
    ) -> DataFrame:
        keys = filter_not_null(
            records.select(join_key.alias("missed_value"), "kafka_ts"), "missed_value"
        )
        key_stats = keys.groupBy("missed_value").agg(
            count("*").alias("record_count"), *_first_and_last_seen()
        )
        unmatched = key_stats.join(
            lookup_df.toDF("missed_value"), "missed_value", "left_anti"
        )
        return unmatched.select(lit(lookup_name).alias("lookup_name"), "*")

    return (
        find_unmatched_keys(
            "product",
            explode(array_distinct("order_items.product_id")),
            shop.products().select("product_id"),
        )
        .union(
            find_unmatched_keys(
                "customer", col("customer_id"), shop.profiles().select("customer_id")
            )
        )
        .union(
            find_unmatched_keys(
                "address", col("shipping_address"), geocoded.select("address")
            )
        )
    )
