"""Enrich orders with USD amounts, product details and locations. Lookups never add or drop rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lead,
    least,
    lit,
    lower,
    nanvl,
    sequence,
)

from tillhouse.functions.lookups import build_location_columns
from tillhouse.functions.times import HOUR, periods_since_epoch, add_seconds
from tillhouse.operators.joins import LeftJoin, lookup_join
from tillhouse.operators.orders import filter_not_null, last_per_key


def with_usd(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``crypto_currency``, ``usd_rate`` and ``total_amount_usd``. Amounts with no valid rate are treated as USD."""
    rate_lookup = rates.select(
        col("crypto_currency").alias("payment_method"), "crypto_currency", "usd_rate"
    )
    return (
        lookup_join(df, rate_lookup, "payment_method")
        .withColumn("usd_rate", nanvl(coalesce("usd_rate", lit(1.0)), lit(1.0)))
        .withColumn("total_amount_usd", col("total_amount") * col("usd_rate"))
    )


def with_products(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``item_id``, ``item_name`` and ``item_unit_price``, all null for unmatched products."""
    product_details = products.select(
        "product_id",
        col("product_id").alias("item_id"),
        col("product_name").alias("item_name"),
        col("unit_price").alias("item_unit_price"),
    )
    return lookup_join(order_lines, product_details, "product_id")


def with_category(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``category``, null for unmatched products."""
    return lookup_join(
        order_lines, products.select("product_id", "category"), "product_id"
    )


def with_locations(
    df: DataFrame, locations: DataFrame, join_fn: LeftJoin = lookup_join
) -> DataFrame:
    """Add ``city``, ``postal_code`` and ``country`` by joining on ``shipping_address`` using ``join_fn``."""
    joined = join_fn(df, locations, "shipping_address")
    return joined.withColumns(build_location_columns("place", "shipping_address")).drop(
        "place"
    )


def with_quote(
    df: DataFrame, quotes: DataFrame, time_col: str, max_age_seconds: int | None = None
) -> DataFrame:
    """Add ``quoted_at`` and ``quoted_rate`` from the latest quote for each row's coin as of ``time_col``.

    A quote is valid until the next one. Each validity interval is exploded into hourly buckets, so the as-of join
    compares a row only with quotes in its bucket and never sorts ``df``. Rows after a coin's last quote use that
    quote's bucket. Window functions run only over quotes, whose count depends on polling frequency, not order volume.
    """
    valid_quotes = last_per_key(
        filter_not_null(quotes, "quoted_rate"),
        ["coin", "fetched_at"],
        ["reply_id"],
        ["quoted_rate"],
    )
    valid_to = lead("fetched_at").over(Window.partitionBy("coin").orderBy("fetched_at"))
    intervals = valid_quotes.select(
        col("coin").alias("_coin"),
        col("fetched_at").alias("quoted_at"),
        "quoted_rate",
        valid_to.alias("_until"),
    )
    first_hour = periods_since_epoch("quoted_at", HOUR)
    last_hour = periods_since_epoch(coalesce("_until", "quoted_at"), HOUR)
    hourly_quotes = intervals.withColumn(
        "_hour", explode(sequence(first_hour, last_hour))
    )
    latest_quote_hours = intervals.groupBy("_coin").agg(
        F.max(first_hour).alias("_hour")
    )

    keyed = lookup_join(
        df.withColumn("_coin", lower("payment_method")), latest_quote_hours, "_coin"
    )
    keyed = keyed.withColumn(
        "_hour", least("_hour", periods_since_epoch(time_col, HOUR))
    )
    is_active = (col("quoted_at") <= col(time_col)) & (
        col("_until").isNull() | (col(time_col) < col("_until"))
    )
    if max_age_seconds is not None:
        is_active &= col(time_col) <= add_seconds("quoted_at", max_age_seconds)
    return lookup_join(
        keyed, hourly_quotes, ["_coin", "_hour"], condition=is_active
    ).drop("_coin", "_hour", "_until")
