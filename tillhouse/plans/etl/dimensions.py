"""Dimension tables joined by the ETL stages: products, cryptocurrency rates and addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    lower,
    struct,
    when,
)

from tillhouse.domain import LOCATION_COLUMNS
from tillhouse.functions.lookups import format_product_key
from tillhouse.operators.dimensions import with_quoted_rate
from tillhouse.operators.enrichment import with_locations
from tillhouse.operators.joins import one_to_one_join
from tillhouse.sources.folders import Folder, work_folder
from tillhouse.sources.plain_tables import PlainTable
from tillhouse.sources.shop import Shop, Source


def product_dimension(spark: SparkSession, source: Source) -> DataFrame:
    """Return the product catalog keyed by the product IDs used in orders."""
    products = Shop(spark, source).table("products")
    return products.select(
        format_product_key().alias("item_id"),
        col("product_name").alias("item_name"),
        col("unit_price").alias("item_unit_price"),
    )


def refreshed_rates_table(folder: Folder) -> PlainTable:
    """Return the refreshed copy of the rate table in a working folder."""
    return PlainTable(folder / "crypto_rates")


def refresh_crypto_rates(
    spark: SparkSession, source: Source, *, work_dir: str | None = None
) -> DataFrame:
    """Update a stored copy of the rate table with the latest valid price response for each cryptocurrency.

    Errors, timeouts and malformed bodies are counted in ``failed_replies``. A rate is left unchanged if there is no
    valid response or if the stored quote is newer than all available responses.
    """
    shop = Shop(spark, source)
    rates_table = refreshed_rates_table(work_folder(spark, work_dir))
    rates = (
        rates_table.read()
        if rates_table.exists()
        else shop.rates().withColumn("fetched_at", lit(None).cast("timestamp"))
    )

    is_valid = col("quoted_rate").isNotNull()
    responses = with_quoted_rate(shop.table("rate_replies"))
    latest_quotes = responses.groupBy("coin").agg(
        F.max(when(is_valid, struct("fetched_at", "reply_id", "quoted_rate"))).alias(
            "quote"
        ),
        count_if(~is_valid).alias("failures"),
    )
    fetched_at = greatest("fetched_at", "quote.fetched_at")
    usd_rate = when(
        col("quote.fetched_at") == fetched_at, col("quote.quoted_rate")
    ).otherwise(col("usd_rate"))
    rates_table.replace(
        rates.join(
            latest_quotes, lower("crypto_currency") == col("coin"), "left"
        ).select(
            "crypto_currency",
            usd_rate.alias("usd_rate"),
            fetched_at.alias("fetched_at"),
            coalesce("failures", lit(0)).alias("failed_replies"),
        )
    )
    return rates_table.read()


def address_dimension(spark: SparkSession, source: Source) -> DataFrame:
    """Return each distinct shipping address with its location and record count.

    ``lookup_state`` is 'found', 'not_found' or 'not_asked' (pending geocoding).
    """
    shop = Shop(spark, source)
    addresses = (
        shop.records().groupBy("shipping_address").agg(count("*").alias("record_count"))
    )
    locations = shop.places().withColumn(
        "lookup_state", when(col("place").isNull(), "not_found").otherwise("found")
    )
    enriched = with_locations(addresses, locations, one_to_one_join).fillna(
        "not_asked", "lookup_state"
    )
    return enriched.select(
        "shipping_address", *LOCATION_COLUMNS, "lookup_state", "record_count"
    )
