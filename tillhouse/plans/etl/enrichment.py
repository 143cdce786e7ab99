"""Order-level enrichment with customer profiles and point-in-time cryptocurrency rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_subtract, year

from tillhouse.operators.dimensions import with_quoted_rate
from tillhouse.operators.enrichment import with_quote, with_usd
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.orders import filter_not_null
from tillhouse.sources.shop import Shop, Source


def enrich_orders_with_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each order with the customer's contact details, age in the order year and a ships-to-home flag."""
    shop = Shop(spark, source)
    orders = shop.orders("customer_id", "order_day", "shipping_address")
    profiles = shop.profiles().withColumn("has_profile", lit(True))
    return lookup_join(
        orders, profiles, "customer_id", skewed_like=shop.records()
    ).select(
        "order_id",
        "customer_id",
        col("has_profile").isNotNull().alias("is_registered"),
        "full_name",
        "email",
        "phone",
        try_subtract(year("order_day"), "birth_year").alias("customer_age"),
        (col("shipping_address") == col("home_address")).alias("ships_home"),
    )


def usd_at_order_time(spark: SparkSession, source: Source) -> DataFrame:
    """Convert each cryptocurrency order to USD at both the latest quote as of the order time and the current rate."""
    shop = Shop(spark, source)
    orders = with_usd(
        shop.orders("payment_method", "order_ts", "total_amount"), shop.rates()
    )
    quotes = with_quoted_rate(shop.table("rate_replies"))
    return with_quote(
        filter_not_null(orders, "crypto_currency"), quotes, "order_ts"
    ).select(
        "order_id",
        "payment_method",
        "quoted_at",
        "quoted_rate",
        (col("total_amount") * col("quoted_rate")).alias("usd_then"),
        col("total_amount_usd").alias("usd_now"),
    )
