"""Build lookup tables with one row per key from raw reference data, so that joins never fan out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillhouse.functions.lookups import (
    HTTP_OK,
    parse_location_parts,
    format_product_key,
    extract_usd_price,
    parse_strict_json,
)
from tillhouse.operators.orders import first_per_key, filter_not_null, last_per_key


def build_product_lookup(products: DataFrame) -> DataFrame:
    """Return name, price and category per ``product_id``, keeping the lowest ``product_no`` for duplicate ids."""
    keyed = products.withColumn("product_id", format_product_key())
    return first_per_key(
        keyed, ["product_id"], "product_no", ["product_name", "unit_price", "category"]
    )


def build_location_lookup(geocoder_responses: DataFrame) -> DataFrame:
    """Map ``shipping_address`` to ``place`` (null if not found), parsing once per response rather than per order."""
    return geocoder_responses.select(
        col("address").alias("shipping_address"), parse_location_parts().alias("place")
    )


def verdicts(fraud_reviews: DataFrame) -> DataFrame:
    """Return ``order_id``, ``is_fraud`` and ``reviewed_at`` from each order's latest review with a non-null verdict."""
    decided_reviews = filter_not_null(fraud_reviews, "is_fraud")
    return last_per_key(
        decided_reviews,
        ["order_id"],
        ["reviewed_at", "review_id"],
        ["is_fraud", "reviewed_at"],
    )


def with_quoted_rate(rate_responses: DataFrame) -> DataFrame:
    """Replace each price response's status and body with ``quoted_rate``, null for failed or invalid responses."""
    parsed = rate_responses.withColumn(
        "reply_body",
        when(col("http_status") == HTTP_OK, parse_strict_json("reply_body")),
    )
    return parsed.withColumn(
        "quoted_rate", extract_usd_price(col("reply_body"), "coin")
    ).drop("http_status", "reply_body")
