"""Order and customer features shared by the fraud classifier and anomaly scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, log1p

from tillhouse.functions.values import finite_or_zero, holds
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.orders import filter_not_null
from tillhouse.operators.pace import with_hourly_order_count
from tillhouse.sources.folders import Folder
from tillhouse.sources.shop import Shop


def stage_order_facts(shop: Shop, folder: Folder) -> DataFrame:
    """Stage the current orders with ``log_usd`` and ``is_failed`` in ``folder``, since many aggregations reuse them."""
    status_cols = ("payment_status", "order_status")
    orders = shop.orders(
        "customer_id",
        "order_ts",
        "shipping_address",
        *status_cols,
        "line_count",
        "total_amount_usd",
    )
    facts = orders.withColumns(
        {
            "log_usd": log1p(greatest(finite_or_zero("total_amount_usd"), lit(0.0))),
            "is_failed": holds(col("payment_status") == "FAILED"),
        }
    )
    return folder.stage(facts.drop("payment_status"))


def with_customer_features(facts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add customer-level features to each order. Aggregates include the order itself and use no fraud labels.

    - ``customer_orders``, ``customer_failures``: the customer's order count and failed payment count;
    - ``log_usd_sum``, ``log_usd_squares``: the sum and sum of squares of ``log_usd``;
    - ``address_orders``: the customer's order count for this shipping address;
    - ``pace``: the customer's order count in this clock hour;
    - ``ships_home``: whether the order ships to the customer's home address, null if unknown.

    An order with a null customer id is treated as a separate single-order customer.
    """
    log_usd = col("log_usd")
    per_order_values = {
        "customer_orders": lit(1),
        "customer_failures": col("is_failed").cast("int"),
        "log_usd_sum": log_usd,
        "log_usd_squares": log_usd * log_usd,
    }
    join_keys = ["customer_id", "shipping_address"]
    customer_facts = filter_not_null(facts, "customer_id")
    customer_stats = customer_facts.groupBy("customer_id").agg(
        *(F.sum(value).alias(name) for name, value in per_order_values.items())
    )
    customer_stats = customer_stats.join(
        profiles.select("customer_id", "home_address"), "customer_id", "left"
    )
    address_counts = customer_facts.groupBy(*join_keys).agg(
        count("shipping_address").alias("address_orders")
    )
    # Join the two aggregates first to avoid an extra shuffle of all orders.
    customer_features = lookup_join(
        address_counts, customer_stats, "customer_id", skewed_like=customer_facts
    )

    return (
        with_hourly_order_count(
            lookup_join(facts, customer_features, join_keys, nulls_match=True), facts
        )
        .withColumns(
            {name: coalesce(name, value) for name, value in per_order_values.items()}
        )
        .withColumn("address_orders", greatest("address_orders", lit(1)))
        .withColumn("ships_home", col("shipping_address") == col("home_address"))
        .drop("home_address")
    )
