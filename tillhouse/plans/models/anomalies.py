"""Unsupervised anomaly scoring of each order against its customer's baseline."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    log,
    log1p,
    struct,
    var_pop,
    when,
)

from tillhouse.functions.times import HOUR, periods_since_epoch
from tillhouse.functions.values import holds
from tillhouse.plans.models.features import stage_order_facts, with_customer_features
from tillhouse.sources.folders import work_folder
from tillhouse.sources.shop import Shop, Source

# Pseudo-count of the global prior in each customer's statistics, which gives new customers a baseline.
PRIOR_ORDERS = 5.0

# Variance floor, so that small deviations do not get extreme scores when a customer always spends the same amount.
_MIN_VARIANCE = 0.05


def order_anomaly_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each order on amount, velocity, address and payment; ``anomaly_score`` is the sum of these components.

    Each component is a surprisal (negative log-likelihood) under the customer's leave-one-out baseline: 0 is as
    expected, and each additional 2.3 is ten times less likely. ``main_reason`` names the largest component.
    """
    shop = Shop(spark, source)
    facts = stage_order_facts(shop, work_folder(spark))
    epoch_hour = periods_since_epoch("order_ts", HOUR)
    global_stats = facts.agg(
        coalesce(avg("log_usd"), lit(0.0)).alias("mean"),
        coalesce(var_pop("log_usd"), lit(0.0)).alias("variance"),
        ((count_if("is_failed") + 1) / (count("*") + 2)).alias("failure_share"),
        greatest(count_distinct(epoch_hour), lit(1)).alias("open_hours"),
    ).first()

    components = {
        "amount": _amount_surprise(global_stats),
        "pace": _pace_surprise(global_stats),
        "address": _address_surprise(),
        "payment": _payment_surprise(global_stats),
    }
    scored = with_customer_features(facts, shop.profiles()).select(
        "order_id",
        "customer_id",
        "order_ts",
        col("total_amount_usd").alias("order_usd"),
        *(value.alias(f"{name}_surprise") for name, value in components.items()),
    )
    named_scores = [
        struct(col(f"{name}_surprise").alias("size"), lit(name).alias("name"))
        for name in components
    ]
    total_score = reduce(operator.add, (score["size"] for score in named_scores))
    return scored.withColumns(
        {"anomaly_score": total_score, "main_reason": greatest(*named_scores)["name"]}
    )


def _baseline_orders() -> Column:
    return col("customer_orders") - 1 + PRIOR_ORDERS


def _amount_surprise(global_stats: Row) -> Column:
    """Score ``log_usd`` under a Student's t centred on the customer's mean; fewer orders give heavier tails."""
    log_usd = col("log_usd")
    mean = (
        col("log_usd_sum") - log_usd + PRIOR_ORDERS * global_stats.mean
    ) / _baseline_orders()
    sum_squares = (
        col("log_usd_squares")
        - log_usd * log_usd
        + PRIOR_ORDERS * (global_stats.variance + global_stats.mean**2)
    )
    variance = greatest(
        sum_squares / _baseline_orders() - mean * mean, lit(_MIN_VARIANCE)
    )
    return (
        (_baseline_orders() + 1)
        / 2
        * log1p(F.pow(log_usd - mean, 2) / variance / _baseline_orders())
    )


def _pace_surprise(global_stats: Row) -> Column:
    """Score the customer's other orders in the same hour with a Poisson tail bound at their mean hourly rate."""
    observed = col("pace") - 1
    expected = _baseline_orders() / global_stats.open_hours
    return when(
        observed > expected, observed * log(observed / expected) - observed + expected
    ).otherwise(0.0)


def _address_surprise() -> Column:
    """Score the rarity of the shipping address among the customer's orders. Their home address always scores 0."""
    surprisal = log(
        (col("customer_orders") + col("ships_home").isNotNull().cast("int"))
        / col("address_orders")
    )
    return when(holds(col("ships_home")), 0.0).otherwise(surprisal)


def _payment_surprise(global_stats: Row) -> Column:
    """Score a failed payment against the customer's smoothed failure rate."""
    smoothed_failures = (
        col("customer_failures") - 1 + PRIOR_ORDERS * global_stats.failure_share
    )
    return when(
        col("is_failed"), log(_baseline_orders() / smoothed_failures)
    ).otherwise(0.0)
