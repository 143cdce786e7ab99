"""Revenue reports by date, location and payment method."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    date_add,
    get,
    grouping,
    grouping_id,
    percentile_approx,
    try_subtract,
    when,
    year,
)

from tillhouse.functions.values import finite_or_zero, is_finite
from tillhouse.operators.enrichment import with_locations
from tillhouse.operators.orders import filter_not_null
from tillhouse.operators.series import fill_missing_days, explode_lags
from tillhouse.sources.shop import Shop, Source

QUANTILES = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}

PLAUSIBLE_AGES = (10, 109)


def _order_count_and_revenue() -> tuple[Column, Column]:
    return count("*").alias("order_count"), F.sum("total_amount_usd").alias("total_usd")


def order_revenue_by_method_and_day(spark: SparkSession, source: Source) -> DataFrame:
    """Return order count, revenue, paid revenue and mean order value per payment method and order day."""
    orders = Shop(spark, source).orders(
        "payment_method", "order_day", "payment_status", "total_amount_usd"
    )
    return orders.groupBy("payment_method", "order_day").agg(
        *_order_count_and_revenue(),
        F.sum(when(col("payment_status") == "PAID", col("total_amount_usd"))).alias(
            "paid_usd"
        ),
        avg("total_amount_usd").alias("mean_usd"),
    )


def revenue_geo_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up orders, distinct customers and revenue by city, country and overall; ``geo_level`` gives the grain."""
    shop = Shop(spark, source)
    orders = shop.orders("customer_id", "shipping_address", "total_amount_usd")
    customer_address_totals = orders.groupBy("customer_id", "shipping_address").agg(
        *_order_count_and_revenue()
    )
    geo_level = (
        when(grouping("country") == 1, "all")
        .when(grouping("city") == 1, "country")
        .otherwise("city")
    )
    return (
        with_locations(customer_address_totals, shop.places())
        .rollup("country", "city")
        .agg(
            geo_level.alias("geo_level"),
            F.sum("order_count").alias("order_count"),
            count_distinct("customer_id").alias("customer_count"),
            F.sum("total_usd").alias("total_usd"),
        )
        .select(
            "geo_level", "country", "city", "order_count", "customer_count", "total_usd"
        )
    )


def revenue_by_age_group(
    spark: SparkSession, source: Source, *, years_per_group: int = 10
) -> DataFrame:
    """Aggregate customers, orders and revenue by age group, using the customer's age in the order year.

    ``age_from`` is the group's lower bound. It is null for unknown or implausible ages, e.g. a placeholder birth year.
    """
    shop = Shop(spark, source)
    orders = shop.orders("customer_id", "order_day", "total_amount_usd")
    yearly_totals = orders.groupBy("customer_id", year("order_day").alias("year")).agg(
        *_order_count_and_revenue()
    )
    age = try_subtract("year", "birth_year")
    return (
        yearly_totals.join(shop.profiles(), "customer_id", "left")
        .groupBy(
            when(age.between(*PLAUSIBLE_AGES), age - age % years_per_group).alias(
                "age_from"
            )
        )
        .agg(
            count_distinct("customer_id").alias("customer_count"),
            F.sum("order_count").alias("order_count"),
            F.sum("total_usd").alias("total_usd"),
        )
    )


def payment_outcome_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Build a cube of order count and revenue over payment method, payment status and order status.

    ``rolled_up`` is the grouping id, which distinguishes subtotals from null values. It is a bitmask of the rolled-up
    columns: 4 for payment method, 2 for payment status and 1 for order status.
    """
    keys = ("payment_method", "payment_status", "order_status")
    # Pre-aggregate, because the cube expands each input row into eight.
    totals = (
        Shop(spark, source)
        .orders(*keys, "total_amount_usd")
        .groupBy(*keys)
        .agg(*_order_count_and_revenue())
    )
    cube = totals.cube(*keys).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("order_count").alias("order_count"),
        F.sum("total_usd").alias("total_usd"),
    )
    return cube.select("rolled_up", *keys, "order_count", "total_usd")


def daily_sales_trend(
    spark: SparkSession, source: Source, *, average_days: int = 7
) -> DataFrame:
    """Return order count and revenue for every calendar day, with the previous day's revenue and a moving average."""
    orders = filter_not_null(
        Shop(spark, source).orders("order_day", "total_amount_usd"), "order_day"
    )
    daily_totals = orders.groupBy("order_day").agg(
        count("*").alias("orders"),
        F.sum(finite_or_zero("total_amount_usd")).alias("usd"),
    )
    lag, usd = col("lag"), col("usd")
    trend = (
        explode_lags(fill_missing_days(daily_totals, "order_day"), average_days)
        .groupBy(date_add("order_day", lag).alias("order_day"))
        .agg(
            F.max(when(lag == 0, col("orders"))).alias("order_count"),
            F.max(when(lag == 0, usd)).alias("total_usd"),
            F.max(when(lag == 1, usd)).alias("previous_usd"),
            avg(when(lag < average_days, usd)).alias("moving_avg_usd"),
        )
    )
    return filter_not_null(trend, "order_count")


def approx_order_value_quantiles(
    spark: SparkSession, source: Source, *, rank_error: float = 0.0002
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per payment method.

    Uses mergeable, bounded-size sketches. The relative rank error within each payment method is at most ``rank_error``.
    """
    orders = (
        Shop(spark, source)
        .orders("payment_method", "total_amount_usd")
        .filter(is_finite("total_amount_usd"))
    )
    estimates = percentile_approx(
        "total_amount_usd", list(QUANTILES.values()), int(1 / rank_error)
    )
    method_stats = orders.groupBy("payment_method").agg(
        count("*").alias("order_count"), estimates.alias("estimates")
    )
    return method_stats.withColumns(
        {name: get("estimates", i) for i, name in enumerate(QUANTILES)}
    ).drop("estimates")
