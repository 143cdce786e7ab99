"""Rule-based fraud detection, and a backtest of the velocity rule against analyst labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnan,
    lit,
    min_by,
    struct,
    try_divide,
    unix_seconds,
    when,
)

from tillhouse.domain import HIGH_VALUE_LIMIT, HOURLY_LIMIT, UNKNOWN_LOCATION
from tillhouse.functions.times import HOUR
from tillhouse.functions.values import holds
from tillhouse.operators.enrichment import with_locations
from tillhouse.operators.joins import lookup_join, with_membership_flag
from tillhouse.operators.orders import filter_not_null
from tillhouse.operators.pace import (
    find_hourly_bursts,
    with_clock_hour,
    with_hourly_order_count,
)
from tillhouse.operators.sequences import with_window_columns
from tillhouse.sources.catalog import ANALYSIS_NAMESPACE, replace_and_publish
from tillhouse.sources.folders import work_folder
from tillhouse.sources.shop import Shop, Source


def fraud_rule_flags(
    spark: SparkSession,
    source: Source,
    *,
    high_value_limit: float = HIGH_VALUE_LIMIT,
    hourly_limit: int = HOURLY_LIMIT,
    namespace: str = ANALYSIS_NAMESPACE,
    work_dir: str | None = None,
) -> DataFrame:
    """Publish ``flagged_orders``: orders that are high value, part of a burst or shipped to a non-home address.

    A rule evaluates to false when its inputs are missing.
    """
    shop = Shop(spark, source)
    orders = shop.orders(
        "customer_id", "order_ts", "total_amount_usd", "shipping_address"
    )
    with_burst_flag = with_membership_flag(
        with_clock_hour(orders),
        find_hourly_bursts(orders, hourly_limit).drop("pace"),
        "frequent",
    )
    home_addresses = shop.profiles().select("customer_id", "home_address")
    amount_usd = col("total_amount_usd")
    flags = lookup_join(
        with_burst_flag, home_addresses, "customer_id", skewed_like=shop.records()
    ).select(
        "order_id",
        "customer_id",
        "order_ts",
        amount_usd.alias("order_usd"),
        holds((amount_usd > high_value_limit) & ~isnan(amount_usd)).alias("high_value"),
        "frequent",
        holds(col("shipping_address") != col("home_address")).alias("away_from_home"),
    )
    flagged = flags.filter("high_value OR frequent OR away_from_home")
    return replace_and_publish(
        flagged, work_folder(spark, work_dir) / "flagged_orders", namespace
    )


def shipping_to_other_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return registered customers who ship to another customer's home address, with the share of orders sent there."""
    shop = Shop(spark, source)
    home_addresses = shop.profiles().select("customer_id", "home_address")
    resident_counts = home_addresses.groupBy(
        col("home_address").alias("shipping_address")
    ).agg(count("*").alias("resident_count"))

    orders = filter_not_null(
        shop.orders("customer_id", "shipping_address", "total_amount_usd"),
        "customer_id",
    )
    address_totals = orders.groupBy("customer_id", "shipping_address").agg(
        count("*").alias("order_count"), F.sum("total_amount_usd").alias("total_usd")
    )
    customer_totals = (
        orders.groupBy("customer_id")
        .agg(count("*").alias("all_orders"))
        .join(home_addresses, "customer_id")
    )
    is_non_home = ~col("shipping_address").eqNullSafe(col("home_address"))
    non_home_totals = lookup_join(
        address_totals, customer_totals, "customer_id", "inner", condition=is_non_home
    )
    return lookup_join(
        non_home_totals,
        resident_counts,
        "shipping_address",
        "inner",
        skewed_like=address_totals,
    ).select(
        "customer_id",
        "shipping_address",
        "resident_count",
        "order_count",
        "total_usd",
        (col("order_count") / col("all_orders")).alias("order_share"),
    )


def fraud_country_hops(
    spark: SparkSession, source: Source, *, within_seconds: int = HOUR
) -> DataFrame:
    """Return orders placed within ``within_seconds`` of the customer's previous order but shipped to another country.

    A rapid country change suggests account takeover. Orders with an unknown country are excluded.
    Country names from the geocoder are not normalized, so two spellings of one country count as a change.
    """
    shop = Shop(spark, source)
    orders = filter_not_null(
        shop.orders("customer_id", "order_ts", "shipping_address"),
        "customer_id",
        "order_ts",
    )
    geocoded = with_locations(orders, shop.places()).filter(
        col("country") != UNKNOWN_LOCATION
    )
    with_previous = with_window_columns(
        work_folder(spark).stage(
            geocoded.select("order_id", "customer_id", "order_ts", "country")
        ),
        by=["customer_id"],
        order=["order_ts", "order_id"],
        previous={
            f"previous_{name}": col(name)
            for name in ("order_id", "country", "order_ts")
        },
    )
    with_gap = with_previous.withColumn(
        "seconds_apart", unix_seconds("order_ts") - unix_seconds("previous_order_ts")
    )
    is_country_hop = (col("country") != col("previous_country")) & (
        col("seconds_apart") <= within_seconds
    )
    return with_gap.filter(is_country_hop).drop("previous_order_ts")


def failed_payment_runs(
    spark: SparkSession, source: Source, *, min_length: int = 3
) -> DataFrame:
    """Return runs of at least ``min_length`` consecutive failed payments per customer, a sign of card testing.

    ``then_paid`` indicates whether the order immediately after the run was paid.
    """
    orders = Shop(spark, source).orders(
        "customer_id", "order_ts", "payment_method", "payment_status"
    )
    is_failed = holds(col("payment_status") == "FAILED")
    run_end_flag = (~is_failed).cast("int")
    windowed = with_window_columns(
        filter_not_null(orders, "customer_id", "order_ts"),
        by=["customer_id"],
        order=["order_ts", "order_id"],
        totals={"endings": run_end_flag},
        previous={"follows_failure": is_failed},
    )
    # Gaps and islands: a run's failed orders and the order that ends it share the count of earlier non-failed orders.
    run_orders = windowed.filter(is_failed | col("follows_failure")).withColumn(
        "run", col("endings") - run_end_flag
    )
    runs = run_orders.groupBy("customer_id", "run").agg(
        min_by("order_id", struct("order_ts", "order_id")).alias("first_order_id"),
        F.min("order_ts").alias("started_at"),
        F.max(when(is_failed, col("order_ts"))).alias("ended_at"),
        count_if(is_failed).alias("failed_count"),
        count_distinct(when(is_failed, col("payment_method"))).alias("method_count"),
        bool_or(holds(col("payment_status") == "PAID")).alias("then_paid"),
    )
    return runs.filter(col("failed_count") >= min_length).drop("run")


def fraud_threshold_backtest(
    spark: SparkSession, source: Source, *, highest_limit: int = 12
) -> DataFrame:
    """Compute the velocity rule's precision and recall on analyst labels, for hourly limits 1 to ``highest_limit``."""
    shop = Shop(spark, source)
    orders = shop.orders("customer_id", "order_ts")
    labelled = with_hourly_order_count(orders.join(shop.verdicts(), "order_id"), orders)
    hourly_count = col("pace")
    is_fraud = col("is_fraud")
    threshold_metrics = [
        struct(
            lit(limit).alias("hourly_limit"),
            count_if(hourly_count > limit).alias("flagged_count"),
            count_if((hourly_count > limit) & is_fraud).alias("caught_count"),
            count_if((hourly_count <= limit) & is_fraud).alias("missed_count"),
        )
        for limit in range(1, highest_limit + 1)
    ]
    return (
        labelled.agg(array(*threshold_metrics).alias("outcomes"))
        .select(inline("outcomes"))
        .withColumn("rule_precision", try_divide("caught_count", "flagged_count"))
        .withColumn(
            "rule_recall",
            try_divide("caught_count", col("caught_count") + col("missed_count")),
        )
    )
