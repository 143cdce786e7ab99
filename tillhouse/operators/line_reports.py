"""Reports at order-line grain, where an order's total is counted once per line.

Input rows have a ``line_count``, the number of lines they represent: 1 for a gold line, or the length of the item
array for a bronze record. Records therefore do not need to be exploded first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_last,
    when,
)

from tillhouse.domain import HOURLY_LIMIT, REGULAR_LIMIT, TOP_N, VIP_LIMIT
from tillhouse.functions.times import HOUR, truncate_to_hour, add_seconds
from tillhouse.functions.values import segment
from tillhouse.operators.series import top_ranked


def total_lines() -> Column:
    """Return an aggregate expression for the total number of lines."""
    return F.sum("line_count").alias("line_count")


def total_line_usd() -> Column:
    """Return an aggregate expression that sums USD order totals, weighted by line count."""
    return F.sum(col("total_amount_usd") * col("line_count")).alias("total_usd")


def line_bursts(lines: DataFrame, threshold: int = HOURLY_LIMIT) -> DataFrame:
    """Find the clock hours in which a customer has more than ``threshold`` lines. Null ids count as one customer."""
    hourly_counts = lines.groupBy(
        "customer_id", truncate_to_hour("order_ts").alias("window_start")
    ).agg(total_lines())
    return flag_bursts(hourly_counts, threshold)


def flag_bursts(hourly_counts: DataFrame, threshold: int = HOURLY_LIMIT) -> DataFrame:
    """Filter customers' hourly line counts to those above ``threshold`` with a non-null ``window_start``."""
    # As a separate filter, the null check would be pushed below the aggregation and parse every date a second time.
    is_burst = when(col("window_start").isNotNull(), col("line_count")) > threshold
    window_end = add_seconds("window_start", HOUR).alias("window_end")
    return hourly_counts.filter(is_burst).select(
        "customer_id", "window_start", window_end, "line_count"
    )


def count_suspects_per_hour(bursts: DataFrame) -> DataFrame:
    """Count the customers with a burst in each hour. Hours without bursts are omitted."""
    return bursts.groupBy("window_start").agg(count("*").alias("number_of_customers"))


def segment_customers(
    lines: DataFrame, regular_limit: int = REGULAR_LIMIT, vip_limit: int = VIP_LIMIT
) -> DataFrame:
    """Count each customer's lines and assign the corresponding segment."""
    return with_segment(
        lines.groupBy("customer_id").agg(total_lines()), regular_limit, vip_limit
    )


def with_segment(
    customers: DataFrame, regular_limit: int = REGULAR_LIMIT, vip_limit: int = VIP_LIMIT
) -> DataFrame:
    """Add a ``segment`` column based on each customer's ``line_count``."""
    return customers.withColumn(
        "segment", segment("line_count", regular_limit, vip_limit)
    )


def segment_sizes(customers: DataFrame) -> DataFrame:
    """Return the customer count, line count and share of all lines per segment (at most three rows)."""
    segments = customers.groupBy("segment").agg(
        count("*").alias("customer_count"), total_lines()
    )
    return segments.withColumn(
        "line_share", col("line_count") / F.sum("line_count").over(Window.partitionBy())
    )


def top_cities(location_totals: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` city names by summed ``total_usd``, breaking ties by name."""
    cities = location_totals.groupBy("city").agg(F.sum("total_usd").alias("total_usd"))
    return top_ranked(
        cities, n, "city_rank", desc_nulls_last("total_usd"), asc_nulls_last("city")
    )


def top_countries(location_totals: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` countries by line count, breaking ties by name."""
    countries = location_totals.groupBy("country").agg(total_lines())
    return top_ranked(
        countries, n, "country_rank", desc("line_count"), asc_nulls_last("country")
    )


def usd_per_method_and_day(lines: DataFrame) -> DataFrame:
    return lines.groupBy("payment_method", "order_day").agg(total_line_usd())
