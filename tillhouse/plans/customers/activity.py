"""Customer activity and retention metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    date_add,
    date_diff,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    unix_date,
    when,
    xxhash64,
)

from tillhouse.functions.times import week_start
from tillhouse.functions.values import finite_or_zero, floor_as_double
from tillhouse.operators.orders import filter_not_null
from tillhouse.operators.sequences import with_window_columns
from tillhouse.operators.series import explode_lags
from tillhouse.sources.folders import work_folder
from tillhouse.sources.plain_tables import PlainTable
from tillhouse.sources.shop import Shop, Source

_SCORE_STEPS = 5

# 2^15 registers: at most 32 KB per sketch, with a standard error of about 0.6%.
_SKETCH_BITS = 15


def customer_rfm_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each customer from 1 to 5 by quintile of recency, frequency and monetary value (RFM).

    Equal values get equal scores. To avoid a global sort of customers, a cumulative count over the distinct values
    determines the score thresholds, of which there are at most fifteen.
    """
    orders = Shop(spark, source).orders("customer_id", "order_day", "total_amount_usd")
    customers = work_folder(spark).stage(
        filter_not_null(orders, "customer_id", "order_day")
        .groupBy("customer_id")
        .agg(
            F.max(unix_date("order_day")).alias("last_day"),
            count("*").alias("order_count"),
            F.sum(floor_as_double(finite_or_zero("total_amount_usd"))).alias(
                "whole_usd"
            ),
        )
    )
    customer_count, latest_day = customers.agg(count("*"), F.max("last_day")).first()

    score_columns = {
        "last_day": "recency_score",
        "order_count": "frequency_score",
        "whole_usd": "monetary_score",
    }
    value_counts = (
        customers.unpivot([], list(score_columns), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    cumulative_counts = with_window_columns(
        value_counts, ["measure"], ["value"], totals={"at_or_below": col("count")}
    )
    score = expr(
        f"1 + {_SCORE_STEPS} * (at_or_below - count) div {max(customer_count, 1)}"
    ).alias("score")
    thresholds = (
        cumulative_counts.groupBy("measure", score)
        .agg(F.min("value").alias("start"))
        .collect()
    )

    score_exprs = {name: lit(1) for name in score_columns.values()}
    for measure, quintile, lower_bound in sorted(thresholds):
        score_exprs[score_columns[measure]] = when(
            col(measure) >= lower_bound, quintile
        ).otherwise(score_exprs[score_columns[measure]])
    recency_days = (lit(latest_day).cast("int") - col("last_day")).alias("recency_days")
    return customers.withColumns(score_exprs).select(
        "customer_id", recency_days, "order_count", "whole_usd", *score_exprs
    )


def weekly_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Group customers into cohorts by first order week and compute the share of each cohort that ordered each week."""
    orders = filter_not_null(
        Shop(spark, source).orders("customer_id", "order_day"),
        "customer_id",
        "order_day",
    )
    # Each customer's set is bounded by the number of calendar weeks, regardless of their order count.
    customers = orders.groupBy("customer_id").agg(
        collect_set(week_start("order_day")).alias("weeks")
    )
    active_counts = (
        customers.select(
            array_min("weeks").alias("cohort_week"), explode("weeks").alias("week")
        )
        .groupBy(
            "cohort_week",
            (date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_after"),
        )
        .agg(count("*").alias("active_customers"))
    )
    # The whole cohort is active in its first week, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    cohorts = active_counts.select(
        "cohort_week",
        "weeks_after",
        cohort_size.alias("cohort_size"),
        "active_customers",
    )
    return cohorts.withColumn("retention", col("active_customers") / col("cohort_size"))


def approx_active_customers(
    spark: SparkSession, source: Source, *, work_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct customer count for each order day and for the trailing seven days ending on it.

    One HyperLogLog sketch is stored per day, and the weekly estimates are unions of the stored sketches.
    """
    records = filter_not_null(Shop(spark, source).records(), "customer_id", "order_day")
    # Hash the ids first, because sketches ignore empty strings.
    sketch = hll_sketch_agg(xxhash64("customer_id"), _SKETCH_BITS)
    sketch_table = PlainTable(work_folder(spark, work_dir) / "daily_customer_sketches")
    sketch_table.replace(records.groupBy("order_day").agg(sketch.alias("sketch")))
    estimates = (
        explode_lags(sketch_table.read(), 6)
        .groupBy(date_add("order_day", "lag").alias("order_day"))
        .agg(
            F.max(when(col("lag") == 0, hll_sketch_estimate("sketch"))).alias(
                "day_customers"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("week_customers"),
        )
    )
    return filter_not_null(estimates, "day_customers")
