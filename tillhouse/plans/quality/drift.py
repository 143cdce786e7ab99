"""Distribution drift detection. A producer bug can shift value distributions even when every record is valid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, date_add, lit, log

from tillhouse.domain import ORDER_STATUSES, PAYMENT_METHODS, PAYMENT_STATUSES
from tillhouse.operators.orders import with_arrival_day
from tillhouse.operators.series import explode_lags
from tillhouse.sources.shop import Shop, Source

# Inclusive upper bounds of the bins for numeric fields.
AMOUNT_BIN_EDGES = (0, 1, 10, 100, 1000, 10_000)
LINE_COUNT_BIN_EDGES = (0, 1, 2, 3, 5, 10)

# Additive smoothing, so that a bin that appears or disappears makes a large but finite contribution.
_SMOOTHING = 0.5


def dq_value_drift(
    spark: SparkSession, source: Source, *, compared_days: int = 7, limit: float = 0.25
) -> DataFrame:
    """Measure distribution drift per arrival day and monitored field, using the preceding days as the baseline.

    ``stability_index`` is the population stability index (PSI): 0 for identical distributions, and conventionally a
    major shift above 0.25. Days with no records in the preceding ``compared_days`` are excluded.
    """
    bin_columns = {
        "payment_method": _categorical_bin("payment_method", PAYMENT_METHODS),
        "payment_status": _categorical_bin("payment_status", PAYMENT_STATUSES),
        "order_status": _categorical_bin("order_status", ORDER_STATUSES),
        "total_amount": _numeric_bin("total_amount", AMOUNT_BIN_EDGES),
        "order_items": _numeric_bin("line_count", LINE_COUNT_BIN_EDGES),
    }
    records = with_arrival_day(Shop(spark, source).records()).withColumns(bin_columns)
    joint_counts = records.groupBy("arrival_day", *bin_columns).count()
    bin_counts = joint_counts.unpivot(
        ["arrival_day", "count"], list(bin_columns), "field_name", "class_no"
    )
    is_current_day = (col("lag") == 0).cast("int")
    counts_with_baseline = (
        explode_lags(bin_counts, compared_days)
        .groupBy(
            date_add("arrival_day", "lag").alias("arrival_day"),
            "field_name",
            "class_no",
        )
        .agg(
            F.sum(col("count") * is_current_day).alias("today"),
            F.sum(col("count") * (1 - is_current_day)).alias("before"),
        )
    )
    current_share = _smoothed_share("today")
    baseline_share = _smoothed_share("before")
    return (
        counts_with_baseline.withColumn(
            "distance",
            (current_share - baseline_share) * log(current_share / baseline_share),
        )
        .groupBy("arrival_day", "field_name")
        .agg(
            F.sum("today").alias("record_count"),
            F.sum("before").alias("compared_records"),
            F.sum("distance").alias("stability_index"),
        )
        .filter("record_count > 0 AND compared_records > 0")
        .withColumn("has_drifted", col("stability_index") > limit)
    )


def _categorical_bin(column: str, categories: Sequence[str]) -> Column:
    """Return the value's 1-based index in ``categories``, 0 for an unknown value, or null for null input."""
    return array_position(lit(list(categories)), col(column)).cast("int")


def _numeric_bin(column: str, edges: Sequence[int]) -> Column:
    """Return the bin index (the number of edges the value exceeds), or null for null input."""
    return sum((col(column) > edge).cast("int") for edge in edges)


def _smoothed_share(count_column: str) -> Column:
    """Return a bin's smoothed share within its day and field. Each window partition has at most a dozen bins."""
    smoothed = col(count_column) + _SMOOTHING
    return smoothed / F.sum(smoothed).over(
        Window.partitionBy("arrival_day", "field_name")
    )
