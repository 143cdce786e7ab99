"""Null-safe predicates and metrics for order values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, floor, lit, trim, when

# Doubles of this magnitude or greater have no fractional part.
_DOUBLE_INTEGRAL_THRESHOLD = 2.0**52


def is_finite(column: str) -> Column:
    """Check that a number is not null, NaN or infinite. Spark sorts NaN above infinity."""
    return holds(F.abs(column) < float("inf"))


def finite_or_zero(column: str) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return when(is_finite(column), col(column)).otherwise(0.0)


def floor_as_double(amount: Column) -> Column:
    """Return the floor of a double as a double, including for values outside the 64-bit integer range."""
    return when(
        F.abs(amount) < _DOUBLE_INTEGRAL_THRESHOLD, floor(amount).cast("double")
    ).otherwise(amount)


def holds(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return coalesce(condition, lit(False))


def is_blank(column: str) -> Column:
    """Check whether a string is empty or contains only spaces; return null for null input."""
    return trim(column) == ""


def item_count(column: str = "order_items") -> Column:
    """Count an order's line items, returning 0 for a null array. Only the quantity field is read."""
    return coalesce(array_size(f"{column}.quantity"), lit(0)).cast("long")


def sum_if(condition: Column, amount: Column | str) -> Column:
    """Sum ``amount`` over the rows matching ``condition``, returning 0 if there are none."""
    amount = col(amount) if isinstance(amount, str) else amount
    return coalesce(F.sum(when(condition, amount)), lit(0))


def segment(count_col: str, regular_limit: int, vip_limit: int) -> Column:
    """Assign a customer segment by order or line item count. Both thresholds are exclusive."""
    return (
        when(col(count_col) > vip_limit, "VIP")
        .when(col(count_col) > regular_limit, "Regular")
        .otherwise("Normal")
    )
