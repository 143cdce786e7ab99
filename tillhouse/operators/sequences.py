"""Skew-resistant running aggregates and lag/lead, for any number of rows per key.

A window partitioned by key sorts all of a key's rows in one task. Here large keys are range-partitioned into slices of
similar size. The window runs within each slice, and a small table carries aggregates and boundary values across slices.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.joins import input_bytes, null_safe_join

_SPLITS_PER_PARTITION = 4

# Bounds both broadcast tables: the split points, and the slice summaries (at most two per split point).
_MAX_SPLIT_POINTS = 8191

# Sampling yields enough candidate split points as long as a stored row is smaller than this many bytes. With fewer
# candidates, the number of rows per slice equals the sampling stride.
_BYTES_PER_CANDIDATE = 4096
_MAX_STRIDE = 1 << 20


def with_window_columns(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    *,
    totals: Mapping[str, Column] | None = None,
    peaks: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add window columns partitioned by ``by`` and sorted by ``order``, which must be unique within each key.

    Each mapping is from an output column name to its input expression. ``totals`` and ``peaks`` compute the running sum
    and running maximum up to and including the current row; ``previous`` and ``following`` compute lag and lead.
    """
    sliced = _with_range_slices(df, by, order)
    slice_window = Window.partitionBy("_slice_hash", *by, "_slice").orderBy(*order)
    cross_slice_window = Window.partitionBy(*by).orderBy("_slice")

    local_exprs = {}
    summary_exprs = {}
    carry_exprs = {}
    result_exprs = {}
    for values, aggregate_fn, combine_fn in (
        (totals, F.sum, operator.add),
        (peaks, F.max, greatest),
    ):
        for name, value in (values or {}).items():
            local_value = col(name)
            carried_value = col(f"_carried.{name}")
            local_exprs[name] = aggregate_fn(value).over(
                slice_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            summary_exprs[name] = aggregate_fn(value)
            carry_exprs[name] = aggregate_fn(name).over(
                cross_slice_window.rowsBetween(Window.unboundedPreceding, -1)
            )
            result_exprs[name] = coalesce(
                combine_fn(local_value, carried_value), local_value, carried_value
            )
    for values, offset_fn, boundary_fn in (
        (previous, lag, max_by),
        (following, lead, min_by),
    ):
        for name, value in (values or {}).items():
            # Wrap in a struct to distinguish a null value in the adjacent row from a slice boundary.
            wrapped = struct(value.alias("value"))
            local_exprs[name] = offset_fn(wrapped).over(slice_window)
            summary_exprs[name] = boundary_fn(wrapped, struct(*order))
            carry_exprs[name] = offset_fn(name).over(cross_slice_window)
            result_exprs[name] = coalesce(name, f"_carried.{name}")["value"]

    slice_summaries = (
        sliced.filter("_is_cut")
        .groupBy("_slice_hash", *by, "_slice")
        .agg(*_alias_columns(summary_exprs))
        .select(*by, "_slice", struct(*_alias_columns(carry_exprs)).alias("_carried"))
    )
    joined = null_safe_join(
        sliced.withColumns(local_exprs), broadcast(slice_summaries), [*by, "_slice"]
    )
    return joined.withColumns(result_exprs).drop(
        "_is_cut", "_slice_hash", "_slice", "_carried"
    )


def _with_range_slices(
    df: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``_slice``, an index that increases with the sort order, and ``_is_cut``, whether the key has split points.

    Also adds ``_slice_hash``: Spark sorts fastest on a high-cardinality leading column, which a hot key is not.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    split_count = min(_SPLITS_PER_PARTITION * shuffle_partitions, _MAX_SPLIT_POINTS)
    split_points = _cuts(df, by, order, split_count)
    sliced = (
        null_safe_join(df, broadcast(split_points), by)
        if by
        else df.withColumn("_cuts", split_points.scalar())
    )
    sliced = sliced.withColumns({"_is_cut": col("_cuts").isNotNull(), "_slice": lit(0)})

    # Binary search for the number of split points at or before the row. Unrolling it keeps it in generated code,
    # which avoids copying the split points for every row.
    for bit in reversed(range(split_count.bit_length())):
        is_at_or_after_split = get("_cuts", col("_slice") + (2**bit - 1)) <= struct(
            *order
        )
        sliced = sliced.withColumn(
            "_slice", col("_slice") + when(is_at_or_after_split, 2**bit).otherwise(0)
        )
    return sliced.drop("_cuts").withColumn("_slice_hash", xxhash64(*by, "_slice"))


def _cuts(
    df: DataFrame, by: Sequence[str], order: Sequence[str], split_count: int
) -> DataFrame:
    """Sample up to ``split_count`` split points, returned as a sorted ``_cuts`` array for each key that has any.

    Picks the rows with the smallest hashes. The sample is uniform, so each key gets split points in proportion to its
    size, and it is deterministic across task retries. Every task sends its top rows to a single task for the final
    limit, so large inputs are first downsampled to a subset of candidate rows.
    """
    stride = min(
        1 + input_bytes(df) // (split_count * _BYTES_PER_CANDIDATE), _MAX_STRIDE
    )
    return (
        df.select(xxhash64(*by, *order).alias("_draw"), *by, *order)
        .filter(col("_draw") % stride == 0)
        .orderBy("_draw", *by, *order)
        .limit(split_count)
        .groupBy(*by)
        .agg(sort_array(collect_list(struct(*order))).alias("_cuts"))
    )


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
