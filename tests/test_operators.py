"""Test that skew-safe operators match Spark's built-in equivalents and distribute hot keys across tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lead,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.compare import assert_same_rows
from tests.conftest import NO_BROADCAST
from tillhouse.operators.joins import join_per_file, lookup_join
from tillhouse.operators.sequences import with_window_columns

# Disable AQE so that each shuffle partition runs as its own task and partition sizes can be compared.
FIXED_PARTITIONS_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


def make_skewed_df(spark, num_rows: int) -> DataFrame:
    """Build a DataFrame where a third of the keys are 'hot', a third are null, and half the rows share a time value."""
    row_id = col("id")
    key = when(row_id % 3 == 0, "hot").when(
        row_id % 3 == 1, (row_id % 97).cast("string")
    )
    time = when(row_id % 2 == 0, 5).otherwise(row_id * 7919 % 11)
    value = when(row_id * 31 % 1000 < 700, row_id * 17 % 101)
    return spark.range(0, num_rows, 1, 32).select(
        "id", key.alias("key"), time.alias("time"), value.alias("value")
    )


def max_partition_fraction(df: DataFrame) -> float:
    partition_sizes = (
        df.groupBy(spark_partition_id()).agg(count("*"), F.max(xxhash64("*"))).collect()
    )
    return max(row[1] for row in partition_sizes) / sum(
        row[1] for row in partition_sizes
    )


@pytest.mark.parametrize("by", [["key"], []])
def test_window_columns_match_builtin_window_functions(spark, by):
    df = make_skewed_df(spark, 3000)
    value = col("value")
    window = Window.partitionBy(*by).orderBy("time", "id")
    builtin_exprs = {
        "total": F.sum(value),
        "peak": F.max(value),
        "before": lag(value),
        "after": lead(value),
    }

    result_df = with_window_columns(
        df,
        by,
        ["time", "id"],
        totals={"total": value},
        peaks={"peak": value},
        previous={"before": value},
        following={"after": value},
    )

    assert_same_rows(
        result_df,
        df.withColumns(
            {name: expr.over(window) for name, expr in builtin_exprs.items()}
        ),
    )


def test_large_window_partition_is_distributed_across_tasks(session_with):
    df = make_skewed_df(session_with(FIXED_PARTITIONS_CONF), 60_000)
    assert (
        max_partition_fraction(
            with_window_columns(
                df, ["key"], ["time", "id"], totals={"total": col("value")}
            )
        )
        < 0.12
    )


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_joins_match_builtin_joins(session_with, how, nulls_match):
    df = make_skewed_df(session_with(NO_BROADCAST), 3000)
    lookup_df = df.filter("id < 100").groupBy("key").count()
    right_df = lookup_df.withColumnRenamed("key", "other")
    join_condition = (
        col("key").eqNullSafe(col("other"))
        if nulls_match
        else col("key") == col("other")
    )

    result_df = lookup_join(df, lookup_df, "key", how, nulls_match=nulls_match)

    assert_same_rows(result_df, df.join(right_df, join_condition, how).drop("other"))


def test_lookup_join_distributes_hot_key_across_tasks(session_with):
    df = make_skewed_df(session_with(NO_BROADCAST | FIXED_PARTITIONS_CONF), 60_000)
    lookup_df = df.groupBy("key").count()
    assert max_partition_fraction(df.join(lookup_df, "key", "left")) > 0.33
    assert max_partition_fraction(lookup_join(df, lookup_df, "key")) < 0.12


def test_join_per_file_matches_builtin_join_and_keeps_each_file_in_one_task(
    session_with, tmp_path
):
    spark = session_with(NO_BROADCAST | FIXED_PARTITIONS_CONF)
    make_skewed_df(spark, 6000).withColumn("file", spark_partition_id()).write.parquet(
        str(tmp_path / "rows")
    )
    df = spark.read.parquet(str(tmp_path / "rows"))
    lookup_df = (
        df.filter("id < 100").groupBy("key").agg(F.max("value").alias("greatest"))
    )

    joined_df = join_per_file(df, lookup_df, "key")

    assert_same_rows(
        joined_df, df.join(lookup_df, "key", "left").select(*joined_df.columns)
    )
    assert joined_df.select("file", spark_partition_id()).distinct().count() == 32
    assert max_partition_fraction(joined_df) < 0.33


def test_lookup_is_broadcast_only_within_threshold(session_with, capsys):
    spark = session_with({"spark.sql.autoBroadcastJoinThreshold": "1000"})
    for num_rows, is_broadcast in ((100, True), (1000, False)):
        lookup_join(
            spark.range(10_000), spark.range(num_rows), "id", "left_semi"
        ).explain()
        assert ("BroadcastExchange" in capsys.readouterr().out) == is_broadcast


def test_neither_side_is_broadcast_above_broadcast_limit(spark, capsys):
    for num_rows, is_broadcast in ((100, True), (1000, False)):
        joined_df = lookup_join(
            spark.range(10), spark.range(num_rows), "id", "inner", broadcast_limit=1000
        )
        assert len(joined_df.collect()) == 10
        joined_df.explain()
        assert ("BroadcastExchange" in capsys.readouterr().out) == is_broadcast
