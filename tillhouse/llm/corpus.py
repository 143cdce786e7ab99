"""Corpus table loading and shared handling of null, duplicate and conflicting rows."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tillhouse.operators.joins import lookup_join


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read the table stored at ``<base_path>/<name>.parquet``."""
    return spark.read.parquet(f"{str(base_path).rstrip('/')}/{name}.parquet")


def select_texts(docs_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols`` to avoid name collisions. Null text becomes an empty string."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs_df.select(col("doc_id").cast("long"), text.alias("text"), *extra_cols)


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null key and deduplicate by key, keeping the maximum row in struct sort order.

    The duplicate check shuffles only the keys; full rows are shuffled only if duplicates exist.
    """
    df = df.filter(col(key).isNotNull())
    duplicate_keys_df = df.groupBy(key).count().filter("count > 1").select(key)
    if duplicate_keys_df.isEmpty():
        return df
    struct_df = df.select(key, struct("*").alias("row"))
    max_rows_df = (
        lookup_join(struct_df, duplicate_keys_df, key, "left_semi")
        .groupBy(key)
        .agg(F.max("row").alias("row"))
    )
    return (
        lookup_join(struct_df, duplicate_keys_df, key, "left_anti")
        .union(max_rows_df)
        .select("row.*")
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether ``doc_id`` belongs to the given fold, based on the CRC-32 of its decimal string."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def sample_labelled_docs(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents by ID hash, returning ``doc_id``, ``text`` and a ``label`` of 0 or 1.

    Null labels and labels for unknown documents are ignored. Conflicting labels resolve to 1.
    """
    valid_labels_df = (
        labels_df.select(
            col("doc_id").cast("long"),
            (col(label_col).cast("int") != 0).cast("int").alias("label"),
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(select_texts(docs_df).select("doc_id").distinct(), "doc_id")
    )
    # Prefilter by hash; otherwise every task would send its top max_rows rows to the one task that applies the limit.
    sample_key = shiftrightunsigned(xxhash64("doc_id"), 11) / 2**53
    candidates_df = valid_labels_df.filter(
        sample_key * valid_labels_df.count() < 2 * max_rows + 100
    )
    sample_table = candidates_df.orderBy(sample_key, "doc_id").limit(max_rows).toArrow()
    return deduplicate_by_id(
        select_texts(docs_df).join(
            broadcast(docs_df.sparkSession.createDataFrame(sample_table)), "doc_id"
        )
    )


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction so that rounding never drops pairs exactly at the threshold."""
    ratio = Fraction(threshold).limit_denominator(10_000)
    if not 0 < ratio <= 1:
        raise ValueError(
            f"a similarity threshold must be above 0 and at most 1, not {threshold}"
        )
    return ratio
