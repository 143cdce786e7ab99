"""Transform bronze records into orders and order lines.

A *record* is one bronze row. Batch retries and updates can store the same order many times; its latest record is the
*order*. A *line* is one element of a record's item array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, posexplode, posexplode_outer, struct

from tillhouse.domain import KAFKA_POSITION_COLUMNS, RECENCY_COLUMNS
from tillhouse.functions.times import parse_order_time, to_utc_date
from tillhouse.functions.values import item_count

# Deduplication sorts by key, which is much faster when the leading column has high cardinality.
_OFFSET_FIRST = list(reversed(KAFKA_POSITION_COLUMNS))


def flatten(bronze: DataFrame) -> DataFrame:
    """Flatten the order struct into top-level columns and add ``line_count``, the length of its item array."""
    return (
        bronze.select("*", "parsed_value.*")
        .drop("parsed_value")
        .withColumn("line_count", item_count())
    )


def with_order_time(records: DataFrame) -> DataFrame:
    """Add ``order_ts`` and ``order_day``; both are null unless ``order_date`` is a valid timestamp.

    In migrated lines ``order_date`` is a date rather than a string. It becomes ``order_day``, and ``order_ts`` is null.
    """
    if dict(records.dtypes)["order_date"] == "date":
        return records.withColumns(
            {"order_ts": lit(None).cast("timestamp"), "order_day": col("order_date")}
        )
    return records.withColumn("order_ts", parse_order_time()).withColumn(
        "order_day", to_utc_date("order_ts")
    )


def with_arrival_day(records: DataFrame) -> DataFrame:
    return records.withColumn("arrival_day", to_utc_date("kafka_ts"))


def repartition_by_day(df: DataFrame, day_col: str) -> DataFrame:
    """Rebalance by day before a partitioned write, so that the file count scales with data volume.

    Small days are coalesced into one task, and large days are split across as many tasks as needed.
    """
    return df.hint("rebalance", day_col)


def explode_items(records: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode the item array into one row per line, with a 1-based ``line_no``, ``product_id`` and ``quantity``.

    Records without items are dropped, unless ``keep_empty`` is set: each then yields one row with those columns null.
    """
    explode = posexplode_outer if keep_empty else posexplode
    lines = records.select("*", explode("order_items").alias("_index", "_item"))
    return lines.select("*", (col("_index") + 1).alias("line_no"), "_item.*").drop(
        "order_items", "_index", "_item"
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from each key's last row by ``order_by``, with partial aggregation before the shuffle."""
    last_row = F.max(struct(*dict.fromkeys((*order_by, *columns)))).alias("_row")
    return (
        df.groupBy(*keys)
        .agg(last_row)
        .select(*keys, *(f"_row.{column}" for column in columns))
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from each key's first row by ``order_by``, with partial aggregation before the shuffle."""
    return (
        df.groupBy(*keys)
        .agg(min_by(struct(*columns), order_by).alias("_row"))
        .select(*keys, "_row.*")
    )


def current_orders(records: DataFrame, *columns: str) -> DataFrame:
    """Return ``order_id`` and ``columns`` from each order's latest record. Records with a null id are dropped."""
    return last_per_key(
        filter_not_null(records, "order_id"), ["order_id"], RECENCY_COLUMNS, columns
    )


def deduplicate_replays(records: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by Kafka position, keeping ``columns`` from the record with the lowest batch id."""
    return first_per_key(records, _OFFSET_FIRST, "batch_id", columns)


def deduplicate_redeliveries(frames: DataFrame) -> DataFrame:
    """Deduplicate by Kafka position, assuming that redelivered records are identical."""
    return frames.dropDuplicates(_OFFSET_FIRST)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``, using a predicate that can be pushed down to Parquet."""
    return df.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))
