"""Current state and status history of each order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64

from tillhouse.domain import ORDER_FIELDS, RECENCY_COLUMNS, SILVER_STAGE
from tillhouse.functions.times import to_utc_date
from tillhouse.operators.joins import build_duplicate_key_filter
from tillhouse.operators.orders import flatten, filter_not_null
from tillhouse.operators.sequences import with_window_columns
from tillhouse.sources.folders import Folder, scratch_folder, work_folder
from tillhouse.sources.ledger import BatchLedger, Load
from tillhouse.sources.plain_tables import (
    PART,
    KeyedTable,
    Partitions,
    distinct_partition_values,
)
from tillhouse.sources.shop import CURRENT_ORDERS, Shop, Source

# The table stores the latest record's position in the topic for comparison with later loads. The recency columns come
# first, so that the max of the struct is the latest state.
_STATE_COLUMNS = (
    *RECENCY_COLUMNS,
    *(field for field in ORDER_FIELDS if field != "order_id"),
)


def merge_records(
    table: KeyedTable, records: DataFrame, version: int | None = None
) -> None:
    """Upsert flattened records into a table with one row per order, rewriting the affected first-seen day partitions.

    The latest record is kept whether it is stored or incoming, so loads may overlap, repeat or arrive out of order.
    Most orders have a single row and skip deduplication, so they are shuffled only once, for the partitioned write.
    """
    df = filter_not_null(records, "order_id").select(
        "order_id", *_STATE_COLUMNS, col("kafka_ts").alias("first_seen")
    )
    with scratch_folder(records.sparkSession) as scratch:
        affected_partitions = None
        if table.exists():
            affected_partitions = _affected_day_partitions(table, df, scratch)
            df = df.unionByName(table.read(affected_partitions))
        needs_deduplication = build_duplicate_key_filter(df, "order_id", scratch)
        orders = _latest_per_order(df.filter(needs_deduplication)).unionByName(
            df.filter(~needs_deduplication)
        )
        table.replace(orders.withColumn(PART, table.part), version, affected_partitions)


def _affected_day_partitions(
    table: KeyedTable, updates: DataFrame, staging_folder: Folder
) -> Partitions:
    """Return the day partitions of ``updates`` and of the stored orders they match.

    Order ids are matched by hash; a collision only adds an extra partition.
    """
    columns = (xxhash64("order_id").alias("id_hash"), table.part.alias(PART))
    incoming_keys = staging_folder.stage(updates.select(*columns))
    matched_keys = (
        table.read().select(*columns).join(incoming_keys, "id_hash", "left_semi")
    )
    return distinct_partition_values(incoming_keys.union(matched_keys), col(PART))


def _latest_per_order(df: DataFrame) -> DataFrame:
    latest_state = F.max(struct(*_STATE_COLUMNS)).alias("newest")
    orders = df.groupBy("order_id").agg(
        latest_state, F.min("first_seen").alias("first_seen")
    )
    return orders.select("order_id", "newest.*", "first_seen")


def upsert_current_orders(
    spark: SparkSession, source: Source, *, work_dir: str | None = None
) -> DataFrame:
    """Upsert new records into the current orders table: first the batches that have reached silver, then the rest.

    Jobs that count orders read this table instead of scanning bronze if their source lists it as ``current_orders``.
    """
    shop = Shop(spark, source)
    table = KeyedTable(
        work_folder(spark, work_dir) / CURRENT_ORDERS,
        ["order_id"],
        part=to_utc_date("first_seen"),
    )

    def upsert_load(load: Load) -> None:
        merge_records(table, flatten(load.rows), load.number + 1)

    ledger = BatchLedger(table.home)
    bronze = shop.batches("bronze_orders")
    ledger.process(bronze, upsert_load, only=shop.finished_batches(SILVER_STAGE))
    ledger.process(bronze, upsert_load)
    if not table.exists():
        merge_records(table, shop.records().limit(0))
    return table.read().select(
        *ORDER_FIELDS, "first_seen", col("kafka_ts").alias("last_seen")
    )


def order_status_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build an SCD Type 2 history of each order's payment and order status, with a validity interval per state."""
    state = struct("payment_status", "order_status")
    records = filter_not_null(Shop(spark, source).records(), "order_id").select(
        "order_id", *RECENCY_COLUMNS, state.alias("state")
    )
    with_previous = with_window_columns(
        records, ["order_id"], RECENCY_COLUMNS, previous={"before": col("state")}
    )
    changes = work_folder(spark).stage(
        with_previous.filter(~col("state").eqNullSafe(col("before"))).drop("before")
    )
    history = with_window_columns(
        changes,
        ["order_id"],
        RECENCY_COLUMNS,
        totals={"state_no": lit(1)},
        following={"valid_to": col("kafka_ts")},
    )
    return history.select(
        "order_id",
        col("state_no").cast("int"),
        "state.*",
        col("kafka_ts").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )
