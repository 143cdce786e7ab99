"""Inspection, monitoring, purging and compaction of bronze batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    unix_seconds,
    when,
)

from tillhouse.domain import (
    GOLD_STAGE,
    ORDER_FIELDS,
    LOCATION_COLUMNS,
    KAFKA_POSITION_COLUMNS,
    SILVER_STAGE,
)
from tillhouse.operators.enrichment import with_locations, with_usd
from tillhouse.operators.joins import lookup_join, prune_lookup, with_membership_flag
from tillhouse.operators.orders import (
    explode_items,
    flatten,
    with_arrival_day,
    deduplicate_replays,
)
from tillhouse.session import size_tasks_by_row_count
from tillhouse.sources.folders import Folder, work_folder
from tillhouse.sources.ledger import FILE, BatchInput, BatchLedger, Load
from tillhouse.sources.order_lines import OrderLines
from tillhouse.sources.plain_tables import PlainTable, distinct_partition_values
from tillhouse.sources.shop import Shop, Source
from tillhouse.sources.tables import LOAD_ID


def inspect_batch(
    spark: SparkSession,
    source: Source,
    *,
    batch_id: str | None = None,
    gold_dir: str | None = None,
) -> DataFrame:
    """Return the enriched order lines of one batch (the largest by default) to trace its contribution.

    If ``gold_dir`` is set, lines are read from the gold table and the largest batch is chosen by line count.
    """
    shop = Shop(spark, source)
    df = OrderLines(spark, source, gold_dir).counted() if gold_dir else shop.records()
    if batch_id is None:
        # Collect the id to the driver so that the filter below is pushed down to the Parquet scan.
        largest_batch = (
            df.groupBy("batch_id").count().orderBy(desc("count"), "batch_id").first()
        )
        batch_id = largest_batch.batch_id if largest_batch else None
    lines = batch = df.filter(col("batch_id") == lit(batch_id).cast("string"))
    if not gold_dir:
        locations = prune_lookup(
            shop.places(), batch, "shipping_address", work_folder(spark)
        )
        lines = explode_items(with_usd(with_locations(batch, locations), shop.rates()))
    return lines.select(
        "batch_id",
        "order_id",
        "order_ts",
        "customer_id",
        "product_id",
        "quantity",
        "total_amount_usd",
        *LOCATION_COLUMNS,
    )


def batch_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Return each bronze batch with its record count, arrival time range and last completed ETL stage.

    ``shared_records`` counts Kafka positions that also occur in another batch, revealing retries and their originals.
    """
    shop = Shop(spark, source)
    bronze = shop.table("bronze_orders").select(
        "batch_id", "kafka_ts", *KAFKA_POSITION_COLUMNS
    )
    # Kafka positions are unique within a batch, so a duplicated position must span several batches.
    duplicate_positions = (
        bronze.groupBy(*KAFKA_POSITION_COLUMNS)
        .count()
        .filter(col("count") > 1)
        .select(*KAFKA_POSITION_COLUMNS)
    )
    batches = (
        with_membership_flag(bronze, duplicate_positions, "is_shared")
        .groupBy("batch_id")
        .agg(
            count("*").alias("record_count"),
            F.min("kafka_ts").alias("first_arrival"),
            F.max("kafka_ts").alias("last_arrival"),
            count_if("is_shared").alias("shared_records"),
        )
    )
    stage_log = shop.table("processed_batches").filter(
        col("stage_no").isin(SILVER_STAGE, GOLD_STAGE)
    )
    latest_stages = stage_log.groupBy("batch_id").agg(
        F.max("stage_no").alias("stage_no")
    )
    progress = when(col("stage_no") == GOLD_STAGE, "gold").when(
        col("stage_no") == SILVER_STAGE, "silver"
    )
    joined = batches.join(latest_stages, "batch_id", "left")
    return joined.withColumn("progress", progress.otherwise("waiting")).drop("stage_no")


def etl_stage_latency(spark: SparkSession, source: Source) -> DataFrame:
    """Report silver and gold latency per day and stage, in seconds from a batch's last arrival to stage completion.

    A batch is assigned to the day of its last record. ``waiting_batches`` counts batches still pending for the stage.
    """
    shop = Shop(spark, source)
    batches = (
        shop.table("bronze_orders")
        .groupBy("batch_id")
        .agg(F.max("kafka_ts").alias("kafka_ts"))
    )
    stage_log = (
        shop.table("processed_batches")
        .groupBy("batch_id", "stage_no")
        .agg(F.min("finished_at").alias("finished_at"))
    )
    latency = unix_seconds("finished_at") - unix_seconds("kafka_ts")
    return (
        with_arrival_day(batches)
        .withColumn("stage_no", explode(lit([SILVER_STAGE, GOLD_STAGE])))
        .join(stage_log, ["batch_id", "stage_no"], "left")
        .groupBy("arrival_day", "stage_no")
        .agg(
            count("finished_at").alias("finished_batches"),
            count_if(col("finished_at").isNull()).alias("waiting_batches"),
            avg(latency).alias("mean_seconds"),
            F.max(latency).alias("max_seconds"),
        )
    )


class WorkingCopy:
    """A copy of bronze that supports adding and deleting batches. Each load is written to its own partition."""

    def __init__(self, folder: Folder):
        self.table = PlainTable(folder / "bronze_working_copy", partition_by=LOAD_ID)

    def add_new_batches(
        self, bronze: BatchInput, only: DataFrame | None = None
    ) -> None:
        """Incrementally copy new bronze rows, restricted to the batches in ``only`` if given."""

        def write_load(load: Load) -> None:
            if not (
                self.table.exists()
                and (self.table.folder / f"{LOAD_ID}={load.number}").exists()
            ):
                df = load.rows.withColumn(LOAD_ID, lit(load.number))
                with size_tasks_by_row_count(df.sparkSession, load.row_count):
                    self.table.replace(df, partitions=[str(load.number)])

        BatchLedger(self.table.home).process(bronze, write_load, only=only)
        if not self.table.exists():
            self.table.replace(
                bronze.rows.drop(FILE).withColumn(LOAD_ID, lit(0)).limit(0)
            )

    def purge(self, batch_ids: DataFrame) -> None:
        """Delete the given batches, rewriting only the affected partitions. An interruption loses no other batches."""
        affected_partitions = distinct_partition_values(
            lookup_join(self.table.read(), batch_ids, "batch_id", "left_semi"),
            col(LOAD_ID),
        )
        if affected_partitions:
            remaining_rows = lookup_join(
                self.table.read(affected_partitions), batch_ids, "batch_id", "left_anti"
            )
            self.table.replace(remaining_rows, partitions=affected_partitions)


def purge_processed_batches(
    spark: SparkSession, source: Source, *, work_dir: str | None = None
) -> DataFrame:
    """Delete batches completed by the silver stage from a working copy of bronze and return the remaining rows.

    Each run first adds any new bronze batches to the working copy.
    """
    shop = Shop(spark, source)
    working_copy = WorkingCopy(work_folder(spark, work_dir))
    working_copy.add_new_batches(shop.batches("bronze_orders"))
    working_copy.purge(shop.finished_batches(SILVER_STAGE))
    return flatten(working_copy.table.read()).select(
        "batch_id", *KAFKA_POSITION_COLUMNS, "kafka_ts", "order_id", "total_amount"
    )


def compact_bronze(
    spark: SparkSession, source: Source, *, work_dir: str | None = None
) -> DataFrame:
    """Compact bronze into a few large files per arrival day, removing duplicates left by retried batches.

    The compacted table keeps the nested order struct; the returned DataFrame is flattened.
    """
    bronze = Shop(spark, source).table("bronze_orders")
    records = deduplicate_replays(
        bronze,
        *(column for column in bronze.columns if column not in KAFKA_POSITION_COLUMNS),
    )
    compacted_table = PlainTable(
        work_folder(spark, work_dir) / "bronze_compacted", partition_by="arrival_day"
    )
    compacted_table.replace(with_arrival_day(records))
    return flatten(compacted_table.read()).select(
        "batch_id",
        *KAFKA_POSITION_COLUMNS,
        "kafka_ts",
        "arrival_day",
        "timestamp_type",
        "record_key",
        *ORDER_FIELDS,
    )
