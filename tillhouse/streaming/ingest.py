"""Streaming ingestion from the Kafka topic into the bronze table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tillhouse.domain import ENVELOPE_COLUMNS, KAFKA_POSITION_COLUMNS
from tillhouse.functions.times import to_utc_date
from tillhouse.operators.frames import (
    UNKNOWN_SCHEMA,
    decode_as_newest,
    decode_frames,
    header_schema_id,
    latest_struct_type,
    split_frames,
)
from tillhouse.operators.orders import (
    repartition_by_day,
    filter_not_null,
    with_arrival_day,
    deduplicate_redeliveries,
)
from tillhouse.sources.folders import persisted, work_folder
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.registry import Registry
from tillhouse.sources.shop import Shop, Source
from tillhouse.sources.streams import AVAILABLE_NOW, Pace
from tillhouse.sources.tables import TimeIndexedTable
from tillhouse.streaming.runtime import append_to_parquet, for_each_batch, wait_for

_FLAT_BRONZE = ("batch_id", *ENVELOPE_COLUMNS, "schema_id", "parsed_value.*")

# Load id prefix for bronze loads recovered from quarantine rather than ingested from a stream.
_RECOVERED_LOAD_PREFIX = "recovered."


class BadFrameError(ValueError):
    """Raised in strict mode when a frame cannot be decoded."""


def start_ingestion(
    frames: DataFrame,
    get_registry: Callable[[], Registry],
    bronze: TimeIndexedTable,
    quarantine: TimeIndexedTable,
    *,
    decode: Callable[[DataFrame, Registry], DataFrame] = decode_frames,
    name: str = "orders",
    strict: bool = False,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a query that writes each Kafka position exactly once: to ``bronze`` if it decodes, else to ``quarantine``.

    ``get_registry`` is called for each micro-batch, so a new schema version needs no restart. ``name`` distinguishes
    streams that write to the same table. In ``strict`` mode a bad frame fails the query before its batch is written.
    """

    def write_batch(batch_df: DataFrame, epoch_id: int) -> None:
        load_id = f"{name}-{epoch_id:010d}"
        new_frames = _filter_new_frames(
            deduplicate_redeliveries(batch_df), batch_df, [bronze, quarantine]
        )
        with persisted(decode(new_frames, get_registry())) as decoded:
            bad_frames = _to_quarantine_rows(decoded)
            if strict and (
                first_error := bad_frames.select(
                    *KAFKA_POSITION_COLUMNS, "reason"
                ).first()
            ):
                raise BadFrameError(f"cannot decode {first_error.asDict()}")
            # Write to quarantine first. Otherwise, frames whose schema is registered before a retry could be lost:
            # the committed bronze load would be skipped, and they would no longer qualify for quarantine.
            quarantine.append(bad_frames.hint("rebalance"), load_id)
            bronze.append(
                repartition_by_day(_to_bronze_rows(decoded, load_id), "arrival_day"),
                load_id,
            )

    decoded_stream = decode(frames, get_registry())
    bronze.declare(_to_bronze_rows(decoded_stream, name).schema)
    quarantine.declare(_to_quarantine_rows(decoded_stream).schema)
    return for_each_batch(frames, write_batch, bronze.folder / "_streams" / name, pace)


def reprocess_quarantined_frames(
    bronze: TimeIndexedTable,
    quarantine: TimeIndexedTable,
    registry: Registry,
    decode: Callable[[DataFrame, Registry], DataFrame] = decode_frames,
) -> None:
    """Decode quarantined frames whose schema has since been registered, and append each to bronze exactly once."""
    is_recoverable = (col("reason") == UNKNOWN_SCHEMA) & header_schema_id().isin(
        list(registry.writers)
    )
    recoverable = quarantine.read().filter(is_recoverable).drop("reason")
    if recoverable.isEmpty():
        return
    load_id = f"{_RECOVERED_LOAD_PREFIX}{len(_recovered_loads(bronze))}"
    with persisted(
        _to_bronze_rows(
            decode(_filter_new_frames(recoverable, recoverable, [bronze]), registry),
            load_id,
        )
    ) as df:
        if not df.isEmpty():
            bronze.append(repartition_by_day(df, "arrival_day"), load_id)


def _recovered_loads(bronze: TimeIndexedTable) -> list[str]:
    return [
        load_id
        for load_id in bronze.loads()
        if load_id.startswith(_RECOVERED_LOAD_PREFIX)
    ]


def _to_bronze_rows(decoded: DataFrame, load_id: str) -> DataFrame:
    batch_id = concat_ws("-", lit(load_id), "schema_id").alias("batch_id")
    return with_arrival_day(
        decoded.filter("reason IS NULL").select(
            batch_id, *ENVELOPE_COLUMNS, "schema_id", "parsed_value"
        )
    )


def _to_quarantine_rows(decoded: DataFrame) -> DataFrame:
    return decoded.filter("reason IS NOT NULL").select(
        *ENVELOPE_COLUMNS, "reason", "frame"
    )


def _filter_new_frames(
    frames: DataFrame, deliveries: DataFrame, tables: Sequence[TimeIndexedTable]
) -> DataFrame:
    """Return the ``frames``, a subset of ``deliveries``, whose Kafka position is not in any of the tables.

    A redelivered frame keeps its timestamp, so only stored rows within the time ranges of ``deliveries`` can match.
    This catches arbitrarily late duplicates without state that grows with the topic. The ranges are computed per day,
    so one old duplicate among new frames does not trigger a scan of everything written since.
    """
    if not any(table.loads() for table in tables):
        return frames
    by_day = filter_not_null(deliveries, "kafka_ts").groupBy(to_utc_date("kafka_ts"))
    ts_micros = unix_micros("kafka_ts")
    time_ranges = [
        (start, end)
        for _, start, end in by_day.agg(F.min(ts_micros), F.max(ts_micros)).collect()
    ]
    existing = [
        df.select(*KAFKA_POSITION_COLUMNS)
        for table in tables
        if (df := table.during(time_ranges)) is not None
    ]
    return (
        frames.join(
            reduce(DataFrame.union, existing), list(KAFKA_POSITION_COLUMNS), "left_anti"
        )
        if existing
        else frames
    )


def ingest(
    shop: Shop,
    work_dir: str | None = None,
    strict: bool = False,
    pace: Pace = AVAILABLE_NOW,
) -> Lakehouse:
    """Ingest the shop's ``order_frames`` and return the populated lakehouse."""
    lake = Lakehouse(work_folder(shop.spark, work_dir))
    frames = shop.stream("order_frames", pace)
    wait_for(
        start_ingestion(
            frames,
            shop.registry,
            lake.bronze,
            lake.quarantine,
            strict=strict,
            pace=pace,
        )
    )
    return lake


def ingest_orders_to_bronze(
    spark: SparkSession,
    source: Source,
    *,
    work_dir: str | None = None,
    strict: bool = False,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stream framed orders into the bronze table and return the flattened table.

    Each frame is decoded with its writer schema; fields missing from that schema are null. The table schema evolves to
    add fields and widen numeric types. For any other type change, values are cast to the table's type, and a failed
    cast marks the frame as bad. Bad frames are quarantined, or fail the job if ``strict`` is set. A batch id identifies
    one micro-batch and one schema.
    """
    lake = ingest(Shop(spark, source), work_dir, strict, pace)
    return lake.bronze.read().select(*_FLAT_BRONZE)


def quarantine_bad_frames(
    spark: SparkSession,
    source: Source,
    *,
    work_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest the frames and return those that could not be decoded, with their raw bytes and the first error found."""
    lake = ingest(Shop(spark, source), work_dir, pace=pace)
    bad_frames = lake.quarantine.read().select(
        *KAFKA_POSITION_COLUMNS, "kafka_ts", "reason", "frame"
    )
    recovered = _recovered_loads(lake.bronze)
    return (
        bad_frames.join(
            lake.bronze.read(recovered), list(KAFKA_POSITION_COLUMNS), "left_anti"
        )
        if recovered
        else bad_frames
    )


def recover_quarantined_frames(
    spark: SparkSession, source: Source, *, work_dir: str | None = None
) -> DataFrame:
    """Reprocess quarantined frames into bronze once their schema is registered, and return all recovered records.

    A producer may use a new schema before it reaches the registry table. Its orders are then quarantined, not lost.
    Ingestion catches up first, and the ETL stages process the recovered batches like any others.
    """
    shop = Shop(spark, source)
    lake = ingest(shop, work_dir)
    reprocess_quarantined_frames(lake.bronze, lake.quarantine, shop.registry())
    return lake.bronze.read(_recovered_loads(lake.bronze)).select(*_FLAT_BRONZE)


def ingest_across_type_changes(
    spark: SparkSession,
    source: Source,
    *,
    work_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stream ``rollout_frames`` into one table with the latest schema in ``schema_registrations``, even if types change.

    All records get the latest schema's types and defaults, including those written before it was registered. If that
    schema expects a number, a non-numeric string is preserved in a ``raw_`` column next to the field. Frames that
    arrive before their schema are reprocessed once it is registered.
    """
    shop = Shop(spark, source)
    folder = work_folder(spark, work_dir)
    orders = TimeIndexedTable(
        folder / "rollout_orders",
        "kafka_ts",
        ["arrival_day"],
        settle=lambda old, new: new,
    )
    quarantine = TimeIndexedTable(folder / "rollout_quarantine", "kafka_ts")
    frames = shop.stream("rollout_frames", pace)
    get_registry = partial(shop.registry, "schema_registrations")
    wait_for(
        start_ingestion(
            frames, get_registry, orders, quarantine, decode=decode_as_newest, pace=pace
        )
    )
    reprocess_quarantined_frames(
        orders, quarantine, registry := get_registry(), decode_as_newest
    )
    return orders.read().select(
        *KAFKA_POSITION_COLUMNS,
        "schema_id",
        *(f"parsed_value.{name}" for name in latest_struct_type(registry).names),
    )


def split_frame_headers(
    spark: SparkSession,
    source: Source,
    *,
    work_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stream any framed topic into a table of key text, schema id and payload, one row per delivery."""
    folder = work_folder(spark, work_dir) / "split_frames"
    split_df = split_frames(Shop(spark, source).stream("order_frames", pace))
    wait_for(append_to_parquet(split_df, folder, pace))
    return spark.read.schema(split_df.schema).parquet(folder.path)
