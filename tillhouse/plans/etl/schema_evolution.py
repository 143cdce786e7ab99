"""Schema evolution jobs: track version adoption, check forward compatibility and upgrade to the latest schema."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exists,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructField

from tillhouse.domain import KAFKA_POSITION_COLUMNS
from tillhouse.functions.avro import AvroType
from tillhouse.functions.schemas import DEFAULT_METADATA_KEY, get_field_default
from tillhouse.functions.values import holds
from tillhouse.operators.frames import decode_frames, has_magic_byte, header_schema_id
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.orders import (
    filter_not_null,
    with_arrival_day,
    deduplicate_redeliveries,
    deduplicate_replays,
)
from tillhouse.sources.folders import work_folder
from tillhouse.sources.plain_tables import PlainTable
from tillhouse.sources.shop import Shop, Source

_INT_RANGE = (-(2**31), 2**31 - 1)


def frames_per_schema(spark: SparkSession, source: Source) -> DataFrame:
    """Count frames per arrival day and schema ID, deduplicated by Kafka position.

    Only headers are parsed. Invalid headers count under a null ID, and unregistered IDs have a null ``version_no``.
    """
    shop = Shop(spark, source)
    frames = with_arrival_day(shop.table("order_frames"))
    headers = frames.select(
        *KAFKA_POSITION_COLUMNS,
        "arrival_day",
        when(has_magic_byte(), header_schema_id()).alias("schema_id"),
    )
    counts = (
        headers.distinct()
        .groupBy("arrival_day", "schema_id")
        .agg(count("*").alias("frame_count"))
    )
    daily_totals = counts.groupBy("arrival_day").agg(
        F.sum("frame_count").alias("day_count")
    )
    versions = shop.table("schema_versions").select("schema_id", "version_no")
    return lookup_join(
        counts.join(versions, "schema_id", "left"), daily_totals, "arrival_day", "inner"
    ).select(
        "arrival_day",
        "schema_id",
        "version_no",
        "frame_count",
        (col("frame_count") / col("day_count")).alias("day_share"),
    )


def upgrade_orders_to_latest_schema(
    spark: SparkSession, source: Source, *, work_dir: str | None = None
) -> DataFrame:
    """Write bronze records and new frames, each deduplicated by Kafka position, to one table in the latest schema.

    Fields are matched by name, numeric types are widened, and missing or null values get the latest schema's default.
    """
    shop = Shop(spark, source)
    registry = shop.registry()
    bronze = deduplicate_replays(shop.table("bronze_orders"), "parsed_value")
    decoded = decode_frames(
        deduplicate_redeliveries(shop.table("order_frames")), registry
    )
    existing_records, new_records = (
        df.select(
            lit(origin).alias("origin"), *KAFKA_POSITION_COLUMNS, "parsed_value.*"
        )
        for origin, df in (
            ("bronze", bronze),
            ("frame", filter_not_null(decoded, "parsed_value")),
        )
    )
    upgraded_table = PlainTable(
        work_folder(spark, work_dir) / "orders_in_latest_schema"
    )
    latest_fields = registry.version().fields if registry.versions else ()
    columns_with_defaults = {
        field.name: coalesce(field.name, get_field_default(field))
        for field in latest_fields
        if DEFAULT_METADATA_KEY in field.metadata
    }
    upgraded_table.replace(
        new_records.unionByName(existing_records, allowMissingColumns=True).withColumns(
            columns_with_defaults
        )
    )
    return upgraded_table.read()


def forward_compatibility_check(spark: SparkSession, source: Source) -> DataFrame:
    """For each writer schema and older reader schema, count the records that would be rejected or lose data.

    Each schema pair is compiled to column predicates up front, so every frame is decoded once for all readers.
    """
    shop = Shop(spark, source)
    registry = shop.registry()
    decoded = decode_frames(
        deduplicate_redeliveries(shop.table("order_frames")), registry
    )
    record = col("parsed_value")

    check_results = lit(None).cast(
        "array<struct<reader_schema_id:bigint,unreadable:boolean,lossy:boolean>>"
    )
    for writer in registry.versions:
        checks = [
            struct(
                lit(reader.schema_id).cast("long").alias("reader_schema_id"),
                _is_unreadable(record, writer.record, reader.record).alias(
                    "unreadable"
                ),
                _is_lossy(record, writer.record, reader.record).alias("lossy"),
            )
            for reader in registry.versions
            if reader.version_no < writer.version_no
        ]
        if checks:
            check_results = when(
                col("schema_id") == writer.schema_id, array(*checks)
            ).otherwise(check_results)

    return (
        filter_not_null(decoded, "parsed_value")
        .select(col("schema_id").alias("writer_schema_id"), inline(check_results))
        .groupBy("writer_schema_id", "reader_schema_id")
        .agg(
            count("*").alias("record_count"),
            count_if("unreadable").alias("unreadable_count"),
            count_if(col("lossy") & ~col("unreadable")).alias("lossy_count"),
        )
    )


def _is_unreadable(value: Column, writer: AvroType, reader: AvroType) -> Column:
    """Check for reader schema violations: a disallowed null, an int overflow or a missing field with no default."""
    if reader.kind == "record":
        has_violation = _any(
            (
                _is_unreadable(value[name], writer.fields[name], field)
                if name in writer.fields
                else lit(name not in reader.defaults)
            )
            for name, field in reader.fields.items()
        )
    elif reader.kind == "array":
        has_violation = exists(
            value, lambda item: _is_unreadable(item, writer.items, reader.items)
        )
    else:
        has_violation = (
            ~value.between(*_INT_RANGE) if reader.kind == "int" else lit(False)
        )
    return when(value.isNull(), reader.null_branch is None).otherwise(has_violation)


def _is_lossy(value: Column, writer: AvroType, reader: AvroType) -> Column:
    """Check whether any field missing from the reader schema has a non-default value."""
    if writer.kind == "array":
        return holds(
            exists(value, lambda item: _is_lossy(item, writer.items, reader.items))
        )
    return value.isNotNull() & _any(
        (
            _is_lossy(value[name], field, reader.fields[name])
            if name in reader.fields
            else _differs_from_default(value, writer, name)
        )
        for name, field in writer.fields.items()
    )


def _differs_from_default(record: Column, writer: AvroType, name: str) -> Column:
    if name not in writer.defaults:
        return lit(True)
    field = StructField(
        name,
        writer.fields[name].spark_type,
        metadata={DEFAULT_METADATA_KEY: writer.defaults[name]},
    )
    return ~record[name].eqNullSafe(get_field_default(field))


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))
