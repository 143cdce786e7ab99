"""Encode and decode framed Kafka records: a zero magic byte, a 4-byte big-endian schema id, then an Avro payload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    length,
    lit,
    make_valid_utf8,
    struct,
    substr,
    substring,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tillhouse.domain import ENVELOPE_COLUMNS
from tillhouse.functions import avro
from tillhouse.functions.avro_encoding import encode
from tillhouse.functions.schemas import RAW_PREFIX, conform_to_schema
from tillhouse.sources.registry import Registry, SchemaVersion

MAGIC_BYTE = b"\x00"
HEADER_BYTES = 5

# The only recoverable decoding error: the schema may be registered later.
UNKNOWN_SCHEMA = "unknown_schema"

# A decoded order always has at least these fields, regardless of the registered schema versions.
ORDER_TYPE = (
    StructType()
    .add("order_id", "string")
    .add("order_date", "string")
    .add("customer_id", "string")
    .add("shipping_address", "string")
    .add("total_amount", "double")
    .add(
        "order_items",
        ArrayType(StructType().add("product_id", "string").add("quantity", "long")),
    )
    .add("payment_method", "string")
    .add("payment_status", "string")
    .add("order_status", "string")
    .add("message", "string")
    .add("sales_channel", "string")
)


def has_header() -> Column:
    return length("frame") >= HEADER_BYTES


def has_magic_byte() -> Column:
    return substring("frame", 1, 1) == lit(MAGIC_BYTE)


def header_schema_id() -> Column:
    """Extract the unsigned schema id from the frame header, or null if the frame is too short."""
    return when(
        has_header(), conv(F.hex(substring("frame", 2, 4)), 16, 10).cast("long")
    )


def frame_payload() -> Column:
    """Extract the payload that follows the frame header, or null if the frame is too short."""
    return when(has_header(), substr("frame", lit(HEADER_BYTES + 1)))


def to_frame(record: Column, version: SchemaVersion) -> Column:
    """Serialize a struct with the fields of ``version`` as a frame, or null if its values do not fit that schema."""
    return concat(
        lit(MAGIC_BYTE + version.schema_id.to_bytes(4, "big")),
        encode(record, version.record),
    )


def split_frames(frames: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the envelope (key as a string), ``schema_id``, ``payload`` and ``extra_columns``, without validation."""
    with_string_key = frames.withColumn(
        "record_key", make_valid_utf8(col("record_key").cast("string"))
    )
    return with_string_key.select(
        *ENVELOPE_COLUMNS,
        header_schema_id().alias("schema_id"),
        frame_payload().alias("payload"),
        *extra_columns,
    )


def decode_frames(
    frames: DataFrame, registry: Registry, record_type: StructType | None = None
) -> DataFrame:
    """Decode each frame with the writer schema identified in its header.

    Returns the envelope and ``schema_id``, plus either the decoded record in ``parsed_value`` or the failure ``reason``
    and the raw ``frame``. By default the record has the fields of ``ORDER_TYPE`` and of all registered versions.
    """
    writer_schemas = registry.writers
    header_error = (
        when(col("frame").isNull(), "null_frame")
        .when(~has_header(), "too_short")
        .when(~has_magic_byte(), "bad_marker")
        .when(~col("schema_id").isin(list(writer_schemas)), UNKNOWN_SCHEMA)
    )
    validated = split_frames(frames, "frame").withColumn("reason", header_error)
    payload = when(col("reason").isNull(), col("payload"))
    record = avro.decode(
        col("schema_id"),
        payload,
        writer_schemas,
        record_type or registry.record_type(ORDER_TYPE),
    )
    is_invalid = col("parsed_value").isNull()
    return validated.withColumn("parsed_value", record).select(
        *ENVELOPE_COLUMNS,
        "schema_id",
        "parsed_value",
        when(is_invalid, coalesce("reason", lit("bad_payload"))).alias("reason"),
        when(is_invalid, col("frame")).alias("frame"),
    )


def latest_struct_type(registry: Registry) -> StructType:
    """Return the latest schema in ``ORDER_TYPE`` field order, adding a raw field after each former string field."""
    latest_fields = registry.version().fields if registry.versions else ORDER_TYPE
    field_order = ORDER_TYPE.names
    string_field_names = {
        field.name
        for version in registry.versions
        for field in version.fields
        if _is_text(field)
    }
    fields = []
    for field in sorted(
        latest_fields,
        key=lambda field: (
            field_order.index(field.name)
            if field.name in field_order
            else len(field_order)
        ),
    ):
        fields.append(field)
        if field.name in string_field_names and not _is_text(field):
            fields.append(StructField(RAW_PREFIX + field.name, StringType()))
    return StructType(fields)


def decode_as_newest(frames: DataFrame, registry: Registry) -> DataFrame:
    """Like ``decode_frames``, but convert every record to ``latest_struct_type``. Type mismatches never reject a frame.

    All versions are decoded in one pass. Fields whose type differs between versions are read losslessly as strings.
    """
    merged_schema = registry.record_type(StructType(), lambda old, new: StringType())
    target_schema = latest_struct_type(registry)
    decoded = col("parsed_value")
    upgraded = lit(None)
    for version in registry.versions:
        source_schema = StructType(
            [
                (
                    field
                    if _is_text(merged_schema[field.name])
                    else merged_schema[field.name]
                )
                for field in version.fields
            ]
        )
        values = {
            field.name: decoded[field.name].cast(field.dataType)
            for field in source_schema
        }
        matches_version = decoded.isNotNull() & (col("schema_id") == version.schema_id)
        upgraded = when(
            matches_version,
            struct(*conform_to_schema(values, source_schema, target_schema)),
        ).otherwise(upgraded)
    return decode_frames(frames, registry, merged_schema).withColumn(
        "parsed_value", upgraded.cast(target_schema)
    )


def _is_text(field: StructField) -> bool:
    return isinstance(field.dataType, StringType)
