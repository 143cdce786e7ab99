"""Schema evolution: merge schema versions into a common type and convert values between them."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, struct, transform, unix_millis, when
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from tillhouse.functions.times import parse_order_time

# Field metadata key for the JSON-compatible default applied to records written without the field.
DEFAULT_METADATA_KEY = "default_value"

# Prefix of the companion column that preserves, as strings, values that failed to convert to a field's new type.
RAW_PREFIX = "raw_"

# Type promotions that Spark's Parquet reader applies to old files automatically, each from narrowest to widest.
_READER_PROMOTIONS = (
    (ByteType(), ShortType(), IntegerType(), LongType()),
    (ByteType(), ShortType(), IntegerType(), DoubleType()),
    (FloatType(), DoubleType()),
)
_NUMERIC_TYPES = {data_type for chain in _READER_PROMOTIONS for data_type in chain}

# Matches digit-only strings that are guaranteed to fit in a 64-bit integer.
_UNSIGNED_INTEGER_PATTERN = r"^[0-9]{1,18}\z"

# Chooses the merged type when a field changes between two atomic types and neither widens to the other.
TypeConflictResolver = Callable[[DataType, DataType], DataType]


class IncompatibleSchemaError(ValueError):
    """Raised when a field changes to a type that cannot represent its existing values."""


def merge_types(
    old: DataType,
    new: DataType,
    path: str = "record",
    resolver: TypeConflictResolver | None = None,
) -> DataType:
    """Merge two types by matching fields by name, appending new fields and widening numeric types."""
    if isinstance(old, StructType) and isinstance(new, StructType):
        fields = {field.name: field for field in old}
        for field in new:
            existing = fields.get(field.name, field)
            merged_type = merge_types(
                existing.dataType, field.dataType, f"{path}.{field.name}", resolver
            )
            metadata = {
                key: value
                for key, value in (existing.metadata | field.metadata).items()
                if key == DEFAULT_METADATA_KEY
            }
            fields[field.name] = StructField(field.name, merged_type, metadata=metadata)
        return StructType(list(fields.values()))
    if isinstance(old, ArrayType) and isinstance(new, ArrayType):
        return ArrayType(merge_types(old.elementType, new.elementType, path, resolver))
    if isinstance(old, MapType) and isinstance(new, MapType):
        return MapType(
            merge_types(old.keyType, new.keyType, path),
            merge_types(old.valueType, new.valueType, path),
        )
    if old == new:
        return old
    if old in _NUMERIC_TYPES and new in _NUMERIC_TYPES:
        return (
            new
            if is_read_compatible(old, new)
            else old if is_read_compatible(new, old) else DoubleType()
        )
    if resolver and isinstance(old, AtomicType) and isinstance(new, AtomicType):
        return resolver(old, new)
    raise IncompatibleSchemaError(
        f"{path} cannot change from {old.simpleString()} to {new.simpleString()}"
    )


def is_read_compatible(source: DataType, target: DataType) -> bool:
    """Check whether Parquet files written as ``source`` can be read as ``target`` without ``conform_to_schema``."""
    if isinstance(source, StructType) and isinstance(target, StructType):
        return all(
            (
                is_read_compatible(source[field.name].dataType, field.dataType)
                if field.name in source.names
                else DEFAULT_METADATA_KEY not in field.metadata
            )
            for field in target
        )
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        return is_read_compatible(source.elementType, target.elementType)
    return source == target or any(
        target in chain[chain.index(source) :]
        for chain in _READER_PROMOTIONS
        if source in chain
    )


def conform_to_schema(
    columns: Mapping[str, Column], source: StructType, target: StructType
) -> list[Column]:
    """Convert ``columns`` from the ``source`` schema to the ``target`` schema.

    Missing fields use their defaults. Values that fail to convert become null, and are preserved as strings in
    the field's raw column if the target schema has one.
    """

    def build_column(field: StructField) -> Column:
        if field.name in source.names:
            return _convert_value(
                columns[field.name],
                field.name,
                source[field.name].dataType,
                field.dataType,
            )
        base_name = field.name.removeprefix(RAW_PREFIX)
        if base_name in source.names and base_name in target.names:
            return when(
                build_column(target[base_name]).isNull(),
                columns[base_name].cast("string"),
            )
        return get_field_default(field)

    return [build_column(field).alias(field.name) for field in target]


def get_field_default(field: StructField) -> Column:
    """Return a field's default value, or null if it has none."""
    default = field.metadata.get(DEFAULT_METADATA_KEY)
    if not isinstance(default, list | dict):
        return lit(default).cast(field.dataType)
    return from_json(lit(json.dumps(default)), field.dataType)


def _convert_value(
    value: Column, name: str, source: DataType, target: DataType
) -> Column:
    if source == target:
        return value
    if isinstance(target, StructType):
        return when(
            value.isNotNull(),
            struct(
                *conform_to_schema(
                    {child: value[child] for child in source.names}, source, target
                )
            ),
        )
    if isinstance(target, ArrayType):
        return transform(
            value,
            lambda item: _convert_value(
                item, name, source.elementType, target.elementType
            ),
        )
    if isinstance(source, StringType) and isinstance(target, IntegralType):
        # A numeric order_date is in epoch milliseconds.
        value = (
            unix_millis(parse_order_time(value))
            if name == "order_date"
            else when(value.rlike(_UNSIGNED_INTEGER_PATTERN), value)
        )
    return value.try_cast(target)
