"""Avro binary encoding as a column expression that runs in the JVM without extra packages.

Intermediate values are hex strings because Spark has more built-in functions for strings than for binary data.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_size,
    call_function,
    coalesce,
    concat,
    length,
    lit,
    lpad,
    nullifzero,
    octet_length,
    reflect,
    regexp_replace,
    right,
    sequence,
    shiftleft,
    shiftright,
    transform,
    unhex,
    when,
)

from tillhouse.functions.avro import AvroType

# Per type: the Java class and method that return the IEEE 754 bits, and the width in bytes.
_FLOAT_BIT_CONVERTERS = {
    "float": ("java.lang.Float", "floatToIntBits", 4),
    "double": ("java.lang.Double", "doubleToLongBits", 8),
}

# Sentinel for an array element that cannot be encoded. It is invalid hex, so the whole result becomes null.
_INVALID_HEX = "??"


def encode(value: Column, avro_type: AvroType) -> Column:
    """Encode a value as Avro binary, or return null if it does not fit the schema. Null fields use their defaults."""
    return unhex(_encode_value(value, avro_type))


def _encode_value(value: Column, avro_type: AvroType) -> Column:
    if avro_type.null_branch is not None:
        null_branch, value_branch = (
            ("02", "00") if avro_type.null_branch else ("00", "02")
        )
        non_null_hex = concat(
            lit(value_branch),
            _encode_value(value, replace(avro_type, null_branch=None)),
        )
        return when(value.isNull(), null_branch).otherwise(non_null_hex)
    match avro_type.kind:
        case "record":
            return concat(
                *(
                    _encode_value(_get_field_or_default(value, name, avro_type), child)
                    for name, child in avro_type.fields.items()
                )
            )
        case "array":
            items_hex = array_join(
                transform(value, lambda item: _encode_value(item, avro_type.items)),
                "",
                _INVALID_HEX,
            )
            count = array_size(value)
            return concat(
                _encode_varint(count), items_hex, when(count > 0, "00").otherwise("")
            )
        case "string" | "bytes":
            return concat(_encode_varint(octet_length(value)), F.hex(value))
        case "enum":
            return _encode_varint(
                nullifzero(array_position(lit(list(avro_type.symbols)), value)) - 1
            )
        case "int" | "long":
            return _encode_varint(value.try_cast(avro_type.kind))
        case "boolean":
            return _to_padded_hex(value.cast("int"), 1)
    return when(
        value.isNotNull(),
        _encode_little_endian(
            value.cast(avro_type.kind), *_FLOAT_BIT_CONVERTERS[avro_type.kind]
        ),
    )


def _get_field_or_default(record: Column, name: str, record_type: AvroType) -> Column:
    default = record_type.defaults.get(name)
    return (
        coalesce(record[name], lit(default))
        if isinstance(default, str | int | float)
        else record[name]
    )


def _encode_varint(value: Column) -> Column:
    """Encode a signed integer as a zigzag varint: seven data bits per byte, with the high bit marking continuation."""
    value = value.cast("long")
    zigzag = shiftleft(value, 1).bitwiseXOR(shiftright(value, 63))
    last_index = ((length(F.bin(zigzag)) - 1) / 7).cast("int")

    def encode_byte(index: Column) -> Column:
        bits = call_function("shiftrightunsigned", zigzag, 7 * index).bitwiseAND(0x7F)
        return _to_padded_hex(bits + when(index < last_index, 0x80).otherwise(0), 1)

    # Fast path: most lengths and quantities fit in one byte and skip the per-byte loop.
    multi_byte_hex = array_join(
        transform(sequence(lit(0), last_index), encode_byte), ""
    )
    return when(zigzag.between(0, 0x7F), _to_padded_hex(zigzag, 1)).otherwise(
        multi_byte_hex
    )


def _encode_little_endian(
    value: Column, java_class: str, method: str, num_bytes: int
) -> Column:
    bits = reflect(lit(java_class), lit(method), value).cast("long")
    reversed_groups = "".join(f"${group}" for group in range(num_bytes, 0, -1))
    return regexp_replace(
        right(_to_padded_hex(bits, 8), lit(2 * num_bytes)),
        "(..)" * num_bytes,
        reversed_groups,
    )


def _to_padded_hex(value: Column, num_bytes: int) -> Column:
    return lpad(F.hex(value), 2 * num_bytes, "0")
