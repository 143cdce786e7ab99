"""Encode Avro binary records and frames as a producer would."""

from __future__ import annotations

import struct
from typing import Any


def encode_varint(number: int) -> bytes:
    zigzag = (number << 1) ^ (number >> 63)
    encoded = bytearray()
    while zigzag > 0x7F:
        encoded.append(zigzag & 0x7F | 0x80)
        zigzag >>= 7
    return bytes([*encoded, zigzag])


def encode(schema: Any, value: Any) -> bytes:
    if isinstance(schema, list):
        branch_index = next(
            i
            for i, branch in enumerate(schema)
            if (branch == "null") == (value is None)
        )
        return encode_varint(branch_index) + encode(schema[branch_index], value)
    match schema["type"] if isinstance(schema, dict) else schema:
        case "record":
            return b"".join(
                encode(field["type"], value[field["name"]])
                for field in schema["fields"]
            )
        case "array":
            items = b"".join(encode(schema["items"], item) for item in value)
            return (
                encode_varint(len(value)) + items if value else b""
            ) + encode_varint(0)
        case "enum":
            return encode_varint(schema["symbols"].index(value))
        case "string":
            return encode("bytes", value.encode())
        case "bytes":
            return encode_varint(len(value)) + value
        case "int" | "long":
            return encode_varint(value)
        case "double":
            return struct.pack("<d", value)
        case "float":
            return struct.pack("<f", value)
        case "boolean":
            return bytes([value])
    return b""


def frame(schema_id: int, payload: bytes) -> bytes:
    return b"\x00" + schema_id.to_bytes(4, "big") + payload


def build_record_schema(
    name: str, defaults: dict | None = None, **field_types: Any
) -> dict:
    fields = [
        {"name": field_name, "type": field_type}
        for field_name, field_type in field_types.items()
    ]
    for field in fields:
        if field["name"] in (defaults or {}):
            field["default"] = defaults[field["name"]]
    return {"type": "record", "name": name, "fields": fields}


def build_order_schema(version: int) -> dict:
    """Build the Order schema. v2 adds ``message``; v3 allows nulls, widens ``quantity`` and adds a field mid-record."""

    def maybe_nullable(avro_type: Any) -> Any:
        return ["null", avro_type] if version >= 3 else avro_type

    item_schema = build_record_schema(
        "Item",
        product_id=maybe_nullable("string"),
        quantity=maybe_nullable("long" if version >= 3 else "int"),
    )
    return build_record_schema(
        "Order",
        {"message": "", "sales_channel": "web"},
        order_id=maybe_nullable("string"),
        order_date=maybe_nullable("string"),
        customer_id=maybe_nullable("string"),
        **({"sales_channel": "string"} if version >= 3 else {}),
        shipping_address=maybe_nullable("string"),
        total_amount=maybe_nullable("double"),
        order_items=maybe_nullable({"type": "array", "items": item_schema}),
        payment_method=maybe_nullable("string"),
        payment_status=maybe_nullable("string"),
        order_status=maybe_nullable("string"),
        **({"message": "string"} if version >= 2 else {}),
    )
