"""Test ingestion into a single order table as field types evolve. The edge-case IDs and dates are synthetic."""

from __future__ import annotations

import json
import re
from contextlib import suppress
from datetime import UTC, datetime

from tests.avro_writer import encode, frame, build_order_schema, encode_varint
from tests.compare import decode_with_java_avro, collect_rows
from tests.shops import append_rows, make_frame_row, make_order, write_shop
from tillhouse.domain import KAFKA_POSITION_COLUMNS
from tillhouse.sources.streams import Pace
from tillhouse.streaming.ingest import ingest_across_type_changes

DEFAULTS = {"message": "", "sales_channel": "web", "delivery_speed": "standard"}


def milliseconds(text: str) -> int | None:
    with suppress(ValueError):
        timestamp = datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        return (
            1000 * int(timestamp.replace(tzinfo=UTC).timestamp())
            if str(timestamp) == text
            else None
        )


def plain_number(text: str) -> int | None:
    return int(text) if re.fullmatch("[0-9]{1,18}", text) else None


def in_newest_schema(value: dict) -> dict:
    upgraded = DEFAULTS | value
    for name, convert in (("order_date", milliseconds), ("customer_id", plain_number)):
        upgraded[name] = (
            convert(value[name]) if isinstance(value[name], str) else value[name]
        )
        upgraded[f"raw_{name}"] = value[name] if upgraded[name] is None else None
    return upgraded


def index_orders_by_position(df) -> dict[tuple, dict]:
    rows = collect_rows(df.drop("schema_id"))
    orders_by_position = {
        tuple(row.pop(name) for name in KAFKA_POSITION_COLUMNS): row for row in rows
    }
    assert len(orders_by_position) == len(rows)
    return orders_by_position


def test_sample_rollout_matches_java_avro_decoder(spark, data_dir):
    folder = data_dir / "sf0.01"
    decoded = decode_with_java_avro(
        spark,
        folder / "rollout_frames.parquet",
        folder / "schema_registrations.parquet",
    )

    orders_df = ingest_across_type_changes(spark, str(folder))

    assert index_orders_by_position(orders_df) == {
        position: in_newest_schema(order)
        for position, order in decoded.items()
        if order
    }
    assert orders_df.columns[4:9] == [
        "order_id",
        "order_date",
        "raw_order_date",
        "customer_id",
        "raw_customer_id",
    ]
    assert orders_df.columns[-3:] == list(DEFAULTS)


def test_existing_rows_and_pending_frames_adopt_late_registered_schema(
    spark, stops, tmp_path
):
    tagged_schema = build_order_schema(3)
    retyped_schema = build_order_schema(3)
    tagged_schema["fields"].append(
        {"name": "tags", "type": {"type": "map", "values": "long"}, "default": {}}
    )
    retyped_schema["fields"].append(
        {"name": "delivery_speed", "type": "string", "default": "standard"}
    )
    fields = {field["name"]: field for field in retyped_schema["fields"]}
    fields["order_date"]["type"] = fields["customer_id"]["type"] = ["null", "long"]
    fields["order_items"]["type"][1]["items"]["fields"][1]["type"] = "double"

    customer_ids = ["007", "", " 1", "-1", "1e3", "١", "9" * 18, "9" * 19, "1\n"]
    old_orders = [
        make_order(customer_id=customer_id) for customer_id in customer_ids
    ] + [make_order(order_date=text) for text in ("", "17")]
    items = [{"product_id": "P001", "quantity": 2.5}]
    new_order = make_order(
        order_date=-5,
        customer_id=-1,
        order_items=items,
        sales_channel="app",
        delivery_speed="express",
    )
    frames = [
        make_frame_row(frame(2, encode(build_order_schema(2), order)))
        for order in old_orders
    ]
    frames += [
        make_frame_row(frame(6, encode(retyped_schema, new_order))),
        make_frame_row(frame(6, b"")),
    ]
    registrations = [(2, 2, json.dumps(build_order_schema(2)))]
    shop = write_shop(
        tmp_path / "shop", rollout_frames=frames, schema_registrations=registrations
    )

    def run_job():
        return ingest_across_type_changes(
            spark, shop, work_dir=str(tmp_path / "lake"), pace=Pace(files_per_batch=1)
        )

    assert [
        order for _, order in sorted(index_orders_by_position(run_job()).items())
    ] == old_orders

    max_quantity_order = make_order(
        order_items=[{"product_id": None, "quantity": 2**63 - 1}], sales_channel="app"
    )
    tagged_payload = (
        encode(build_order_schema(3), max_quantity_order)
        + encode_varint(1)
        + encode("string", "gift")
        + encode_varint(1)
        + encode_varint(0)
    )
    append_rows(
        shop,
        "schema_registrations",
        [(4, 4, json.dumps(tagged_schema)), (6, 6, json.dumps(retyped_schema))],
    )
    append_rows(
        shop, "rollout_frames", [*frames, make_frame_row(frame(4, tagged_payload))]
    )
    stored_orders = index_orders_by_position(
        stops.run_through(run_job, tmp_path / "lake")
    )

    rounded_order = max_quantity_order | {
        "order_items": [{"product_id": None, "quantity": 2.0**63}]
    }
    assert [order for _, order in sorted(stored_orders.items())] == list(
        map(in_newest_schema, [*old_orders, new_order, rounded_order])
    )
