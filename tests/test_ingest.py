"""Tests for ingestion and other jobs that decode frames. The malformed frames are synthetic test data."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.avro_writer import (
    encode,
    frame,
    build_order_schema,
    build_record_schema,
    encode_varint,
)
from tests.compare import assert_same_rows, decode_with_java_avro, collect_rows
from tests.shops import (
    SCHEMA_IDS,
    append_rows,
    timestamp_at,
    make_frame_row,
    make_order,
    encode_order_frame,
    record,
    write_shop,
)
from tillhouse.domain import ORDER_FIELDS, KAFKA_POSITION_COLUMNS
from tillhouse.plans.etl.schema_evolution import (
    forward_compatibility_check,
    upgrade_orders_to_latest_schema,
)
from tillhouse.plans.etl.workflow import topic_to_fraud_alerts
from tillhouse.sources.shop import FIXED_SCHEMAS
from tillhouse.sources.streams import Pace, from_kafka_records, kafka_options
from tillhouse.streaming.counters import live_order_counters
from tillhouse.streaming.dedup import stream_dedup_orders
from tillhouse.streaming.ingest import (
    ingest_orders_to_bronze,
    quarantine_bad_frames,
    recover_quarantined_frames,
)

DECODED_FIELDS = (*ORDER_FIELDS, "sales_channel")
LONG_QUANTITY_ITEMS = [
    {"product_id": None, "quantity": 2**40},
    {"product_id": "P001", "quantity": None},
]

VERSIONED_ORDERS = [
    (1, make_order("first", lines=0, message=None, sales_channel=None)),
    (
        2,
        make_order(
            "second", lines=200, message="zwei\nZeilen ✓" * 2000, sales_channel=None
        ),
    ),
    (2, make_order("second", sales_channel=None)),
    (3, make_order("wide", order_items=LONG_QUANTITY_ITEMS, sales_channel="app")),
    (3, dict.fromkeys(ORDER_FIELDS) | {"message": "", "sales_channel": "web"}),
]
MALFORMED_FRAMES = [
    ("null_frame", None),
    ("too_short", b""),
    ("too_short", b"\x01\x00\x00\x00"),
    ("bad_marker", b"\x01" + frame(999, b"")[1:]),
    ("unknown_schema", frame(2**32 - 1, b"")),
    ("bad_payload", frame(SCHEMA_IDS[1], b"")),
    ("bad_payload", encode_order_frame(make_order())[:-1]),
    ("bad_payload", frame(SCHEMA_IDS[3], encode_varint(5) * 40)),
]


@pytest.fixture
def topic(tmp_path) -> str:
    """Write valid and malformed frames, starting at offset 0, to three files that each include redeliveries."""
    frames = [
        encode_order_frame(order, version_no) + b"tail"
        for version_no, order in VERSIONED_ORDERS
    ] + [data for _, data in MALFORMED_FRAMES]
    rows = [
        make_frame_row(data, timestamp_at(days=offset % 3), offset=offset)
        for offset, data in enumerate(frames)
    ]
    folder = write_shop(tmp_path / "shop", order_frames=rows[::2] * 2)
    append_rows(folder, "order_frames", rows[3:9])
    append_rows(folder, "order_frames", rows[::-1])
    return folder


def test_ingests_each_offset_exactly_once_across_restarts_and_redeliveries(
    spark, topic, stops, tmp_path
):
    options = {"work_dir": str(tmp_path / "lake"), "pace": Pace(files_per_batch=1)}
    bronze = stops.run_through(
        lambda: ingest_orders_to_bronze(spark, topic, **options), tmp_path / "lake"
    )

    bronze_rows = collect_rows(bronze.orderBy("kafka_offset"))
    assert [{name: row[name] for name in DECODED_FIELDS} for row in bronze_rows] == [
        order for _, order in VERSIONED_ORDERS
    ]
    assert [row["schema_id"] for row in bronze_rows] == [
        SCHEMA_IDS[version_no] for version_no, _ in VERSIONED_ORDERS
    ]
    assert {row["record_key"] for row in bronze_rows} == {"clé"}
    assert len({row["batch_id"] for row in bronze_rows}) == len(
        {(row["batch_id"], row["schema_id"]) for row in bronze_rows}
    )

    quarantined = collect_rows(
        quarantine_bad_frames(spark, topic, **options).orderBy("kafka_offset")
    )
    assert [(row["reason"], row["frame"]) for row in quarantined] == MALFORMED_FRAMES


def test_strict_mode_fails_before_writing_and_permissive_rerun_succeeds(
    spark, topic, tmp_path
):
    with pytest.raises(StreamingQueryException, match="cannot decode"):
        ingest_orders_to_bronze(
            spark, topic, work_dir=str(tmp_path / "lake"), strict=True
        )
    assert not list((tmp_path / "lake").rglob("*.parquet"))
    assert ingest_orders_to_bronze(
        spark, topic, work_dir=str(tmp_path / "lake")
    ).count() == len(VERSIONED_ORDERS)


def test_new_schema_field_propagates_to_bronze_silver_and_gold(spark, tmp_path):
    shop = write_shop(
        tmp_path / "shop",
        order_frames=[make_frame_row(encode_order_frame(make_order("old"), 1))],
    )
    lake = tmp_path / "lake"
    topic_to_fraud_alerts(spark, shop, work_dir=str(lake))

    schema = build_order_schema(3)
    schema["fields"].append({"name": "gift_wrap", "type": "boolean", "default": False})
    append_rows(shop, "schema_versions", [(14, 4, json.dumps(schema))])
    payload = encode(schema, make_order("new", sales_channel="app", gift_wrap=True))
    append_rows(shop, "order_frames", [make_frame_row(frame(14, payload))])
    topic_to_fraud_alerts(spark, shop, work_dir=str(lake))

    bronze = ingest_orders_to_bronze(spark, shop, work_dir=str(lake))
    gold = spark.read.option("mergeSchema", True).parquet(str(lake / "gold"))
    for table in (bronze, gold):
        assert dict(table.select("order_id", "gift_wrap").collect()) == {
            "old": None,
            "new": True,
        }


def test_field_type_change_casts_value_or_quarantines_frame(spark, tmp_path):
    schema = build_order_schema(2)
    fields = {field["name"]: field for field in schema["fields"]}
    fields["total_amount"]["type"], fields["customer_id"]["type"] = "string", "long"
    fields["order_items"]["type"]["items"]["fields"][1]["type"] = "double"

    def encode_evolved_frame(total: str, quantity: float) -> bytes:
        items = [{"product_id": "P001", "quantity": quantity}]
        return frame(
            14,
            encode(
                schema, make_order(total_amount=total, customer_id=1, order_items=items)
            ),
        )

    shop = write_shop(
        tmp_path / "shop",
        order_frames=[make_frame_row(encode_order_frame(make_order()))],
    )
    options = {"work_dir": str(tmp_path / "lake")}
    topic_to_fraud_alerts(spark, shop, **options)
    append_rows(shop, "schema_versions", [(14, 4, json.dumps(schema))])
    append_rows(
        shop,
        "order_frames",
        [
            make_frame_row(encode_evolved_frame(*values))
            for values in [("ten", 1), ("10", 2.5), ("1e1", 3)]
        ],
    )
    topic_to_fraud_alerts(spark, shop, lake_namespace="widened_test", **options)

    bronze = ingest_orders_to_bronze(spark, shop, **options).selectExpr(
        "*", "inline(order_items)"
    )
    for table in (bronze, spark.table("widened_test.gold")):
        rows = table.select("customer_id", "total_amount", "quantity").collect()
        assert sorted(rows) == [("1", 10.0, quantity) for quantity in (1.0, 2.5, 3.0)]
    assert [
        row["frame"]
        for row in collect_rows(quarantine_bad_frames(spark, shop, **options))
    ] == [encode_evolved_frame("ten", 1)]


def test_new_stream_reads_batches_from_before_and_after_type_widening(spark, tmp_path):
    widened_schema = build_order_schema(2)
    fields = {field["name"]: field for field in widened_schema["fields"]}
    fields["order_items"]["type"]["items"]["fields"][1]["type"] = "double"

    def make_widened_frame_row(order_id: str, quantity: float) -> dict:
        items = [{"product_id": "P001", "quantity": quantity}]
        return make_frame_row(
            frame(14, encode(widened_schema, make_order(order_id, order_items=items)))
        )

    shop = write_shop(
        tmp_path / "shop",
        order_frames=[make_frame_row(encode_order_frame(make_order("old")))],
    )
    lake = tmp_path / "lake"
    ingest_orders_to_bronze(spark, shop, work_dir=str(lake))
    append_rows(shop, "schema_versions", [(14, 4, json.dumps(widened_schema))])

    expected = [("old", 1.0)]
    for order_values in (("new", 2.5), ("newer", 0.5)):
        append_rows(shop, "order_frames", [make_widened_frame_row(*order_values)])
        ingest_orders_to_bronze(spark, shop, work_dir=str(lake))
        deduplicated = stream_dedup_orders(
            spark, {"bronze_orders": f"widened:{lake / 'bronze'}"}, work_dir=str(lake)
        )
        expected.append(order_values)
        assert sorted(
            deduplicated.selectExpr("order_id", "order_items[0].quantity").collect()
        ) == sorted(expected)


def test_old_redelivery_does_not_scan_intervening_date_partitions(spark, tmp_path):
    oldest_row, middle_row, newest_row = (
        make_frame_row(
            encode_order_frame(make_order(f"day {day}")),
            datetime(2024, 4, day, tzinfo=UTC),
        )
        for day in (1, 2, 3)
    )
    shop = write_shop(tmp_path / "shop", order_frames=[oldest_row])
    lake = tmp_path / "lake"
    for frames in ([middle_row], [middle_row], [oldest_row, newest_row]):
        ingest_orders_to_bronze(spark, shop, work_dir=str(lake))
        append_rows(shop, "order_frames", frames)

    # Temporarily corrupt the middle partition's file so that the run fails if it is read.
    (pruned_file,) = lake.glob("bronze/*/arrival_day=2024-04-02/*.parquet")
    original_bytes = pruned_file.read_bytes()
    pruned_file.write_bytes(bytes(len(original_bytes)))
    bronze = ingest_orders_to_bronze(spark, shop, work_dir=str(lake))
    pruned_file.write_bytes(original_bytes)
    assert sorted(bronze.select("order_id").collect()) == [
        ("day 1",),
        ("day 2",),
        ("day 3",),
    ]


@pytest.mark.parametrize(
    "unsupported", [["string", "long"], {"type": "fixed", "name": "Hash", "size": 4}]
)
def test_unsupported_schema_affects_only_its_own_frames(spark, tmp_path, unsupported):
    shop = write_shop(
        tmp_path / "shop",
        order_frames=[
            make_frame_row(encode_order_frame(make_order())),
            make_frame_row(frame(14, b"\0\0")),
        ],
    )
    append_rows(
        shop,
        "schema_versions",
        [
            (14, 4, json.dumps(build_record_schema("Order", odd=unsupported))),
            (15, 5, "{"),
        ],
    )

    assert ingest_orders_to_bronze(spark, shop, work_dir=str(tmp_path)).count() == 1
    assert (
        quarantine_bad_frames(spark, shop, work_dir=str(tmp_path)).first().reason
        == "unknown_schema"
    )


def test_quarantined_frames_are_recovered_once_after_schema_registration(
    spark, stops, tmp_path
):
    early_order = make_order("early", lines=7, sales_channel="app")
    complete_frame = frame(14, encode(build_order_schema(3), early_order))
    frames = [
        make_frame_row(data)
        for data in (
            complete_frame,
            complete_frame[:-3],
            frame(15, b""),
            encode_order_frame(make_order(customer_id="2")),
        )
    ]
    shop = write_shop(tmp_path / "shop", order_frames=frames)
    options = {"work_dir": str(tmp_path / "lake")}
    assert topic_to_fraud_alerts(spark, shop, **options).isEmpty()
    assert recover_quarantined_frames(spark, shop, **options).isEmpty()

    append_rows(shop, "schema_versions", [(14, 4, json.dumps(build_order_schema(3)))])
    append_rows(shop, "order_frames", frames)
    recovered = stops.run_through(
        lambda: recover_quarantined_frames(spark, shop, **options), tmp_path / "lake"
    )

    assert collect_rows(recovered.select(*DECODED_FIELDS)) == [early_order]
    assert ingest_orders_to_bronze(spark, shop, **options).count() == 2
    assert {
        row["frame"]
        for row in collect_rows(quarantine_bad_frames(spark, shop, **options))
    } == {complete_frame[:-3], frame(15, b"")}
    assert topic_to_fraud_alerts(spark, shop, **options).select(
        "customer_id", "line_count"
    ).collect() == [("1", 7)]


def test_bronze_table_works_as_streaming_source(spark, topic, tmp_path):
    ingest_orders_to_bronze(spark, topic, work_dir=str(tmp_path / "lake"))
    counters = live_order_counters(
        spark, {"bronze_orders": str(tmp_path / "lake" / "bronze")}
    )
    assert {row.counter_name: row.counter_value for row in counters.collect()} == {
        "high_value_orders": 0,
        "missing_customer": 1,
        "items_per_customer": 203,
    }


def test_decoded_sample_frames_match_java_avro(spark, data_dir):
    folder = data_dir / "sf0.01"
    decoded = decode_with_java_avro(
        spark, folder / "order_frames.parquet", folder / "schema_versions.parquet"
    )
    positions = decoded.keys()
    expected = {
        position: dict.fromkeys(DECODED_FIELDS) | order
        for position, order in decoded.items()
        if order
    }

    bronze_rows = collect_rows(ingest_orders_to_bronze(spark, str(folder)))
    assert len(bronze_rows) == len(expected)
    assert {
        tuple(map(row.get, KAFKA_POSITION_COLUMNS)): {
            name: row[name] for name in DECODED_FIELDS
        }
        for row in bronze_rows
    } == expected
    quarantined = (
        quarantine_bad_frames(spark, str(folder))
        .select(*KAFKA_POSITION_COLUMNS)
        .collect()
    )
    assert Counter(map(tuple, quarantined)) == Counter(positions - expected.keys())


def test_workflow_flags_bursts_and_alerts_once_per_gold_snapshot(spark, tmp_path):
    orders = [
        make_order(
            "a",
            timestamp_at(minutes=1),
            lines=3,
            total_amount=2.0,
            payment_method="BITCOIN",
        ),
        make_order(
            "b", timestamp_at(minutes=59), lines=3, shipping_address="Not asked"
        ),
        make_order("c", timestamp_at(minutes=60), lines=6),
        make_order("undated", lines=9, order_date="n/a"),
    ]
    shop = write_shop(
        tmp_path / "shop",
        order_frames=[make_frame_row(encode_order_frame(order)) for order in orders] * 2
        + [make_frame_row(None)],
        geocoder_replies=[("1 Elm Way", "Northam, 11111, Alderland")],
    )

    def run_workflow() -> tuple[list[tuple], int]:
        flagged = topic_to_fraud_alerts(
            spark, shop, work_dir=str(tmp_path / "lake"), namespace="workflow_test"
        )
        assert_same_rows(spark.table("workflow_test.gold_fraud_bursts"), flagged)
        alerts = spark.read.parquet(str(tmp_path / "lake" / "workflow_alerts"))
        return [tuple(row.values()) for row in collect_rows(flagged)], alerts.count()

    assert run_workflow() == ([], 0)
    append_rows(
        shop,
        "order_frames",
        [
            make_frame_row(
                encode_order_frame(
                    make_order("d", timestamp_at(minutes=30), shipping_address=None), 3
                )
            )
        ],
    )
    assert (
        run_workflow() == run_workflow() == ([("1", timestamp_at(), 7, 60000.0, 2)], 1)
    )


def test_upgrade_fills_defaults_and_preserves_other_values(spark, topic):
    retained_order = make_order(
        "kept", order_items=[None, {"product_id": "P002", "quantity": 2}], message=None
    )
    duplicates = [
        record(make_order("replay"), batch_id="b", offset=0),
        record(retained_order, batch_id="a", offset=0),
    ]
    append_rows(topic, "bronze_orders", [*duplicates, record(None, offset=1)])

    upgraded = upgrade_orders_to_latest_schema(spark, topic)

    assert (
        dict(upgraded.dtypes)["order_items"]
        == "array<struct<product_id:string,quantity:bigint>>"
    )
    by_origin = defaultdict(list)
    for row in collect_rows(upgraded.orderBy("kafka_offset")):
        by_origin[row["origin"]].append({name: row[name] for name in DECODED_FIELDS})

    def fill_defaults(order: dict) -> dict:
        return order | {
            "message": order["message"] or "",
            "sales_channel": order.get("sales_channel") or "web",
        }

    assert by_origin["bronze"] == [
        fill_defaults(retained_order),
        fill_defaults(dict.fromkeys(ORDER_FIELDS)),
    ]
    assert by_origin["frame"] == [fill_defaults(order) for _, order in VERSIONED_ORDERS]


def test_upgrade_uses_defaults_from_latest_schema(spark, topic):
    schema = build_order_schema(3)
    schema["fields"].append({"name": "currency", "type": "string", "default": "USD"})
    append_rows(topic, "schema_versions", [(14, 4, json.dumps(schema))])
    assert {
        row.currency for row in upgrade_orders_to_latest_schema(spark, topic).collect()
    } == {"USD"}


def test_forward_compatibility_counts_rejected_and_lossy_records(spark, tmp_path):
    def make_items(quantity: int | None) -> list[dict]:
        return [
            {"product_id": "P001", "quantity": 1},
            {"product_id": "P001", "quantity": quantity},
        ]

    v3_orders = [
        make_order(order_items=make_items(2**31 - 1)),
        make_order(order_items=make_items(-(2**31))),
        make_order(message="lost by version 1"),
        make_order(sales_channel="lost by both"),
        make_order(order_items=make_items(2**31)),
        make_order(order_items=make_items(None)),
        make_order(order_items=None),
        make_order(customer_id=None, message="unreadable, so not lossy"),
    ]
    frames = [encode_order_frame(order, 3) for order in v3_orders]
    frames += [
        encode_order_frame(make_order()),
        encode_order_frame(make_order(message="note")),
        encode_order_frame(make_order(), 1),
        frames[0][:-2],
    ]
    shop = write_shop(
        tmp_path, order_frames=[make_frame_row(data) for data in frames] * 2
    )

    assert sorted(forward_compatibility_check(spark, shop).collect()) == [
        (SCHEMA_IDS[2], SCHEMA_IDS[1], 2, 0, 1),
        (SCHEMA_IDS[3], SCHEMA_IDS[1], 8, 4, 2),
        (SCHEMA_IDS[3], SCHEMA_IDS[2], 8, 4, 1),
    ]


def test_kafka_records_map_to_frames_table_schema(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    frames = spark.createDataFrame([], FIXED_SCHEMAS["order_frames"])
    assert (
        from_kafka_records(spark.createDataFrame([], kafka_schema)).dtypes
        == frames.dtypes
    )
    assert kafka_options("broker:9092", "orders", {"startingOffsets": "earliest"}) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "orders",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }
