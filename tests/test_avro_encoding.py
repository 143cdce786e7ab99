"""Tests for encoding orders as Avro frames."""

from __future__ import annotations

import math

import pytest
from tests.compare import assert_same_rows, fetch_sql_rows, collect_rows
from tests.shops import make_order, encode_order_frame, record, write_shop
from tillhouse.domain import ORDER_FIELDS
from tillhouse.functions.avro_encoding import encode
from tillhouse.plans.etl.republish import encode_orders_as_frames
from tillhouse.sources.shop import table_paths
from tillhouse.sources.streams import to_kafka_records
from tillhouse.streaming.ingest import ingest_orders_to_bronze

BASE_RECORD = {
    "flag": False,
    "small": 0,
    "large": 0,
    "single": 0.0,
    "amount": None,
    "text": None,
    "raw": b"",
    "colour": "RED",
    "rows": [],
}
EDGE_CASE_VALUES = {
    "flag": [True],
    "small": [-(2**31), 2**31 - 1],
    "large": [
        boundary
        for bits in range(63)
        for boundary in (2**bits, -(2**bits) - 1, 2 * 2**bits - 1, -2 * 2**bits)
    ],
    "single": [-1.5, math.inf],
    "amount": [0.1, -0.0, 5e-324, -math.inf, math.nan],
    "text": ["", "ü\U0001f600", "x" * 63, "x" * 64, "x" * 20_000],
    "raw": [bytes(range(256))],
    "colour": ["BLUE"],
    "rows": [[None, {"cells": []}, {"cells": list(range(-100, 100))}]],
}


@pytest.mark.parametrize("shop_name", ["awkward", "sf0.01"])
def test_encoded_orders_round_trip_through_ingestion(
    spark, awkward_shop, data_dir, tmp_path, shop_name
):
    shop_dir = awkward_shop if shop_name == "awkward" else str(data_dir / shop_name)
    encode_orders_as_frames(spark, shop_dir).write.parquet(str(tmp_path / "frames"))

    bronze_df = ingest_orders_to_bronze(
        spark,
        table_paths(shop_dir) | {"order_frames": str(tmp_path / "frames")},
        strict=True,
    )

    current_orders = fetch_sql_rows(
        f"SELECT {', '.join(ORDER_FIELDS)} FROM current_orders", shop_dir
    )
    expected = [dict(zip(ORDER_FIELDS, row)) for row in current_orders]
    for order in expected:
        order["message"] = order["message"] or ""
        order["order_items"] = order["order_items"] and [
            item or {"product_id": None, "quantity": None}
            for item in order["order_items"]
        ]
    assert_same_rows(bronze_df.select(*ORDER_FIELDS), expected)


def test_orders_incompatible_with_older_schema_get_null_frames_and_are_not_published(
    spark, tmp_path
):
    shop_dir = write_shop(
        tmp_path,
        bronze_orders=[
            record(make_order("fits")),
            record(make_order("anonymous", customer_id=None)),
        ],
    )

    frames_df = encode_orders_as_frames(spark, shop_dir, version_no=1)

    expected_frame = encode_order_frame(make_order("fits"), 1)
    assert {row["record_key"]: row["frame"] for row in collect_rows(frames_df)} == {
        b"fits": expected_frame,
        b"anonymous": None,
    }
    assert collect_rows(to_kafka_records(frames_df)) == [
        {"key": b"fits", "value": expected_frame}
    ]
    with pytest.raises(LookupError, match="version 9"):
        encode_orders_as_frames(spark, shop_dir, version_no=9)
