"""Test reading a shop's tables from external locations and with upstream naming conventions."""

from __future__ import annotations

import json

import pytest

from tests.avro_writer import build_order_schema
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.shops import (
    SCHEMA_IDS,
    make_frame_row,
    make_order,
    encode_order_frame,
    write_shop,
)
from tillhouse.domain import ORDER_FIELDS
from tillhouse.plans.dashboard.charts import customer_segments
from tillhouse.sources.folders import Folder
from tillhouse.sources.naming import standard_name
from tillhouse.sources.shop import Shop
from tillhouse.streaming.counters import live_order_counters
from tillhouse.streaming.ingest import ingest_orders_to_bronze

CAMEL_CASE_ORDER_SCHEMA = (
    "struct<orderId string, orderDate string, customerId string, shippingAddress string, totalAmount double, "
    "items array<struct<productId string, quantity int>>, paymentMethod string, paymentStatus string, "
    "orderStatus string, message string>"
)


def test_standard_name_normalizes_column_names():
    source_names = ["totalAmountUSD", "OrderDate", "items", "item_id", "key"]
    assert list(map(standard_name, source_names)) == [
        "total_amount_usd",
        "order_date",
        "order_items",
        "item_id",
        "key",
    ]


def test_camel_case_bronze_table_is_normalized_in_batch_and_streaming(
    spark, awkward_shop, tmp_path
):
    bronze_df = Shop(spark, awkward_shop).table("bronze_orders")
    source = {"bronze_orders": str(tmp_path / "bronze")}
    camel_case_df = bronze_df.withColumn(
        "parsed_value", bronze_df.parsed_value.cast(CAMEL_CASE_ORDER_SCHEMA)
    )
    column_names = (
        "batch_id",
        "topic",
        "partition",
        "offset",
        "timestamp",
        "timestampType",
        "key",
        "parsedValue",
    )
    camel_case_df.toDF(*column_names).write.parquet(source["bronze_orders"])

    assert_same_rows(Shop(spark, source).records(), Shop(spark, awkward_shop).records())
    assert_matches_sql(
        live_order_counters(spark, source), live_order_counters, awkward_shop
    )


def test_camel_case_avro_fields_map_to_standard_fields(spark, tmp_path):
    schema = json.dumps(build_order_schema(2))
    for standard_field, source_field in {
        "order_id": "orderId",
        "order_items": "items",
        "product_id": "productId",
    }.items():
        schema = schema.replace(standard_field, source_field)
    registry = [(SCHEMA_IDS[2], 1, schema)]
    shop = write_shop(
        tmp_path,
        order_frames=[make_frame_row(encode_order_frame(make_order()))],
        schema_versions=registry,
    )
    assert collect_rows(ingest_orders_to_bronze(spark, shop).select(*ORDER_FIELDS)) == [
        make_order()
    ]


def test_reads_source_table_from_catalog(spark, awkward_shop):
    spark.catalog.createTable("catalog_bronze", f"{awkward_shop}/bronze_orders.parquet")
    for job in (customer_segments, live_order_counters):
        assert_matches_sql(
            job(spark, {"bronze_orders": "table:catalog_bronze"}), job, awkward_shop
        )


def test_streaming_job_rejects_batch_dataframe(spark, awkward_shop):
    with pytest.raises(ValueError, match="streaming DataFrame"):
        live_order_counters(
            spark, {"bronze_orders": Shop(spark, awkward_shop).table("bronze_orders")}
        )


def test_folder_listing_handles_special_characters(spark, tmp_path):
    folder = tmp_path / "a, {b}"
    names = ["load_id=1", "x y,z", "ü}"]
    folder.mkdir()
    assert Folder(spark, str(folder)).names() == []
    for name in names:
        (folder / name).mkdir()
    assert Folder(spark, f"{folder}/").names() == names
