"""Tests for business threshold boundaries and analysis of the persisted gold table."""

from __future__ import annotations

import math

from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.shops import timestamp_at, make_order, record, write_shop
from tillhouse.plans.customers.histories import customer_segments_by_order
from tillhouse.plans.dashboard.analysis import analyze_current_orders, analyze_orders
from tillhouse.plans.dashboard.charts import customer_segments, top_countries_by_lines
from tillhouse.plans.etl.stages import refine_bronze_to_silver, run_etl_stages
from tillhouse.plans.fraud.bursts import detect_fraud_bursts
from tillhouse.streaming.counters import live_order_counters


def write_shop_with_orders(folder, orders: list[dict], **tables) -> str:
    return write_shop(folder, bronze_orders=list(map(record, orders)), **tables)


def test_fraud_burst_requires_seven_lines_in_one_clock_hour(spark, tmp_path):
    orders = [
        make_order("a", timestamp_at(), lines=6, customer_id="six"),
        make_order("b", timestamp_at(), lines=3, customer_id="seven"),
        make_order("c", timestamp_at(seconds=3599), lines=4, customer_id="seven"),
        make_order("d", timestamp_at(seconds=3599), lines=4, customer_id="split"),
        make_order("e", timestamp_at(hours=1), lines=4, customer_id="split"),
    ]
    bursts = detect_fraud_bursts(
        spark,
        write_shop_with_orders(tmp_path, orders),
        save=False,
        namespace="never_made",
    )

    assert [tuple(row.values()) for row in collect_rows(bursts)] == [
        ("seven", timestamp_at(), timestamp_at(hours=1), 7)
    ]
    assert not spark.catalog.databaseExists("never_made")


def test_segment_thresholds_are_exclusive(spark, tmp_path):
    expected = {900: "Normal", 901: "Regular", 3500: "Regular", 3501: "VIP"}
    shop = write_shop_with_orders(
        tmp_path,
        [make_order(lines=lines, customer_id=str(lines)) for lines in expected],
    )
    assert (
        dict(customer_segments(spark, shop).select("line_count", "segment").collect())
        == expected
    )


def test_segment_upgrades_on_order_that_exceeds_threshold(spark, tmp_path):
    orders = [
        make_order(f"o{minute}", timestamp_at(minutes=minute)) for minute in range(3501)
    ] + [make_order("undated", order_date=None)]
    (row,) = collect_rows(
        customer_segments_by_order(spark, write_shop_with_orders(tmp_path, orders))
    )
    assert tuple(row.values()) == (
        "1",
        3502,
        "VIP",
        timestamp_at(),
        timestamp_at(minutes=900),
        timestamp_at(minutes=3500),
    )


def test_high_value_threshold_is_exclusive(spark, tmp_path):
    shop = write_shop_with_orders(
        tmp_path,
        [
            make_order(total_amount=amount)
            for amount in (4000.0, 4000.01, math.nan, None)
        ],
    )
    live_order_counters(spark, shop, namespace="limit_test")
    assert spark.table("limit_test.high_value_orders").collect() == [(2,)]


def test_ranking_breaks_ties_by_name(spark, tmp_path):
    responses = [(name, f"Town, 1, {name}") for name in "bCa"]
    shop = write_shop_with_orders(
        tmp_path,
        [make_order(shipping_address=address) for address in (*"bCa", None)],
        geocoder_replies=responses,
    )
    assert sorted(top_countries_by_lines(spark, shop, count=3).collect()) == [
        (1, "C", 1),
        (2, "a", 1),
        (3, "b", 1),
    ]


def test_duplicate_order_inflates_only_line_level_metrics(spark, tmp_path):
    shop = write_shop_with_orders(
        tmp_path, [make_order(lines=4, total_amount=10.0)] * 2
    )
    by_line = analyze_orders(spark, shop).select("report", "figure")
    by_order = analyze_current_orders(spark, shop).select("report", "figure")
    assert dict(by_line.collect()) == {
        "fraud": 1,
        "segment": 8,
        "city": 80,
        "country": 8,
        "method": 80,
    }
    assert dict(by_order.collect()) == {
        "segment": 1,
        "city": 10,
        "country": 1,
        "method": 10,
    }


def test_orders_without_items_can_be_kept(spark, tmp_path):
    shop = write_shop_with_orders(
        tmp_path,
        [
            make_order("two", lines=2),
            make_order("empty", lines=0),
            make_order("null", order_items=None),
        ],
    )
    lines = refine_bronze_to_silver(spark, shop, keep_itemless=True).select(
        "order_id", "item_name"
    )
    assert (
        lines.orderBy("order_id").collect()
        == [("empty", None), ("null", None)] + [("two", "Kettle")] * 2
    )


def test_gold_reports_match_bronze_reports(spark, awkward_shop, tmp_path):
    summary = run_etl_stages(
        spark, awkward_shop, namespace="gold_test", work_dir=str(tmp_path)
    )

    reports = analyze_orders(
        spark, {}, gold_dir=str(tmp_path / "gold"), namespace="gold_test"
    )

    assert_matches_sql(reports, analyze_orders, awkward_shop)
    assert_matches_sql(
        spark.table("gold_test.fraud_bursts"), detect_fraud_bursts, awkward_shop
    )
    sql_summary = spark.sql(
        "SELECT order_day, country, count(*) AS line_count FROM gold_test.gold GROUP BY ALL"
    )
    assert_same_rows(sql_summary, summary.select(*sql_summary.columns))
