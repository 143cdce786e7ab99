"""Tests that approximate and nondeterministic jobs stay within their documented bounds of the exact results."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.compare import fetch_sql_rows, collect_rows
from tests.shops import (
    append_rows,
    timestamp_at,
    generate_edge_case_tables,
    make_order,
    record,
    write_shop,
)
from tillhouse.domain import ROW_KEY_COLUMNS
from tillhouse.plans.customers.activity import approx_active_customers
from tillhouse.plans.sales.revenue import QUANTILES, approx_order_value_quantiles
from tillhouse.sources.folders import Folder
from tillhouse.sources.plain_tables import PlainTable
from tillhouse.sources.streams import Pace
from tillhouse.streaming.counters import approx_heavy_hitters
from tillhouse.streaming.cutoff import stream_hourly_counts_with_cutoff
from tillhouse.streaming.dedup import stream_dedup_orders

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


@pytest.fixture(params=["awkward", "sf0.1"])
def shop(request, awkward_shop, data_dir) -> str:
    return awkward_shop if request.param == "awkward" else str(data_dir / request.param)


def test_active_customers(spark, shop):
    customers_by_day = defaultdict(set)
    for day, customer in fetch_sql_rows(
        "SELECT DISTINCT order_day, customer_id FROM records", shop
    ):
        if day is not None and customer is not None:
            customers_by_day[day].add(customer)

    estimates = approx_active_customers(spark, shop).collect()

    assert sorted(row.order_day for row in estimates) == sorted(customers_by_day)
    for day, day_estimate, week_estimate in estimates:
        weekly_customers = set().union(
            *(
                customers_by_day.get(day - timedelta(days_ago), ())
                for days_ago in range(7)
            )
        )
        assert day_estimate == pytest.approx(
            len(customers_by_day[day]), rel=0.05, abs=2
        )
        assert week_estimate == pytest.approx(len(weekly_customers), rel=0.05, abs=2)


def test_order_value_quantiles(spark, shop):
    usd_by_method = dict(
        fetch_sql_rows(
            "SELECT payment_method, list(usd) FROM current_orders WHERE isfinite(usd) GROUP BY 1",
            shop,
        )
    )

    estimates = approx_order_value_quantiles(spark, shop).collect()

    assert {row.payment_method: row.order_count for row in estimates} == {
        method: len(usd) for method, usd in usd_by_method.items()
    }
    for row in estimates:
        values = usd_by_method[row.payment_method]
        for name, quantile in QUANTILES.items():
            assert (
                sum(value < row[name] for value in values) / len(values)
                <= quantile + 0.002
            )
            assert (
                sum(value <= row[name] for value in values) / len(values)
                >= quantile - 0.002
            )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, stops, tmp_path):
    rng = random.Random(3)
    customers = (
        ["hot"] * 10_000
        + [""] * 310
        + ["light"] * 140
        + [None] * 3000
        + [f"c{n}" for n in range(20_000)]
    )
    rng.shuffle(customers)
    rows = [
        record(make_order(customer_id=customer, shipping_address=None))
        for customer in customers
    ]
    rows += [
        record(make_order(customer_id="late riser", shipping_address="only"))
        for _ in range(320)
    ]
    shop = write_shop(tmp_path / "shop")
    for start in range(0, len(rows), 12_000):
        append_rows(shop, "bronze_orders", rows[start : start + 12_000])

    def run_job():
        return approx_heavy_hitters(
            spark, shop, work_dir=str(tmp_path / "work"), pace=ONE_FILE_PER_BATCH
        )

    heavy_hitters = {
        (row.field_name, row.field_value): row
        for row in stops.run_through(run_job, tmp_path / "work").collect()
    }

    assert heavy_hitters.keys() == {
        ("shipping_address", "only"),
        *(("customer_id", id) for id in ("hot", "", "late riser")),
    }
    for (field, value), row in heavy_hitters.items():
        counts = Counter(bronze_row["parsed_value"][field] for bronze_row in rows)
        assert row.field_total == len(rows) - counts[None]
        assert row.estimated_count == pytest.approx(
            counts[value], abs=0.0025 * row.field_total
        )


def test_dedup_emits_one_complete_record_per_order_and_never_updates_it(
    spark, tmp_path
):
    bronze_rows = generate_edge_case_tables()["bronze_orders"]
    shop = write_shop(tmp_path / "shop")
    emitted_keys = {}
    orders_by_key = {
        tuple(row[name] for name in ROW_KEY_COLUMNS): row["parsed_value"]
        for row in bronze_rows
    }
    for batch_index in range(3):
        append_rows(shop, "bronze_orders", bronze_rows[batch_index::3])
        rows = collect_rows(
            stream_dedup_orders(spark, shop, work_dir=str(tmp_path / "work"))
        )
        current_keys = {
            row["order_id"]: tuple(row[name] for name in ROW_KEY_COLUMNS)
            for row in rows
        }
        assert (
            len(current_keys) == len(rows)
            and emitted_keys.items() <= current_keys.items()
        )
        emitted_keys = current_keys

    assert emitted_keys.keys() == {
        order["order_id"] for order in orders_by_key.values() if order
    } - {None}
    for row in rows:
        original = orders_by_key[emitted_keys[row["order_id"]]]
        assert repr({name: row[name] for name in original}) == repr(original)


@pytest.mark.parametrize("in_arrival_order", [True, False])
def test_only_records_behind_watermark_are_marked_late(
    spark, stops, tmp_path, in_arrival_order
):
    bronze_rows = generate_edge_case_tables()["bronze_orders"]
    if in_arrival_order:
        bronze_rows.sort(key=lambda row: row["kafka_ts"])
    shop = write_shop(tmp_path / "shop", bronze_orders=bronze_rows[:500])
    append_rows(shop, "bronze_orders", bronze_rows[500:])
    bounds = fetch_sql_rows(
        """
        SELECT order_hour, count(*), count(*) FILTER (order_ts < clock - INTERVAL 2 HOUR)
        FROM (SELECT *, max(order_ts) OVER (ORDER BY kafka_ts) AS clock FROM records WHERE order_ts IS NOT NULL)
        GROUP BY order_hour ORDER BY order_hour
        """,
        shop,
    )

    def run_job():
        return stream_hourly_counts_with_cutoff(
            spark, shop, work_dir=str(tmp_path / "work"), pace=ONE_FILE_PER_BATCH
        )

    hourly_counts = collect_rows(
        stops.run_through(run_job, tmp_path / "work").orderBy("window_start")
    )

    assert [(row["window_start"], row["record_count"]) for row in hourly_counts] == [
        (hour, count) for hour, count, _ in bounds
    ]
    for row, (_, count, max_late) in zip(hourly_counts, bounds):
        assert (
            row["late_records"] <= max_late
            and row["late_records"] + row["counted_records"] == count
        )
    assert any(row["late_records"] for row in hourly_counts)


def test_closed_windows_are_evicted_from_state_and_reject_late_records(spark, tmp_path):
    on_time_records = [
        record(
            make_order(f"o{hour}", timestamp_at(hours=hour)), timestamp_at(hours=hour)
        )
        for hour in range(48)
    ]
    shop = write_shop(tmp_path / "shop", bronze_orders=on_time_records)
    work_dir = str(tmp_path / "work")
    stream_hourly_counts_with_cutoff(spark, shop, work_dir=work_dir)
    delayed_orders = {
        "too late": timestamp_at(hours=44, minutes=59),
        "just in time": timestamp_at(hours=45),
    }
    append_rows(
        shop,
        "bronze_orders",
        [
            record(make_order(order_id, order_ts), timestamp_at(hours=48))
            for order_id, order_ts in delayed_orders.items()
        ],
    )

    stream_hourly_counts_with_cutoff(spark, shop, work_dir=work_dir)

    assert spark.read.parquet(f"{work_dir}/late_records").select(
        "order_id"
    ).collect() == [("too late",)]
    assert PlainTable(Folder(spark, work_dir) / "open_hours").read().count() == 3
