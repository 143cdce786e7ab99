"""Tests for long-running streaming queries and the options that control their state and output tables."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_sql, collect_rows
from tests.shops import append_rows, timestamp_at, make_order, record, write_shop
from tillhouse.jobs import all_jobs
from tillhouse.sources.folders import Folder
from tillhouse.sources.plain_tables import KeyedTable
from tillhouse.sources.shop import Shop
from tillhouse.sources.streams import Pace
from tillhouse.streaming.alerts import stream_fraud_alerts, stream_quality_alerts
from tillhouse.streaming.counters import live_sql_counter
from tillhouse.streaming.dedup import stream_dedup_orders
from tillhouse.streaming.runtime import (
    for_each_batch,
    sync_aggregate_to_table,
    wait_for,
)

PROCESSING_TIME_TRIGGER = Pace(every="100 milliseconds")


@pytest.fixture
def shop(tmp_path) -> str:
    return write_shop(
        tmp_path / "shop", bronze_orders=[record(make_order("first", lines=2))]
    )


def test_running_stream_keeps_catalog_table_up_to_date(spark, shop, tmp_path):
    counts = (
        Shop(spark, shop)
        .record_stream(PROCESSING_TIME_TRIGGER)
        .groupBy("customer_id")
        .count()
    )
    table = KeyedTable(Folder(spark, str(tmp_path / "counts")), keys=["customer_id"])
    query = sync_aggregate_to_table(
        counts, table, PROCESSING_TIME_TRIGGER, "running_test"
    )
    try:
        query.processAllAvailable()
        assert spark.table("running_test.counts").collect() == [("1", 1)]
        Shop(spark, shop).table("bronze_orders").write.mode("append").parquet(
            f"{shop}/bronze_orders.parquet"
        )
        query.processAllAvailable()
        assert spark.table("running_test.counts").collect() == [("1", 2)]
    finally:
        query.stop()


def test_query_failure_stops_sibling_queries(spark, shop, tmp_path):
    def fail_batch(batch_df, batch_id):
        raise OSError("the sink is full")

    records = Shop(spark, shop).record_stream(PROCESSING_TIME_TRIGGER)
    folder = Folder(spark, str(tmp_path))
    healthy_query = for_each_batch(
        records,
        lambda batch_df, batch_id: None,
        folder / "healthy",
        PROCESSING_TIME_TRIGGER,
    )
    with pytest.raises(StreamingQueryException, match="the sink is full"):
        wait_for(
            healthy_query,
            for_each_batch(
                records, fail_batch, folder / "failing", PROCESSING_TIME_TRIGGER
            ),
        )
    assert not healthy_query.isActive


def test_sql_counter_resumes_and_writes_only_changed_groups(spark, shop, tmp_path):
    statement = """
        SELECT item.product_id, sum(item.quantity) AS units
        FROM (SELECT explode(order_items) AS item FROM order_stream)
        GROUP BY item.product_id
    """
    options = {
        "statement": statement,
        "name": "units",
        "keys": ["product_id"],
        "work_dir": str(tmp_path),
    }
    assert live_sql_counter(spark, shop, **options).collect() == [("P001", 2)]
    (first_file,) = tmp_path.glob("units/*/*.parquet")
    append_rows(
        shop,
        "bronze_orders",
        [record(make_order(order_items=[{"product_id": "P003", "quantity": 5}]))],
    )

    live_sql_counter(spark, shop, namespace="sql_test", **options)

    assert sorted(spark.table("sql_test.units").collect()) == [("P001", 2), ("P003", 5)]
    assert first_file.exists()


def test_sql_counter_schema_updates_when_statement_changes(spark, shop, tmp_path):
    options = {"name": "changing", "namespace": "sql_test", "work_dir": str(tmp_path)}
    for agg_expr, expected in [
        ("count(*) AS records", 1),
        ("sum(line_count) AS lines", 2),
        ("count(*) AS records", 1),
    ]:
        live_sql_counter(
            spark, shop, statement=f"SELECT {agg_expr} FROM order_stream", **options
        )
        assert collect_rows(spark.table("sql_test.changing")) == [
            {agg_expr.split()[-1]: expected}
        ]


def test_stream_reads_file_with_old_modification_time(spark, shop, tmp_path):
    stream_dedup_orders(spark, shop, work_dir=str(tmp_path))
    append_rows(shop, "bronze_orders", [record(make_order("restored"))])
    ten_days_ago = time.time() - 10 * 86400
    os.utime(
        f"{shop}/bronze_orders.parquet/part-0001.parquet", (ten_days_ago, ten_days_ago)
    )
    assert stream_dedup_orders(spark, shop, work_dir=str(tmp_path)).count() == 2


def test_running_quality_monitor_picks_up_new_rates(
    session_with, tmp_path, monkeypatch
):
    shop = write_shop(
        tmp_path,
        crypto_rates=[],
        bronze_orders=[record(make_order("a", payment_method="BITCOIN"))],
    )

    def append_rate_and_order(query):
        query.processAllAvailable()
        append_rows(shop, "crypto_rates", [("BITCOIN", 30000.0)])
        Shop(spark, shop).table("bronze_orders").write.mode("append").parquet(
            f"{shop}/bronze_orders.parquet"
        )
        query.processAllAvailable()
        query.stop()

    spark = session_with({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr("tillhouse.streaming.alerts.wait_for", append_rate_and_order)
    hourly_metrics = stream_quality_alerts(
        spark, shop, pace=PROCESSING_TIME_TRIGGER
    ).first()
    assert (hourly_metrics.record_count, hourly_metrics.outlier_count) == (2, 1)


@pytest.mark.parametrize(
    "name",
    [
        "stream_customer_totals",
        "stream_category_totals",
        "stream_order_status_counts",
        "stream_sales_windows",
        "stream_customer_sessions",
        "stream_pending_payment_timeouts",
        "stream_live_rate_conversion",
    ],
)
def test_late_order_update_reads_only_affected_date_partitions(
    name, side_by_side, session_with, tmp_path_factory
):
    def check_job(name):
        def make_order_for_day(day: int, **overrides) -> dict:
            defaults = {
                "customer_id": str(day),
                "payment_method": "BITCOIN",
                "payment_status": "PENDING",
            }
            return make_order(
                f"o{day}",
                overrides.pop("placed", timestamp_at(days=day, hours=12)),
                **defaults | overrides,
            )

        spark = session_with({"spark.sql.shuffle.partitions": "1"})
        job = all_jobs()[name]
        work_dir = tmp_path_factory.mktemp(f"work-{name}")
        bronze_rows = [
            record(make_order_for_day(day), timestamp_at(days=day, hours=12))
            for day in range(30)
        ]
        bronze_rows += [
            record(
                make_order(f"paid{day}", customer_id=None),
                timestamp_at(days=day, hours=12),
            )
            for day in range(30)
        ]
        quotes = [
            (
                day,
                "bitcoin",
                timestamp_at(days=day, hours=11),
                200,
                '{"bitcoin": {"usd": 7}}',
            )
            for day in range(30)
        ]
        shop = write_shop(
            tmp_path_factory.mktemp(name),
            bronze_orders=bronze_rows,
            rate_replies=quotes,
        )
        job(spark, shop, work_dir=str(work_dir))

        # Corrupt the journal files in all other date partitions so that reading any of them fails.
        pruned_files = [
            path
            for path in work_dir.glob("_*/*/part=*/*/*.parquet")
            if f"={timestamp_at():%Y-%m-%d}" not in str(path)
        ]
        assert len(pruned_files) == 29
        for path in pruned_files:
            path.write_bytes(b"unreadable")
        corrected_order = make_order_for_day(
            0,
            placed=timestamp_at(days=0, hours=11, minutes=50),
            payment_status="PAID",
            total_amount=3.0,
        )
        append_rows(
            shop,
            "bronze_orders",
            [record(corrected_order, timestamp_at(days=30, hours=12))],
        )

        assert_matches_sql(job(spark, shop, work_dir=str(work_dir)), job, shop)

    side_by_side(check_job)


@pytest.mark.parametrize(("forget_after", "passes"), [("1 day", 1), ("1 second", 2)])
def test_dedup_reemits_order_only_after_state_expires(
    spark, shop, tmp_path, forget_after, passes
):
    def run_dedup() -> list[str]:
        orders = stream_dedup_orders(
            spark, shop, forget_after=forget_after, work_dir=str(tmp_path)
        )
        return sorted(row.order_id for row in orders.collect())

    run_dedup()
    time.sleep(1.1)
    append_rows(
        shop,
        "bronze_orders",
        [record(make_order("second")), record(make_order("second"))],
    )
    run_dedup()
    append_rows(shop, "bronze_orders", [record(make_order("first"))])
    assert run_dedup() == ["first"] * passes + ["second"]


@pytest.mark.parametrize("job", [stream_fraud_alerts, stream_quality_alerts])
def test_bounded_state_preserves_alerts_within_ttl(spark, awkward_shop, job):
    assert_matches_sql(
        job(spark, awkward_shop, forget_after="1 day"), job, awkward_shop
    )
