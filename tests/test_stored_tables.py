"""Test reading one job's output table by path as the input to a downstream job."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.shops import (
    append_rows,
    timestamp_at,
    generate_edge_case_tables,
    make_frame_row,
    make_order,
    encode_order_frame,
    record,
    corrupt_parquet_data,
    write_shop,
)
from tillhouse.jobs import all_jobs
from tillhouse.sources.shop import Shop, table_paths

JOBS = all_jobs()
GOLD_REPORTS = [
    name for name, job in JOBS.items() if "gold_dir" in (job.__kwdefaults__ or {})
]


def make_legacy_line(placed_at: datetime, **fields) -> dict:
    return make_order(
        "old",
        placed_at,
        batch_id="history",
        usd_rate=1.0,
        total_amount_usd=5.0,
        **fields,
    )


@pytest.mark.parametrize(
    ("name", "folder", "table"),
    [
        ("refresh_crypto_rates", "crypto_rates", "crypto_rates"),
        ("migrate_history_by_date", "history_by_date", "legacy_lines"),
        ("compact_bronze", "bronze_compacted", "bronze_orders"),
        ("encode_orders_as_frames", "outgoing_frames", "order_frames"),
    ],
)
def test_overwrite_leaves_single_copy_readable_as_parquet(
    name, folder, table, side_by_side, spark, awkward_shop, tmp_path_factory
):
    def check(name, folder, table):
        work_dir = tmp_path_factory.mktemp(name)
        source = table_paths(awkward_shop) | {table: str(work_dir / folder)}
        for _ in range(2):
            rows = collect_rows(JOBS[name](spark, awkward_shop, work_dir=str(work_dir)))
            assert (
                len(rows)
                == spark.read.parquet(source[table]).count()
                == Shop(spark, source).table(table).count()
            )
        if table == "order_frames":
            assert JOBS["split_frame_headers"](spark, source).count() == len(rows)
        else:
            assert_same_rows(JOBS[name](spark, source), rows)

    side_by_side(check)


def test_rejects_folder_with_data_in_non_partition_subdirectory(
    spark, awkward_shop, tmp_path
):
    Shop(spark, awkward_shop).rates().write.parquet(str(tmp_path / "version-1"))
    with pytest.raises(ValueError, match="no Parquet table"):
        Shop(spark, {"crypto_rates": str(tmp_path)}).rates()


@pytest.mark.parametrize(
    "name", ["enrich_silver_to_gold", "merge_history_with_new_lines"]
)
def test_migrated_lines_preserve_order_day(spark, tmp_path, name):
    shop = write_shop(
        tmp_path / "shop", legacy_lines=[make_legacy_line(timestamp_at(hours=23))]
    )
    JOBS["migrate_history_by_date"](spark, shop, work_dir=str(tmp_path))
    lines_df = JOBS[name](
        spark, table_paths(shop) | {"legacy_lines": str(tmp_path / "history_by_date")}
    )
    assert lines_df.select("order_day").collect() == [(timestamp_at().date(),)]


def test_gold_analysis_before_and_after_adding_new_lines_to_legacy_data(
    spark, tmp_path
):
    january = timestamp_at(days=-50)
    job_options = {"work_dir": str(tmp_path / "lake")}
    new_order = record(make_order(lines=7, customer_id="2"))
    shop = write_shop(
        tmp_path / "shop",
        legacy_lines=[make_legacy_line(january)] * 8,
        bronze_orders=[new_order],
    )

    def collect_metrics() -> set[tuple]:
        rows = collect_rows(
            JOBS["analyze_orders"](
                spark, {}, gold_dir=f"{job_options['work_dir']}/gold"
            )
        )
        return {(row["report"], row["period_start"], row["figure"]) for row in rows}

    JOBS["enrich_silver_to_gold"](spark, shop, namespace="stage_test", **job_options)
    legacy_metrics = {("fraud", january, 1), ("method", january, 40)}
    assert collect_metrics() == legacy_metrics | {
        ("segment", None, 8),
        ("city", None, 40),
        ("country", None, 8),
    }

    JOBS["refine_bronze_to_silver"](spark, shop, namespace="stage_test", **job_options)
    assert (
        spark.table("stage_test.silver").count(),
        spark.table("stage_test.gold").count(),
    ) == (7, 8)
    JOBS["run_etl_stages"](spark, shop, **job_options)
    new_metrics = {("fraud", timestamp_at(), 1), ("method", timestamp_at(), 70)}
    assert collect_metrics() == legacy_metrics | new_metrics | {
        ("segment", None, 15),
        ("city", None, 110),
        ("country", None, 15),
    }


@pytest.fixture(scope="module")
def lake_after_purge_and_refresh(
    spark, awkward_shop, tmp_path_factory
) -> tuple[dict[str, str], str]:
    lake_dir = tmp_path_factory.mktemp("lake")
    for name in ("run_etl_stages", "purge_processed_batches", "refresh_crypto_rates"):
        JOBS[name](spark, awkward_shop, work_dir=str(lake_dir))
    path_overrides = {
        "bronze_orders": str(lake_dir / "bronze_working_copy"),
        "crypto_rates": str(lake_dir / "crypto_rates"),
    }
    return table_paths(awkward_shop) | path_overrides, str(lake_dir / "gold")


@pytest.mark.parametrize("name", GOLD_REPORTS)
def test_gold_reports_are_unchanged_after_purge_and_rate_refresh(
    name, side_by_side, spark, awkward_shop, lake_after_purge_and_refresh
):
    source, gold_dir = lake_after_purge_and_refresh

    def check(name):
        options = {"batch_id": "orders-1"} if name == "inspect_batch" else {}
        expected_df = JOBS[name](spark, awkward_shop, **options)
        assert_same_rows(
            JOBS[name](spark, source, gold_dir=gold_dir, **options), expected_df
        )

    side_by_side(check)


def test_each_purge_deletes_only_processed_batches(spark, tmp_path):
    def purge_and_list_batches() -> list[str]:
        JOBS["purge_processed_batches"](spark, shop, work_dir=str(tmp_path))
        remaining_df = spark.read.option("recursiveFileLookup", True).parquet(
            str(tmp_path / "bronze_working_copy")
        )
        return sorted(row.batch_id for row in remaining_df.collect())

    a, b, c, d = (record(make_order(), batch_id=batch_id) for batch_id in "abcd")
    shop = write_shop(
        tmp_path / "shop",
        bronze_orders=[a, b],
        processed_batches=[("a", 1, timestamp_at())],
    )
    assert purge_and_list_batches() == ["b"]
    (unaffected_file,) = tmp_path.glob("bronze_working_copy/*/*.parquet")

    append_rows(shop, "bronze_orders", [c, d])
    append_rows(shop, "processed_batches", [("c", 1, timestamp_at())])
    assert purge_and_list_batches() == ["b", "d"] and unaffected_file.exists()
    append_rows(shop, "processed_batches", [("b", 1, timestamp_at())])
    assert purge_and_list_batches() == ["d"]


@pytest.mark.parametrize("name", ["history_to_dashboard", "gold_reports_across_runs"])
def test_workflow_recovers_from_interruptions_and_is_idempotent(
    name, side_by_side, spark, stops, tmp_path_factory
):
    def check(name):
        shop = write_shop(tmp_path_factory.mktemp(name), **generate_edge_case_tables(5))
        lake_dir = tmp_path_factory.mktemp("lake")

        def run_job():
            return JOBS[name](spark, shop, work_dir=str(lake_dir), namespace=name)

        # Table overwrites repeat on every run, so inject the interruptions into a step that persists its progress.
        stops.run_through(run_job, lake_dir / "silver")
        gold_files = set((lake_dir / "gold").glob("load_id=*/*/*"))

        assert_matches_sql(run_job(), JOBS[name], shop)
        assert set((lake_dir / "gold").glob("load_id=*/*/*")) == gold_files

    side_by_side(check)


def test_workflow_reads_only_partitions_affected_by_new_frames(spark, tmp_path):
    def make_burst_frame(day: int) -> dict:
        return make_frame_row(
            encode_order_frame(make_order(placed=timestamp_at(days=day), lines=7)),
            timestamp_at(days=day),
        )

    def collect_alerts(**options) -> list[tuple]:
        rows = collect_rows(
            JOBS["topic_to_fraud_alerts"](
                spark, shop, work_dir=str(tmp_path / "lake"), **options
            )
        )
        return sorted((row["window_start"], row["line_count"]) for row in rows)

    shop = write_shop(tmp_path / "shop", order_frames=[make_burst_frame(0)])
    assert collect_alerts(limit=7) == []
    append_rows(shop, "order_frames", [make_burst_frame(1)])
    assert collect_alerts() == [(timestamp_at(), 7), (timestamp_at(days=1), 7)]
    for path in (tmp_path / "lake").glob(
        f"*/*/*_day={timestamp_at():%Y-%m-%d}/*.parquet"
    ):
        corrupt_parquet_data(path)
    append_rows(shop, "order_frames", [make_burst_frame(1)])
    assert collect_alerts() == [(timestamp_at(), 7), (timestamp_at(days=1), 14)]


def test_jobs_read_current_orders_table_when_available(spark, awkward_shop, tmp_path):
    JOBS["upsert_current_orders"](spark, awkward_shop, work_dir=str(tmp_path))
    source = table_paths(awkward_shop) | {
        "current_orders": str(tmp_path / "current_orders"),
        "bronze_orders": "/none",
    }
    for name in ("analyze_current_orders", "top_products_per_country"):
        assert_matches_sql(JOBS[name](spark, source), JOBS[name], awkward_shop)


def test_restore_orders_deduplicates_repeated_writes(spark, tmp_path):
    line_counts = {("P002", 1): 21, ("P001", 2): 35, (None, None): 14}
    lines = [
        make_legacy_line(timestamp_at(), product_id=product_id, quantity=quantity)
        for (product_id, quantity), n in line_counts.items()
        for _ in range(n)
    ]

    (restored_order,) = JOBS["restore_orders_from_history"](
        spark, write_shop(tmp_path, legacy_lines=lines)
    ).collect()

    assert restored_order.write_count == 7
    assert (
        restored_order.order_items
        == [(None, None)] * 2 + [("P001", 2)] * 5 + [("P002", 1)] * 3
    )
