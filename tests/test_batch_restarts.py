"""Tests that incremental batch jobs write each batch exactly once across failures and reruns."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.compare import assert_matches_sql
from tests.shops import (
    append_rows,
    generate_edge_case_tables,
    make_order,
    record,
    corrupt_parquet_data,
    write_shop,
)
from tillhouse.jobs import all_jobs
from tillhouse.plans.etl.stages import refine_bronze_to_silver
from tillhouse.sources.ledger import ChangedBatchError
from tillhouse.sources.shop import table_paths

APPENDED_TABLES = ("bronze_orders", "legacy_lines")

INCREMENTAL_JOBS = [
    "refine_bronze_to_silver",
    "enrich_silver_to_gold",
    "run_etl_stages",
    "resume_silver_after_stop",
    "merge_history_with_new_lines",
    "refresh_daily_totals_for_late_rows",
    "validate_orders",
    "new_fraud_alerts",
    "upsert_current_orders",
    "purge_processed_batches",
]

# These jobs overwrite table partitions; the others are append-only.
REWRITING_JOBS = {
    "refresh_daily_totals_for_late_rows",
    "upsert_current_orders",
    "purge_processed_batches",
}


def _files(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


@pytest.mark.parametrize("name", INCREMENTAL_JOBS)
def test_new_batches_are_written_exactly_once_across_failures_and_reruns(
    name, side_by_side, session_with, stops, tmp_path_factory
):
    def check(name):
        shop_dir = tmp_path_factory.mktemp(name)
        work_dir = tmp_path_factory.mktemp(f"work-{name}")
        spark = session_with({})
        job = all_jobs()[name]
        tables = generate_edge_case_tables(seed=3)
        later_batches = {"orders-2", "orders-5", "Retry", "old-1"}
        incremental_tables = {table: tables[table] for table in APPENDED_TABLES}
        initial_tables = {
            table: [
                row
                for row in incremental_tables[table]
                if row["batch_id"] not in later_batches
            ]
            for table in incremental_tables
        }
        write_shop(shop_dir, **tables | initial_tables)

        def run_job():
            return job(spark, str(shop_dir), work_dir=str(work_dir))

        assert_matches_sql(run_job(), job, shop_dir)
        initial_output_files = _files(work_dir)

        for table, rows in incremental_tables.items():
            append_rows(
                shop_dir,
                table,
                [row for row in rows if row["batch_id"] in later_batches],
            )
        input_files = _files(shop_dir)
        assert_matches_sql(stops.run_through(run_job, work_dir), job, shop_dir)
        final_output_files = _files(work_dir)
        assert (
            name in REWRITING_JOBS
            or initial_output_files.items() <= final_output_files.items()
        )

        run_job()
        assert _files(work_dir) == final_output_files
        assert _files(shop_dir) == input_files

    side_by_side(check)


@pytest.mark.parametrize(
    "name", [name for name in INCREMENTAL_JOBS if name != "new_fraud_alerts"]
)
def test_late_rows_for_completed_batches_are_processed_without_rereading_old_files(
    name, side_by_side, spark, tmp_path_factory
):
    def check(name):
        shop_dir = tmp_path_factory.mktemp(name)
        work_dir = tmp_path_factory.mktemp(f"work-{name}")
        job = all_jobs()[name]
        tables = generate_edge_case_tables(seed=4)
        write_shop(
            shop_dir,
            **tables | {table: tables[table][::2] for table in APPENDED_TABLES},
        )
        job(spark, str(shop_dir), work_dir=str(work_dir))

        for table in APPENDED_TABLES:
            corrupt_parquet_data(shop_dir / f"{table}.parquet" / "part-0000.parquet")
            append_rows(shop_dir, table, tables[table][1::2])

        full_shop_dir = write_shop(tmp_path_factory.mktemp(f"whole-{name}"), **tables)
        assert_matches_sql(
            job(spark, str(shop_dir), work_dir=str(work_dir)), job, full_shop_dir
        )

    side_by_side(check)


@pytest.mark.parametrize("as_path", [True, False])
def test_compacted_batch_is_not_reprocessed_and_changed_batch_raises(
    spark, tmp_path, as_path
):
    def refine_and_count(shop_name: str, rows: list[dict]) -> int:
        path = f"{write_shop(tmp_path / shop_name, bronze_orders=rows)}/bronze_orders.parquet"
        source = table_paths(tmp_path / shop_name) | {
            "bronze_orders": path if as_path else spark.read.parquet(path)
        }
        return refine_bronze_to_silver(
            spark, source, work_dir=str(tmp_path / "lake")
        ).count()

    first_row = record(make_order())
    late_row = record(make_order())
    next_batch_row = record(make_order(), batch_id="b1")
    assert (
        refine_and_count("first", [first_row]),
        refine_and_count("compacted", [first_row, next_batch_row]),
    ) == (1, 2)
    with pytest.raises(
        ChangedBatchError, match="'b0' was rewritten with 2 rows in place of 1"
    ):
        refine_and_count("changed", [first_row, late_row, next_batch_row])
