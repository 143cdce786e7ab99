"""Test that streaming output is independent of micro-batch boundaries and restarts."""

from __future__ import annotations

import pytest

from tests.compare import assert_matches_sql
from tests.conftest import NO_BROADCAST
from tests.shops import append_rows, generate_edge_case_tables, write_shop
from tillhouse.jobs import all_jobs
from tillhouse.plain_sql import plain_sql
from tillhouse.sources.streams import Pace

STREAMING_JOBS = {
    name: job
    for name, job in all_jobs().items()
    if ".streaming." in job.__module__ and plain_sql(job)
}
STREAMED_TABLES = ("bronze_orders", "order_frames", "rate_replies")
FEW_PARTITIONS_CONF = {"spark.sql.shuffle.partitions": "2"}
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def _split_into_chunks(rows: list, num_chunks: int) -> list[list]:
    return [
        rows[len(rows) * i // num_chunks : len(rows) * (i + 1) // num_chunks]
        for i in range(num_chunks)
    ]


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_out_of_order_files_with_restart_after_every_write(
    name, side_by_side, session_with, stops, tmp_path_factory
):
    def check(name):
        folder = tmp_path_factory.mktemp(name)
        work_dir = tmp_path_factory.mktemp(f"work-{name}")
        tables = generate_edge_case_tables(seed=1)
        chunks_by_table = {
            table: _split_into_chunks(tables[table], 3) for table in STREAMED_TABLES
        }
        write_shop(
            folder,
            **tables
            | {table: chunks.pop() for table, chunks in chunks_by_table.items()},
        )
        for table, chunks in chunks_by_table.items():
            for chunk in chunks:
                append_rows(folder, table, chunk)
        spark = session_with(FEW_PARTITIONS_CONF)

        def run_job():
            return STREAMING_JOBS[name](
                spark, str(folder), work_dir=str(work_dir), pace=ONE_FILE_PER_BATCH
            )

        # split_frame_headers writes only through Spark's built-in file sink, so no interruptions are injected.
        result_df = (
            run_job()
            if name == "split_frame_headers"
            else stops.run_through(run_job, work_dir)
        )
        assert_matches_sql(result_df, STREAMING_JOBS[name], folder)

    side_by_side(check)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_output_is_up_to_date_after_each_incremental_load(
    name, side_by_side, session_with, tmp_path_factory
):
    def check(name):
        folder = tmp_path_factory.mktemp(name)
        work_dir = tmp_path_factory.mktemp(f"work-{name}")
        tables = generate_edge_case_tables(seed=2)
        tables["bronze_orders"].sort(key=lambda row: row["kafka_ts"])
        write_shop(folder, **tables | dict.fromkeys(STREAMED_TABLES, []))
        spark = session_with(FEW_PARTITIONS_CONF | NO_BROADCAST)
        for chunk_index in range(3):
            for table in STREAMED_TABLES:
                append_rows(
                    folder, table, _split_into_chunks(tables[table], 3)[chunk_index]
                )
            assert_matches_sql(
                STREAMING_JOBS[name](spark, str(folder), work_dir=str(work_dir)),
                STREAMING_JOBS[name],
                folder,
            )

    side_by_side(check)
