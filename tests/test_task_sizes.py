"""Test that the ETL stages scale to larger loads by adding tasks while keeping task size bounded."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql
from tests.conftest import NO_BROADCAST
from tests.shops import timestamp_at, make_order, record, write_shop
from tillhouse.operators.joins import join_per_file
from tillhouse.plans.etl.workflow import gold_reports_across_runs


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST], ids=["broadcast", "per file"])
def test_high_volume_days_are_written_to_gold_with_bounded_task_size(
    settings, session_with, tmp_path
):
    spark = session_with(settings | {"spark.tillhouse.rowsPerTask": "50"})
    orders = [make_order(str(i), timestamp_at(days=i % 2), lines=5) for i in range(200)]
    shop = write_shop(
        tmp_path / "shop", bronze_orders=[record(order) for order in orders]
    )

    report_df = gold_reports_across_runs(
        spark, shop, namespace=f"busy_days_{len(settings)}", work_dir=str(tmp_path)
    )

    assert_matches_sql(report_df, gold_reports_across_runs, shop)
    lines_by_task = Counter()
    for path in tmp_path.glob("gold/load_id=*/*/part-*.parquet"):
        lines_by_task[path.name.split("-")[1]] += pq.read_metadata(path).num_rows
    assert list(lines_by_task.values()) == [50] * 20


def test_join_per_file_shuffles_payload_once_without_sorting(
    session_with, tmp_path, capsys
):
    spark = session_with(NO_BROADCAST)
    spark.range(0, 40, 1, 4).selectExpr("id % 7 AS key", "id AS payload").write.parquet(
        str(tmp_path / "rows")
    )
    lookup_df = spark.range(5).selectExpr("id AS key", "-id AS value")

    join_per_file(spark.read.parquet(str(tmp_path / "rows")), lookup_df, "key").explain(
        "formatted"
    )

    payload_operators = [
        node.split()[1]
        for node in capsys.readouterr().out.split("\n\n")
        if "payload#" in node
    ]
    assert payload_operators.count("Exchange") == 1 and "Sort" not in payload_operators
