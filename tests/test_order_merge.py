"""Test that upserting into the current orders table avoids unnecessary shuffles and partition rewrites."""

from __future__ import annotations

import pytest

from tests.compare import assert_matches_sql
from tests.conftest import NO_BROADCAST
from tests.shops import append_rows, timestamp_at, make_order, record, write_shop
from tillhouse.operators import joins
from tillhouse.plans.upkeep.order_state import upsert_current_orders
from tillhouse.sources.folders import work_folder
from tillhouse.sources.plain_tables import KeyedTable


def make_bronze_row(order_id: str, day: int) -> dict:
    return record(make_order(order_id, total_amount=float(day))) | {
        "kafka_ts": timestamp_at(days=day)
    }


def test_merge_uses_single_aggregation_over_affected_partitions(
    session_with, tmp_path, monkeypatch, capsys
):
    spark = session_with(NO_BROADCAST)
    original_replace = KeyedTable.replace
    initial_rows = [
        make_bronze_row("updated", 1),
        make_bronze_row("beside", 1),
        make_bronze_row("backdated", 2),
        make_bronze_row("apart", 3),
    ]
    shop = write_shop(
        tmp_path / "shop",
        bronze_orders=initial_rows,
        processed_batches=[("b0", 1, timestamp_at())],
    )
    upsert_current_orders(spark, shop, work_dir=str(tmp_path))
    (unaffected_file,) = tmp_path.glob(
        f"current_orders/part={timestamp_at(days=3):%Y-%m-%d}/*.parquet"
    )

    def explain_and_replace(table, df, *args):
        df.explain()
        return original_replace(table, df, *args)

    monkeypatch.setattr(KeyedTable, "replace", explain_and_replace)
    append_rows(
        shop,
        "bronze_orders",
        [
            make_bronze_row("updated", 5),
            make_bronze_row("backdated", 0),
            make_bronze_row("new", 4),
        ],
    )
    merged_df = upsert_current_orders(spark, shop, work_dir=str(tmp_path))

    assert_matches_sql(merged_df, upsert_current_orders, shop)
    assert unaffected_file.exists()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning(order_id") == 1 and "Join" not in plan


@pytest.mark.parametrize(("max_words", "most_others"), [(1000, 450), (16, 7000)])
def test_duplicate_key_filter_has_no_false_negatives_at_any_bitmap_size(
    spark, monkeypatch, max_words, most_others
):
    monkeypatch.setattr(joins, "_MAX_BITMAP_WORDS", max_words)
    df = spark.range(10_000).union(spark.range(1000))

    condition = joins.build_duplicate_key_filter(df, "id", work_folder(spark))

    candidate_keys = [row.id for row in df.filter(condition).collect()]
    assert (
        sum(key < 1000 for key in candidate_keys) == 2000
        and len(candidate_keys) < 2000 + most_others
    )
    assert df.filter(~condition).count() == 11_000 - len(candidate_keys)
