"""Check the jobs' physical plans for scalability regressions."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from tests.conftest import NO_BROADCAST
from tillhouse.jobs import all_jobs
from tillhouse.plans.dashboard.charts import customer_segments, top_cities_by_usd
from tillhouse.plans.etl.stages import (
    build_priced_records,
    refine_bronze_to_silver,
    build_silver_lines,
)
from tillhouse.plans.fraud.bursts import detect_fraud_bursts
from tillhouse.plans.upkeep.batches import inspect_batch
from tillhouse.sources.shop import Shop

# Jobs that do not persist a table, so the result's query plan includes their transformations.
REPORT_JOBS = {
    name: job
    for name, job in all_jobs().items()
    if "work_dir" not in (job.__kwdefaults__ or {})
}


def get_query_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_reports_avoid_keyless_joins_and_row_wise_python_udfs(
    name, side_by_side, session_with, empty_shop
):
    def check(name):
        plan = get_query_plan(REPORT_JOBS[name](session_with(NO_BROADCAST), empty_shop))
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
        )

    side_by_side(check)


def test_line_count_prunes_nested_columns_and_avoids_explode(spark, awkward_shop):
    plan = get_query_plan(customer_segments(spark, awkward_shop))
    assert (
        "struct<parsed_value:struct<customer_id:string,order_items:array<struct<quantity:int>>>>"
        in plan
    )
    assert "Generate" not in plan


def test_burst_detection_parses_each_date_once(spark, awkward_shop):
    assert (
        get_query_plan(detect_fraud_bursts(spark, awkward_shop, save=False)).count(
            "RLIKE"
        )
        == 1
    )


def test_top_n_avoids_global_sort(spark, awkward_shop):
    plan = get_query_plan(top_cities_by_usd(spark, awkward_shop))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_batch_filter_is_pushed_down_to_scan(spark, awkward_shop):
    assert "EqualTo(batch_id,orders-1)" in get_query_plan(
        inspect_batch(spark, awkward_shop, batch_id="orders-1")
    )


def test_silver_shuffles_full_records_once(spark, awkward_shop):
    shop = Shop(spark, awkward_shop)
    plan = get_query_plan(
        build_silver_lines(
            build_priced_records(shop.table("bronze_orders"), shop.rates()),
            shop.products(),
        )
    )
    (exchange,) = re.findall(r"\) Exchange\nInput .*order_id.*", plan)
    assert "order_items" in exchange


def test_day_filter_prunes_silver_partitions(spark, awkward_shop):
    plan = get_query_plan(
        refine_bronze_to_silver(spark, awkward_shop).filter(
            "order_day = DATE '2024-03-06'"
        )
    )
    assert re.search("PartitionFilters: .*order_day.* = 2024-03-06", plan)
