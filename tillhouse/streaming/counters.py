"""Live counters over the bronze stream. Every stored record is counted, without deduplication."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, expr, inline, lit, struct

from tillhouse.domain import HIGH_VALUE_LIMIT
from tillhouse.operators.orders import with_arrival_day
from tillhouse.sources.catalog import COUNTER_NAMESPACE
from tillhouse.sources.folders import Folder, work_folder
from tillhouse.sources.plain_tables import KeyedTable, PlainTable
from tillhouse.sources.shop import Shop, Source
from tillhouse.sources.streams import AVAILABLE_NOW, Pace
from tillhouse.streaming.runtime import sync_aggregate_to_table, wait_for

STREAM_VIEW = "order_stream"

# A null customer id indicates a producer bug; a blank one indicates a checkout that did not collect it.
ANONYMOUS_RECORDS_PER_DAY = f"""
SELECT
    arrival_day,
    count(*) AS record_count,
    count_if(customer_id IS NULL) AS null_customers,
    count_if(trim(customer_id) = '') AS blank_customers
FROM {STREAM_VIEW}
GROUP BY arrival_day
"""

_WATCHED_FIELDS = ("customer_id", "shipping_address")

# A sketch with M counters has a maximum error of 3.5 / M of the row count. Allocating this many counters per potential
# heavy hitter keeps the error below a tenth of the reporting threshold.
_COUNTERS_PER_HITTER = 40


def live_order_counters(
    spark: SparkSession,
    source: Source,
    *,
    high_value_limit: float = HIGH_VALUE_LIMIT,
    namespace: str = COUNTER_NAMESPACE,
    work_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Run three counters concurrently, each with its own table in ``namespace``, and return their union.

    - 'high_value_orders': records whose total, before currency conversion, exceeds ``high_value_limit``;
    - 'missing_customer': records without a customer id;
    - 'items_per_customer': number of order lines per customer.
    """
    records = Shop(spark, source).record_stream(pace)
    folder = work_folder(spark, work_dir)
    records_with_lines = records.filter(col("line_count") > 0)
    counters = {
        "high_value_orders": (
            records,
            [],
            count_if(col("total_amount") > high_value_limit),
        ),
        "missing_customer": (records, [], count_if(col("customer_id").isNull())),
        "items_per_customer": (
            records_with_lines,
            ["customer_id"],
            F.sum("line_count"),
        ),
    }
    tables = {
        name: _counter_table(folder / name, keys)
        for name, (_, keys, _) in counters.items()
    }
    wait_for(
        *(
            sync_aggregate_to_table(
                df.groupBy(*keys).agg(agg_expr.alias("counter_value")),
                tables[name],
                pace,
                namespace,
            )
            for name, (df, keys, agg_expr) in counters.items()
        )
    )
    counter_dfs = (
        table.read().withColumn("counter_name", lit(name))
        for name, table in tables.items()
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), counter_dfs
    )
    return combined.select("counter_name", "customer_id", "counter_value")


def live_sql_counter(
    spark: SparkSession,
    source: Source,
    *,
    statement: str = ANONYMOUS_RECORDS_PER_DAY,
    name: str = "anonymous_records",
    keys: Sequence[str] = (),
    namespace: str = COUNTER_NAMESPACE,
    work_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally materialize a SQL aggregation over the ``order_stream`` view as the table ``name``.

    The view has one row per bronze record, with the order fields, ``order_ts``, ``order_day``, ``arrival_day`` and
    ``line_count``. The default statement counts records with a null or blank customer id per day. For high-cardinality
    aggregations, pass the grouping columns as ``keys`` so each micro-batch upserts only the groups it changed.
    Changing the statement reprocesses the stream from the start and replaces the table's data and schema.
    """
    with_arrival_day(Shop(spark, source).record_stream(pace)).createOrReplaceTempView(
        STREAM_VIEW
    )
    aggregate = spark.sql(statement)
    folder = work_folder(spark, work_dir)
    table = _counter_table(
        folder / name,
        keys,
        _resolve_state_folder(json.dumps([statement, *keys]), folder / f"_{name}"),
    )
    wait_for(sync_aggregate_to_table(aggregate, table, pace, namespace))
    return table.read()


def _counter_table(
    folder: Folder, keys: Sequence[str], state_folder: Folder | None = None
) -> PlainTable:
    return (
        KeyedTable(folder, keys, home=state_folder)
        if keys
        else PlainTable(folder, home=state_folder)
    )


def _resolve_state_folder(definition: str, folder: Folder) -> Folder:
    """Return the counter's state folder from the previous run, or allocate a new one if its definition has changed."""
    version = sum(name.endswith(".json") for name in folder.names())
    if not version or folder.read_text(f"{version}.json") != definition:
        version += 1
        folder.write_text(f"{version}.json", definition)
    return folder / str(version)


def approx_heavy_hitters(
    spark: SparkSession,
    source: Source,
    *,
    share: float = 0.01,
    work_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Return the customers and addresses that account for more than ``share`` of the records, with estimated counts.

    The state is one frequent-items sketch per field, whose size depends only on ``share``. Every value above ``share``
    is reported, and no value below half of it is.
    """
    max_hitters = math.ceil(1 / share)
    sketch_size = _COUNTERS_PER_HITTER * max_hitters
    summaries = [
        struct(
            lit(field).alias("field_name"),
            count(field).alias("field_total"),
            # Filter out nulls, which the sketch would otherwise count as a regular item.
            expr(
                f"approx_top_k({field}, {2 * max_hitters}, {sketch_size}) FILTER (WHERE {field} IS NOT NULL)"
            ).alias("top"),
        )
        for field in _WATCHED_FIELDS
    ]
    estimates = (
        Shop(spark, source)
        .record_stream(pace)
        .agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
        .select(
            "field_name",
            inline("top").alias("field_value", "estimated_count"),
            "field_total",
        )
    )
    table = PlainTable(work_folder(spark, work_dir) / "heavy_hitters")
    wait_for(
        sync_aggregate_to_table(
            estimates.filter(
                col("estimated_count") > 0.75 * share * col("field_total")
            ),
            table,
            pace,
        )
    )
    return table.read()
