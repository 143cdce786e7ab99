"""Compare results as multisets of rows, tolerating only floating-point error from summation order."""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from contextlib import suppress
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.domain import KAFKA_POSITION_COLUMNS
from tillhouse.plain_sql import plain_sql, with_shop_views


def collect_rows(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, with timestamps as naive UTC datetimes."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [
        {
            name: value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for name, value in row.items()
        }
        for row in table.to_pylist()
    ]


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, data_dir: str | Path) -> list[tuple]:
    """Run a query against the shared shop views and return its rows as tuples."""
    table = run_sql(with_shop_views(sql), data_dir)
    return list(zip(*(column.to_pylist() for column in table.columns)))


def decode_with_java_avro(
    spark: SparkSession, frames_path: Path, registry_path: Path
) -> dict[tuple, dict | None]:
    """Decode frames with the Java Avro library, keyed by Kafka position. Invalid frames map to None."""
    avro, records = spark._jvm.org.apache.avro, {}
    decoder_factory = avro.io.DecoderFactory.get()
    readers = {
        row["schema_id"]: avro.generic.GenericDatumReader(
            avro.Schema.Parser().parse(row["schema_json"])
        )
        for row in pq.read_table(registry_path).to_pylist()
    }
    for row in pq.read_table(frames_path).to_pylist():
        frame = row["frame"] or b""
        position = tuple(row[name] for name in KAFKA_POSITION_COLUMNS)
        records[position] = None
        if (
            len(frame) >= 5
            and frame[0] == 0
            and (reader := readers.get(int.from_bytes(frame[1:5], "big")))
        ):
            with suppress(Py4JJavaError, PySparkException):
                records[position] = json.loads(
                    reader.read(
                        None, decoder_factory.binaryDecoder(frame[5:], None)
                    ).toString()
                )
    return records


def _sort_key(row: dict) -> tuple:
    exact_keys = [
        repr(value)
        for value in row.values()
        if value is not None and not isinstance(value, float)
    ]
    null_mask = [value is None for value in row.values()]
    float_keys = [
        (1, 0.0) if math.isnan(value) else (0, value)
        for value in row.values()
        if isinstance(value, float)
    ]
    return null_mask, exact_keys, float_keys


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (math.isnan(left) and math.isnan(right)) or math.isclose(
            left, right, rel_tol=1e-9, abs_tol=1e-9
        )
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    actual, expected = (
        rows if isinstance(rows, list) else collect_rows(rows)
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(
    result_df: DataFrame, job: Callable, data_dir: str | Path
) -> None:
    """Assert that a job's result matches the reference SQL stored alongside the job."""
    expected = run_sql(plain_sql(job), data_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, collect_rows(expected))
