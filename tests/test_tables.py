"""Test the Parquet table storage conventions."""

from __future__ import annotations

import random
from contextlib import suppress
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import (
    assert_true,
    col,
    date_from_unix_date,
    inline,
    lit,
    nullif,
    timestamp_micros,
)

from tillhouse.functions.schemas import IncompatibleSchemaError
from tillhouse.sources.catalog import publish, publish_loads, replace_and_publish
from tillhouse.sources.folders import Folder, scratch_folder, shared_root, work_folder
from tillhouse.sources.plain_tables import REMOVED, AppendLog, KeyedTable, PlainTable
from tillhouse.sources.tables import AppendTable, TimeIndexedTable


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "table"))


def test_append_is_idempotent_per_load_id(spark, folder):
    table = AppendTable(folder)
    assert table.append(spark.range(2), "first")
    assert not table.append(spark.range(50), "first")
    assert table.append(spark.range(3), "second")
    assert table.read().count() == 5


def test_failed_append_leaves_no_partial_data(spark, folder):
    table = AppendTable(folder)
    table.append(spark.range(2), "first")
    with pytest.raises(PySparkException):
        table.append(
            spark.range(0, 40, 1, 4).filter(assert_true(col("id") < 39).isNull()),
            "second",
        )
    assert table.loads() == ["first"]
    assert folder.names() == ["_schemas", "load_id=first"]
    assert table.read().count() == spark.read.parquet(folder.path).count() == 2


def test_schema_evolution_adds_fields_and_widens_types_of_existing_loads(spark, folder):
    table = AppendTable(folder, partition_by=["day"])
    table.append(
        spark.sql(
            "SELECT DATE '2024-03-06' AS day, array(struct(1 AS quantity)) AS items"
        ),
        0,
    )
    widened_items_sql = "array(struct('red' AS colour, 5000000000 AS quantity))"
    table.append(
        spark.sql(
            f"SELECT CAST(NULL AS DATE) AS day, 'x' AS note, {widened_items_sql} AS items"
        ),
        1,
    )

    df = (
        table.read()
        .select(col("day").cast("string"), "note", inline("items"))
        .orderBy("quantity")
    )
    assert df.collect() == [
        ("2024-03-06", None, 1, None),
        (None, "x", 5_000_000_000, "red"),
    ]
    with pytest.raises(IncompatibleSchemaError, match="note"):
        table.append(spark.sql("SELECT DATE '2024-03-06' AS day, 1 AS note"), 2)


def test_existing_integers_are_read_as_doubles_after_type_widening(spark, folder):
    table = AppendTable(folder, partition_by=["day"])
    for load_id, quantity in enumerate(["5000000000", "2.5D", "3"]):
        table.append(
            spark.sql(
                f"SELECT {load_id} AS day, array(struct({quantity} AS quantity), NULL) AS items"
            ),
            load_id,
        )

    assert sorted(table.read().select("day", "items.quantity").collect()) == [
        (0, [5e9, None]),
        (1, [2.5, None]),
        (2, [3.0, None]),
    ]
    assert (
        table.read([]).dtypes
        == table.read().dtypes
        == [("items", "array<struct<quantity:double>>"), ("day", "int")]
    )


def test_time_range_query_reads_only_overlapping_loads(spark, folder):
    for load_id, (start, end) in enumerate([(0, 10), (20, 30), (0, 0), (5, 25)]):
        df = spark.range(start, end, 1, 1).select(timestamp_micros("id").alias("time"))
        TimeIndexedTable(folder, "time").append(df, load_id)

    assert TimeIndexedTable(folder, "time").during([(30, 40)]) is None
    for start, end_inclusive, expected_count in [(24, 29, 7), (3, 6, 6)]:
        df = TimeIndexedTable(folder, "time").during([(start, end_inclusive)])
        assert (df.count(), len(df.inputFiles())) == (expected_count, 2)


def test_upserts_match_reference_dict_for_table_catalog_and_path_reads(spark, folder):
    rng, expected = random.Random(1), {}
    for version, num_keys in enumerate([500, 3, 3, 400, 3]):
        table, keys = KeyedTable(folder, ["key"]), rng.sample(
            range(num_keys + 2), num_keys
        )
        changes = [(key, rng.random(), rng.random() < 0.3) for key in (None, *keys)]
        table.upsert(
            spark.createDataFrame(
                changes, f"key int, value double, {REMOVED} boolean"
            ).coalesce(1),
            version,
        )
        expected |= {key: value for key, value, _ in changes}
        for key in (key for key, _, is_removed in changes if is_removed):
            del expected[key]

        publish(table, "tables_test")
        for stored_df in (
            table.read(),
            spark.table("tables_test.table"),
            spark.read.parquet(folder.path).drop("part"),
        ):
            assert sorted(map(tuple, stored_df.collect()), key=str) == sorted(
                expected.items(), key=str
            )

    assert not table.upsert(table.read().limit(0), version=4)


def test_upsert_does_not_rewrite_unaffected_partitions(spark, folder):
    table = KeyedTable(folder, ["id"], part=nullif(col("id") % 3, lit(0)))
    table.upsert(spark.range(9))
    original_files = set(table.read().inputFiles())

    table.upsert(spark.range(0, 9, 3).withColumn(REMOVED, lit(True)))

    assert sorted(row.id for row in table.read().collect()) == [1, 2, 4, 5, 7, 8]
    assert set(table.read().inputFiles()) < original_files


@pytest.mark.parametrize("partitions", [None, ["0", "1"]])
def test_write_interrupted_after_any_rename_is_recovered_on_next_access(
    spark, folder, monkeypatch, partitions
):
    def make_df(num_rows: int):
        return spark.range(0, num_rows, 1, 1).withColumn("half", col("id") % 2)

    def move_and_interrupt(source: Folder, target: Folder) -> None:
        original_move_to(source, target)
        if "_draft" not in target.path:
            raise KeyboardInterrupt

    PlainTable(folder, "half").replace(make_df(9))
    original_move_to = Folder.move_to
    monkeypatch.setattr(Folder, "move_to", move_and_interrupt)
    for attempt in range(20):
        with suppress(KeyboardInterrupt):
            PlainTable(folder, "half").replace(make_df(1), 1, partitions)
            break

    assert 3 < attempt < 19 and spark.read.parquet(folder.path).collect() == [(0, 0)]


def test_replace_deletes_only_files_from_current_run(spark, folder, tmp_path):
    PlainTable(folder).replace(spark.range(1))
    table = PlainTable(folder)
    for num_rows in (2, 3):
        table.replace(spark.range(num_rows))

    (backup_dir,) = tmp_path.glob("_table/displaced/*")
    assert (
        spark.read.parquet(folder.path).count(),
        spark.read.parquet(str(backup_dir)).count(),
    ) == (3, 1)


def test_append_log_reads_only_requested_day_partitions(spark, folder):
    append_log = AppendLog(folder, date_from_unix_date((col("id") % 4).cast("int")))
    for version in range(3):
        append_log.append(spark.range(6 * version, 6 * version + 6), version)

    assert not append_log.append(spark.range(9), 2)
    assert sorted(row.id for row in append_log.read_write(1).collect()) == list(
        range(6, 12)
    )
    day_df = append_log.read(["1970-01-02", "1999-01-01"])
    assert (
        sorted(row.id for row in day_df.collect()) == [1, 5, 9, 13, 17]
        and len(day_df.inputFiles()) == 3
    )


def test_published_table_is_overwritten_even_by_empty_dataframe(spark, folder):
    for num_rows in (3, 0, 2):
        replace_and_publish(spark.range(num_rows), folder, "replaced_test")
        assert spark.table("replaced_test.table").count() == num_rows


def test_published_loads_reflect_new_rows_and_widened_types(spark, folder):
    table = AppendTable(folder, partition_by=["day"])
    for load_id, quantity in enumerate(["1", "2", "5000000000", "2.5D"]):
        table.append(
            spark.sql(
                f"SELECT DATE '2024-03-06' + {load_id} AS day, {quantity} AS quantity"
            ),
            load_id,
        )
        publish_loads(table, "loads_test")
        assert sorted(spark.table("loads_test.table").collect()) == sorted(
            table.read().collect()
        )


def test_intermediate_data_is_staged_in_shared_folder(spark):
    assert work_folder(spark).path.startswith(spark.conf.get("spark.checkpoint.dir"))
    with scratch_folder(spark) as scratch:
        assert scratch.stage(spark.range(3)).count() == 3
    assert not scratch.exists()


def test_shared_root_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(cluster_session)
