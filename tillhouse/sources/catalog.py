"""Registers stored tables in the Spark catalog for use by SQL dashboards and alert rules."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tillhouse.sources.folders import Folder
from tillhouse.sources.plain_tables import PlainTable
from tillhouse.sources.tables import LOAD_ID, AppendTable

ANALYSIS_NAMESPACE = "order_analysis"
COUNTER_NAMESPACE = "order_counters"
LAKE_NAMESPACE = "order_lake"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _qualify_name(namespace: str, name: str, spark: SparkSession) -> str:
    """Return the quoted, qualified SQL name, creating the namespace if it does not exist."""
    database = ".".join(map(_quote_identifier, namespace.split(".")))
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {database}")
    return f"{database}.{_quote_identifier(name)}"


def publish(table: PlainTable, namespace: str) -> None:
    """Publish the table with its current columns as ``namespace.<folder name>``, creating the namespace if needed.

    Creates a view over the table's path. Unlike a catalog table, it has no cached file listing that could go stale.
    """
    spark, df = table.folder.spark, table.read()
    if df.inputFiles():
        query = f"SELECT {', '.join(map(_quote_identifier, df.columns))} FROM parquet.{_quote_identifier(table.folder.absolute().path)}"
    else:
        query = f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{df.schema.toDDL()}>>))"
    spark.sql(
        f"CREATE OR REPLACE VIEW {_qualify_name(namespace, table.folder.name, spark)} AS {query}"
    )


def publish_loads(table: AppendTable, namespace: str) -> None:
    """Publish all loads stored so far as ``namespace.<folder name>``, with partition pruning.

    The catalog cannot widen column types, so this creates a view over one external table per schema version.
    """
    spark = table.folder.spark
    schema = table.schema()
    path = table.folder.absolute().path
    partition_columns = ", ".join(
        map(_quote_identifier, (LOAD_ID, *table.partition_by))
    )
    queries = []
    for stored_schema, load_ids in table.readable_groups().items():
        external_table = _qualify_name(
            namespace,
            f"{table.folder.name}_{zlib.crc32((path + stored_schema.json()).encode()):08x}",
            spark,
        )
        storage_clause = f"USING parquet PARTITIONED BY ({partition_columns}) LOCATION {_quote_literal(path)}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {external_table} ({stored_schema.toDDL()}) {storage_clause}"
        )
        spark.catalog.recoverPartitions(external_table)
        columns = ", ".join(
            _cast_field_sql(field, stored_schema)
            for field in schema
            if field.name != LOAD_ID
        )
        where_clause = (
            f" WHERE {LOAD_ID} IN ({', '.join(map(_quote_literal, load_ids))})"
            if load_ids
            else ""
        )
        queries.append(f"SELECT {columns} FROM {external_table}{where_clause}")
    view_name = _qualify_name(namespace, table.folder.name, spark)
    spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {' UNION ALL '.join(queries)}")


def _cast_field_sql(field: StructField, stored_schema: StructType) -> str:
    value = (
        _quote_identifier(field.name) if field.name in stored_schema.names else "NULL"
    )
    return f"CAST({value} AS {field.dataType.simpleString()}) AS {_quote_identifier(field.name)}"


def replace_and_publish(df: DataFrame, folder: Folder, namespace: str) -> DataFrame:
    """Overwrite the table with ``df`` (even if empty), publish it, and return the stored rows."""
    table = PlainTable(folder)
    table.replace(df)
    publish(table, namespace)
    return table.read()
