"""Readers for the shop's input tables, and the lookups and order views shared by most jobs."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillhouse.functions.times import to_utc_date
from tillhouse.functions.values import item_count
from tillhouse.operators import dimensions
from tillhouse.operators.enrichment import with_usd
from tillhouse.operators.orders import current_orders, flatten, with_order_time
from tillhouse.sources.folders import Folder
from tillhouse.sources.ledger import FILE, BatchInput
from tillhouse.sources.naming import with_standard_names
from tillhouse.sources.registry import Registry
from tillhouse.sources.streams import (
    AVAILABLE_NOW,
    Pace,
    read_stream_with_casts,
    parquet_stream,
)
from tillhouse.sources.tables import LOAD_ID, AppendTable

# A directory that holds each table as ``<name>.parquet``, or a mapping from table name to a Parquet path,
# ``table:<name in Spark's catalog>`` or a DataFrame. Use ``widened:<path>`` for a stream that starts after a table's
# integer columns have been widened to fractional types.
Source = str | Mapping[str, str | DataFrame]

_CATALOG_PREFIX = "table:"
_WIDENED_PREFIX = "widened:"

# Tables that may gain columns through schema evolution.
EVOLVING_TABLES = ("bronze_orders", "legacy_lines")

# The table maintained by ``upsert_current_orders``. If a source includes it, jobs read their orders from it.
CURRENT_ORDERS = "current_orders"

_FRAME_SCHEMA = (
    "record_key binary, frame binary, topic string, kafka_partition int, kafka_offset bigint, "
    "kafka_ts timestamp, timestamp_type int"
)

# Tables with a fixed schema.
FIXED_SCHEMAS = {
    "order_frames": _FRAME_SCHEMA,
    "rollout_frames": _FRAME_SCHEMA,
    "schema_versions": "schema_id bigint, version_no int, schema_json string",
    "schema_registrations": "schema_id bigint, version_no int, schema_json string, registered_at timestamp",
    "processed_batches": "batch_id string, stage_no int, finished_at timestamp",
    "products": "product_no string, product_name string, unit_price double, category string",
    "crypto_rates": "crypto_currency string, usd_rate double",
    "rate_replies": "reply_id bigint, coin string, fetched_at timestamp, http_status int, reply_body string",
    "geocoder_replies": "address string, display_name string",
    "customer_profiles": (
        "customer_id string, full_name string, email string, phone string, home_address string, birth_year int"
    ),
    "fraud_reviews": "review_id bigint, order_id string, reviewed_at timestamp, is_fraud boolean",
    "map_countries": "country_name string, continent string",
}

# Columns that ``Shop.orders`` derives after its shuffle, mapped to their source columns.
_DERIVED_FROM = {
    "order_day": ("order_ts",),
    "total_amount_usd": ("total_amount", "payment_method"),
}


def table_paths(base_dir: str) -> dict[str, str]:
    """Map each table name to its Parquet path under ``base_dir``."""
    return {
        name: f"{str(base_dir).rstrip('/')}/{name}.parquet"
        for name in (*EVOLVING_TABLES, *FIXED_SCHEMAS)
    }


def _known_schema(name: str, location: Folder) -> str | StructType | None:
    """Return a table's fixed schema or the one stored with its files, to avoid reading every Parquet footer."""
    if name in FIXED_SCHEMAS:
        return FIXED_SCHEMAS[name]
    return (
        location.read_schema()
        if location.has_schema()
        else AppendTable(location).schema()
    )


def _reject_non_partition_subfolders(location: Folder) -> None:
    """Raise on non-partition subdirectories, since Spark reads a table as empty if its files are nested in them."""
    for name in [] if location.is_file() else location.names():
        if not (
            name.startswith(("_", "."))
            or "=" in name
            or name.endswith(".parquet")
            or (location / name).is_file()
        ):
            raise ValueError(
                f"{location.path} is no Parquet table: its folder {name} is not a partition"
            )


class Shop:
    """Reads the tables of one shop.

    Files of the large, evolving tables are listed once, so all steps of a job see the same snapshot. Other tables
    are reloaded on every call, so long-running jobs see updated lookups.
    """

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self.tables = source if isinstance(source, Mapping) else table_paths(source)
        self._snapshots: dict[str, DataFrame] = {}

    def with_table(self, name: str, location: Folder) -> Shop:
        """Return a copy that reads one table from ``location``, such as the output of an upstream step."""
        return Shop(self.spark, {**self.tables, name: location.path})

    def table(self, name: str) -> DataFrame:
        """Read a table with standardized column names."""
        if name in self._snapshots:
            return self._snapshots[name]
        source = self._locate(name, self.spark.read)
        df = with_standard_names(
            self._scan(name, source) if isinstance(source, Folder) else source
        )
        if name in EVOLVING_TABLES:
            self._snapshots[name] = df
        return df

    def batches(self, name: str) -> BatchInput:
        """Read a table as ledger input. For path-based tables, the ledger can skip files it already tracks."""
        source = self._locate(name, self.spark.read)
        if not isinstance(source, Folder):
            return BatchInput(self.table(name).withColumn(FILE, lit("")))
        df = with_standard_names(
            self._scan(name, source, col("_metadata.file_path").alias(FILE))
        )
        # Normalize to match ``_metadata.file_path``, which uses a single slash for URIs without an authority.
        return BatchInput(
            df,
            frozenset(re.sub(r"^(\w+):///", r"\1:/", file) for file in df.inputFiles()),
        )

    def stream(self, name: str, trigger: Pace = AVAILABLE_NOW) -> DataFrame:
        """Read a table as a stream with standardized column names."""
        source = self._locate(name, self.spark.readStream)
        if isinstance(source, Folder) and str(self.tables[name]).startswith(
            _WIDENED_PREFIX
        ):
            source = read_stream_with_casts(AppendTable(source), trigger)
        elif isinstance(source, Folder):
            schema = _known_schema(name, source) or self._scan(name, source).schema
            source = parquet_stream(source, schema, trigger).drop(LOAD_ID)
        if not source.isStreaming:
            raise ValueError(
                f"{name} must be a path, a catalog table or a streaming DataFrame"
            )
        return with_standard_names(source)

    def _locate(
        self, name: str, reader: DataFrameReader | DataStreamReader
    ) -> Folder | DataFrame:
        source = self.tables[name]
        if isinstance(source, DataFrame):
            return source
        if str(source).startswith(_CATALOG_PREFIX):
            return reader.table(source.removeprefix(_CATALOG_PREFIX))
        location = Folder(self.spark, str(source).removeprefix(_WIDENED_PREFIX))
        _reject_non_partition_subfolders(location)
        return location

    def _scan(self, name: str, location: Folder, *extra_cols: Column) -> DataFrame:
        schema = _known_schema(name, location)
        if isinstance(schema, StructType) and not location.has_schema():
            return AppendTable(location).read(extra=extra_cols)
        reader = (
            self.spark.read.schema(schema)
            if schema
            else self.spark.read.option("mergeSchema", True)
        )
        columns = schema.names if isinstance(schema, StructType) else ["*"]
        return reader.parquet(location.path).select(*columns, *extra_cols).drop(LOAD_ID)

    def records(self) -> DataFrame:
        """Return all bronze rows, including duplicates, with flattened order fields, ``order_ts`` and ``order_day``."""
        return with_order_time(flatten(self.table("bronze_orders")))

    def lines(self) -> DataFrame:
        """Return the records with at least one item. Each represents ``line_count`` order lines."""
        return self.records().filter(col("line_count") > 0)

    def record_stream(self, trigger: Pace = AVAILABLE_NOW) -> DataFrame:
        """Return the streaming equivalent of ``records``."""
        return with_order_time(flatten(self.stream("bronze_orders", trigger)))

    def orders(self, *columns: str) -> DataFrame:
        """Return the latest state of each order, with ``order_id`` and the requested columns.

        Columns may be order fields, ``order_ts``, ``order_day``, ``total_amount_usd`` or ``line_count``.
        Only the required columns are shuffled, and no shuffle is needed if the shop has a current orders table.
        """
        fields = dict.fromkeys(
            field
            for column in columns
            for field in _DERIVED_FROM.get(column, (column,))
        )
        if CURRENT_ORDERS in self.tables:
            orders = with_order_time(self.table(CURRENT_ORDERS)).withColumn(
                "line_count", item_count()
            )
        else:
            orders = current_orders(self.records(), *fields)
        if "order_day" in columns:
            orders = orders.withColumn("order_day", to_utc_date("order_ts"))
        if "total_amount_usd" in columns:
            orders = with_usd(orders, self.rates())
        return orders.select("order_id", *columns)

    def rates(self) -> DataFrame:
        return self.table("crypto_rates")

    def profiles(self) -> DataFrame:
        return self.table("customer_profiles")

    def products(self) -> DataFrame:
        return dimensions.build_product_lookup(self.table("products"))

    def places(self) -> DataFrame:
        return dimensions.build_location_lookup(self.table("geocoder_replies"))

    def verdicts(self) -> DataFrame:
        return dimensions.verdicts(self.table("fraud_reviews"))

    def registry(self, name: str = "schema_versions") -> Registry:
        return Registry.load(self.table(name))

    def finished_batches(self, stage_no: int) -> DataFrame:
        """Return the distinct batch IDs logged as processed for an ETL stage."""
        return (
            self.table("processed_batches")
            .filter(col("stage_no") == stage_no)
            .select("batch_id")
            .distinct()
        )
