"""Standardizes camelCase and Kafka source field names, so that producers and stored tables can keep their own."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

# Aliases for order fields and record columns that need more than a case conversion to match the standard names.
FIELD_SYNONYMS = {"items": "order_items"}
COLUMN_SYNONYMS = {
    "key": "record_key",
    "offset": "kafka_offset",
    "partition": "kafka_partition",
    "timestamp": "kafka_ts",
}


def standard_name(name: str) -> str:
    """Convert a field name to snake_case and resolve aliases, e.g. ``totalAmountUSD`` to ``total_amount_usd``."""
    snake_case = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name).lower()
    return FIELD_SYNONYMS.get(snake_case, snake_case)


def with_standard_names(df: DataFrame) -> DataFrame:
    """Standardize column and nested field names. Only columns with renamed fields lose nested schema pruning."""
    if COLUMN_SYNONYMS.keys() & set(df.columns):
        df = df.withColumnsRenamed(COLUMN_SYNONYMS)
    schema = _standardize_field_names(df.schema)
    if schema == df.schema:
        return df
    return df.select(
        *(
            df[column].cast(field.dataType).alias(field.name)
            for column, field in zip(df.columns, schema)
        )
    )


def _standardize_field_names(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(
            _standardize_field_names(data_type.elementType), data_type.containsNull
        )
    if not isinstance(data_type, StructType):
        return data_type
    return StructType(
        [
            StructField(
                standard_name(f.name),
                _standardize_field_names(f.dataType),
                f.nullable,
                f.metadata,
            )
            for f in data_type
        ]
    )
