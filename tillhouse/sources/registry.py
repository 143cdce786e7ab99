"""Schema registry that maps the schema ID in each frame to its Avro schema."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType
from tillhouse.functions.schemas import (
    DEFAULT_METADATA_KEY,
    TypeConflictResolver,
    merge_types,
)
from tillhouse.sources.naming import standard_name

log = logging.getLogger(__name__)


def _keep_old_type(old_type: DataType, new_type: DataType) -> DataType:
    return old_type
