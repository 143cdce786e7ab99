"""Order validation rules and the job that splits bronze into clean and rejected rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, array_min, col, concat_ws, when

from tillhouse.domain import (
    ORDER_STATUSES,
    PAYMENT_METHODS,
    PAYMENT_STATUSES,
    ROW_KEY_COLUMNS,
)
from tillhouse.functions.times import parse_order_time
from tillhouse.functions.values import holds, is_blank, is_finite
from tillhouse.sources.folders import work_folder
from tillhouse.sources.ledger import BatchLedger, Load
from tillhouse.sources.shop import Shop, Source
from tillhouse.sources.tables import AppendTable


def order_rules(order_column: str = "parsed_value") -> dict[str, Column]:
    """Return a validation predicate for each field of the order struct. A null result counts as a failure."""
    return {
        "order_id": ~is_blank(f"{order_column}.order_id"),
        "customer_id": ~is_blank(f"{order_column}.customer_id"),
        "shipping_address": ~is_blank(f"{order_column}.shipping_address"),
        "order_date": parse_order_time(f"{order_column}.order_date").isNotNull(),
        "total_amount": is_finite(f"{order_column}.total_amount")
        & (col(f"{order_column}.total_amount") > 0),
        "order_items": _has_valid_items(f"{order_column}.order_items"),
        "payment_method": col(f"{order_column}.payment_method").isin(*PAYMENT_METHODS),
        "payment_status": col(f"{order_column}.payment_status").isin(*PAYMENT_STATUSES),
        "order_status": col(f"{order_column}.order_status").isin(*ORDER_STATUSES),
    }


def _has_valid_items(items_column: str) -> Column:
    """Check that every item has a product id and a positive quantity.

    Avoids ``forall``, which does not support codegen. Nulls are caught because ``array_contains`` returns null when
    the value is not found and the array contains nulls.
    """
    product_ids = f"{items_column}.product_id"
    quantities = f"{items_column}.quantity"
    return (
        ~array_contains(product_ids, "")
        & ~array_contains(quantities, 0)
        & (array_min(quantities) > 0)
    )


def with_failure_reasons(bronze: DataFrame) -> DataFrame:
    """Add a ``reasons`` column with the comma-separated names of the failed rules, empty for valid rows."""
    failed_rules = (when(~holds(rule), name) for name, rule in order_rules().items())
    return bronze.withColumn("reasons", concat_ws(",", *failed_rules))


def validate_orders(
    spark: SparkSession, source: Source, *, work_dir: str | None = None
) -> DataFrame:
    """Validate new bronze batches, appending rows to ``clean_orders`` or, with failure reasons, ``rejected_orders``.

    Returns the keys and failure reasons of all rejected rows.
    """
    folder = work_folder(spark, work_dir)
    clean_table = AppendTable(folder / "clean_orders")
    rejected_table = AppendTable(folder / "rejected_orders")
    shop = Shop(spark, source)
    clean_table.declare(shop.table("bronze_orders").schema)
    rejected_table.declare(with_failure_reasons(shop.table("bronze_orders")).schema)

    def validate_load(load: Load) -> None:
        validated = with_failure_reasons(load.rows)
        clean_table.append(
            validated.filter(col("reasons") == "").drop("reasons"), load.number
        )
        rejected_table.append(validated.filter(col("reasons") != ""), load.number)

    BatchLedger(clean_table.folder).process(
        shop.batches("bronze_orders"), validate_load
    )
    return rejected_table.read().select(
        *ROW_KEY_COLUMNS, "parsed_value.order_id", "reasons"
    )
