"""Column expressions for parsing catalog data, geocoder responses and price service responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    get,
    greatest,
    length,
    lit,
    lpad,
    md5,
    schema_of_variant,
    split,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from tillhouse.domain import LOCATION_COLUMNS, UNKNOWN_LOCATION

HTTP_OK = 200


def format_product_key(product_no_col: str = "product_no") -> Column:
    """Format a catalog number as the product key used in orders: 7 becomes ``P007`` and 1034 becomes ``P1034``."""
    return concat(
        lit("P"), lpad(product_no_col, greatest(length(product_no_col), lit(3)), "0")
    )


def parse_location_parts(display_name_col: str = "display_name") -> Column:
    """Return up to the last three comma-separated parts of a geocoder display name, or null if it is null."""
    parts = split(display_name_col, ", ")
    return F.slice(
        parts,
        greatest(array_size(parts) - len(LOCATION_COLUMNS) + 1, lit(1)),
        len(LOCATION_COLUMNS),
    )


def build_location_columns(parts_col: str, address_col: str) -> dict[str, Column]:
    """Map location parts to city, postal code and country: 'Unknown' if unresolved, null if there is no address."""
    is_unresolved = col(parts_col).isNull() & col(address_col).isNotNull()
    return {
        name: when(is_unresolved, UNKNOWN_LOCATION).otherwise(get(parts_col, i))
        for i, name in enumerate(LOCATION_COLUMNS)
    }


def parse_strict_json(json_col: str) -> Column:
    """Parse a string containing exactly one JSON value into a variant; return null for anything else.

    Spark stops parsing after the first value. To detect trailing content, the input is wrapped in an array with
    its own digest as the second element, and is accepted only if that digest is parsed back intact.
    """
    digest = md5(json_col)
    wrapped = try_parse_json(concat(lit("["), json_col, lit(',"'), digest, lit('"]')))
    return when(
        try_variant_get(wrapped, "$[1]", "string") == digest,
        try_variant_get(wrapped, "$[0]", "variant"),
    )


def extract_usd_price(body: Column, coin_col: str) -> Column:
    """Extract ``<coin>.usd`` from a parsed price response, or null if it is missing or not a JSON number."""
    prices_by_coin = try_variant_get(body, "$", "map<string,variant>")
    price = try_variant_get(
        try_element_at(prices_by_coin, col(coin_col)), "$.usd", "variant"
    )
    is_number = schema_of_variant(price).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, try_variant_get(price, "$", "double"))
