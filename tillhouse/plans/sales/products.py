"""Product sales by category and country, and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    sort_array,
)

from tillhouse.domain import TOP_N
from tillhouse.operators.enrichment import with_category, with_locations
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.orders import explode_items, filter_not_null
from tillhouse.sources.folders import work_folder
from tillhouse.sources.shop import Shop, Source

# Baskets are processed in tiles of this many products to bound the work per row.
_TILE_SIZE = 64


def running_quantity_per_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return units ordered per category and day, with a running total. The window runs over days, not orders."""
    shop = Shop(spark, source)
    lines = explode_items(
        filter_not_null(shop.orders("order_day", "order_items"), "order_day")
    )
    daily_units = (
        with_category(lines, shop.products())
        .groupBy("category", "order_day")
        .agg(F.sum(coalesce("quantity", lit(0))).alias("day_units"))
    )
    running_window = Window.partitionBy("category").orderBy("order_day")
    return daily_units.withColumn(
        "running_units", F.sum("day_units").over(running_window)
    )


def top_products_per_country(
    spark: SparkSession, source: Source, *, count: int = TOP_N
) -> DataFrame:
    """Return the top ``count`` catalog products per country by units sold, breaking ties by product id."""
    shop = Shop(spark, source)
    orders = with_locations(
        shop.orders("shipping_address", "order_items"), shop.places()
    )
    units_sold = (
        explode_items(orders)
        .filter(col("quantity") > 0)
        .groupBy("country", "product_id")
        .agg(F.sum("quantity").alias("unit_count"))
        .join(shop.products(), "product_id")
    )
    rank = row_number().over(
        Window.partitionBy("country").orderBy(desc("unit_count"), "product_id")
    )
    ranked = units_sold.select(
        "country",
        rank.alias("product_rank"),
        "product_id",
        "product_name",
        "unit_count",
    )
    return ranked.filter(col("product_rank") <= count)


def products_bought_together(
    spark: SparkSession, source: Source, *, min_baskets: int = 5
) -> DataFrame:
    """Return the product pairs that co-occur in at least ``min_baskets`` orders.

    ``lift`` is the ratio of the observed pair count to the count expected if the products were bought independently.
    """
    products = sort_array(
        array_distinct(array_compact("order_items.product_id"))
    ).alias("products")
    orders = Shop(spark, source).orders("order_items")
    baskets = (
        work_folder(spark)
        .stage(orders.select("order_id", products))
        .filter(array_size("products") > 0)
    )
    product_counts = (
        baskets.select(explode("products").alias("product")).groupBy("product").count()
    )
    frequent_products = work_folder(spark).stage(
        product_counts.filter(col("count") >= min_baskets)
    )
    pairs = count_product_pairs(baskets, frequent_products.select("product")).filter(
        col("pair_count") >= min_baskets
    )
    for side in "ab":
        pairs = lookup_join(
            pairs,
            frequent_products.toDF(f"product_{side}", f"count_{side}"),
            f"product_{side}",
            "inner",
        )
    basket_count = baskets.agg(F.count("*").cast("double")).scalar()
    return pairs.withColumn(
        "lift", col("pair_count") * basket_count / col("count_a") / col("count_b")
    )


def count_product_pairs(baskets: DataFrame, frequent_products: DataFrame) -> DataFrame:
    """Count the sorted ``products`` arrays that contain each pair, with ``product_a`` < ``product_b``.

    A pair cannot be more frequent than either of its products, so large baskets are first pruned to
    ``frequent_products``; counts for other pairs may be incomplete. The pruned baskets are split into tiles and
    rebalanced across tasks. Pairs are partially aggregated as they are generated, before being shuffled.
    """
    size = array_size("products")
    small_baskets = baskets.filter(size <= _TILE_SIZE).select(
        col("products").alias("left"), col("products").alias("right")
    )
    large_basket_items = baskets.filter(size > _TILE_SIZE).select(
        "order_id", explode("products").alias("product")
    )
    tiles = (
        lookup_join(large_basket_items, frequent_products, "product", "left_semi")
        .groupBy("order_id")
        .agg(sort_array(collect_list("product")).alias("products"))
        .withColumn("row", explode(sequence(lit(1), size, lit(_TILE_SIZE))))
        .withColumn("column", explode(sequence("row", size, lit(_TILE_SIZE))))
        .select(
            F.slice("products", "row", _TILE_SIZE).alias("left"),
            F.slice("products", "column", _TILE_SIZE).alias("right"),
        )
        .hint("rebalance")
    )
    return (
        small_baskets.union(tiles)
        .withColumn("product_a", explode("left"))
        .withColumn("product_b", explode("right"))
        .filter(col("product_a") < col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("pair_count"))
    )
