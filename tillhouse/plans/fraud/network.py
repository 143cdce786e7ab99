"""Graph analysis of customers linked by shared shipping addresses.

The graph includes only registered customers and successfully geocoded addresses; placeholders and typos would
otherwise link unrelated customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, when

from tillhouse.operators import graph
from tillhouse.operators.joins import lookup_join, with_membership_flag
from tillhouse.operators.orders import filter_not_null
from tillhouse.sources.folders import Folder, scratch_folder, work_folder
from tillhouse.sources.shop import Shop, Source

# Weight of neighbour risk in a customer's score; the remaining weight goes to the customer's own prior risk.
NEIGHBOUR_WEIGHT = 0.5
CONFIRMED_RISK = 1.0
BASE_RISK = 0.01


def customer_address_edges(shop: Shop) -> DataFrame:
    """Return the distinct edges from each registered ``customer_id`` to each geocoded ``address`` they ship to."""
    pairs = (
        shop.records()
        .select("customer_id", col("shipping_address").alias("address"))
        .distinct()
    )
    geocoded_addresses = filter_not_null(
        shop.table("geocoder_replies"), "display_name"
    ).select("address")
    registered_pairs = lookup_join(
        pairs, shop.profiles().select("customer_id"), "customer_id", "inner"
    )
    return lookup_join(
        registered_pairs, geocoded_addresses, "address", "inner", skewed_like=pairs
    )


def confirmed_fraud_customers(shop: Shop) -> DataFrame:
    """Return the distinct customers on any record of an order that analysts confirmed as fraud."""
    fraud_order_ids = shop.verdicts().filter("is_fraud").select("order_id")
    return (
        lookup_join(shop.records(), fraud_order_ids, "order_id", "left_semi")
        .select("customer_id")
        .distinct()
    )


def stage_labelled_edges(shop: Shop, folder: Folder) -> DataFrame:
    """Stage ``customer_address_edges`` in ``folder``, with each customer's ``is_confirmed`` flag."""
    with scratch_folder(shop.spark) as scratch:
        edges = scratch.stage(customer_address_edges(shop))
        confirmed = scratch.stage(confirmed_fraud_customers(shop))
        return folder.stage(with_membership_flag(edges, confirmed, "is_confirmed"))


def shared_address_rings(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each customer to a ring: a connected component of the graph, identified by its minimum customer id."""
    with scratch_folder(spark) as scratch:
        edges = scratch.stage(customer_address_edges(Shop(spark, source)))
        members = graph.connected_rings(edges, scratch)
        # Each address belongs to exactly one ring, so attribute it to a single customer to count it once.
        address_counts = (
            edges.groupBy("address")
            .agg(F.min("customer_id").alias("customer_id"))
            .groupBy("customer_id")
            .count()
        )
        ring_stats = (
            members.join(address_counts, "customer_id", "left")
            .groupBy("ring_id")
            .agg(count("*").alias("ring_size"), F.sum("count").alias("ring_addresses"))
        )
        return work_folder(spark).stage(
            lookup_join(members, ring_stats, "ring_id", "inner")
        )


def fraud_link_distance(spark: SparkSession, source: Source) -> DataFrame:
    """Return each reachable customer's nearest confirmed fraud customer and the distance in shared-address hops."""
    with scratch_folder(spark) as scratch:
        edges = stage_labelled_edges(Shop(spark, source), scratch)
        confirmed = edges.filter("is_confirmed").select("customer_id").distinct()
        distances = graph.nearest_sources(
            edges.drop("is_confirmed"), confirmed, scratch
        )
        return work_folder(spark).stage(
            distances.withColumnRenamed("nearest", "nearest_confirmed")
        )


def fraud_risk_propagation(
    spark: SparkSession, source: Source, *, tolerance: float = 1e-9
) -> DataFrame:
    """Score each customer from 0.01 to 1 by propagating risk from confirmed fraud through shared addresses.

    An address's risk is the mean risk of its customers. A customer's risk is half the mean risk of their addresses,
    plus 0.5 for confirmed fraud or 0.005 otherwise.
    """
    seed_score = when(col("is_confirmed"), CONFIRMED_RISK).otherwise(BASE_RISK) * (
        1 - NEIGHBOUR_WEIGHT
    )
    risk = least(greatest("score", lit(BASE_RISK)), lit(CONFIRMED_RISK))
    with scratch_folder(spark) as scratch:
        edges = stage_labelled_edges(Shop(spark, source), scratch)
        scores = graph.propagate_scores(
            edges.withColumn("seed", seed_score), NEIGHBOUR_WEIGHT, tolerance, scratch
        )
        customers = (
            edges.select("customer_id", "is_confirmed")
            .distinct()
            .join(scores, "customer_id")
        )
        return work_folder(spark).stage(
            customers.select("customer_id", "is_confirmed", risk.alias("risk"))
        )
