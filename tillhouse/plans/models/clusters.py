"""Customer segmentation by behavioural clustering instead of fixed thresholds."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    count,
    get,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
)

from tillhouse.functions.values import finite_or_zero
from tillhouse.operators.orders import filter_not_null
from tillhouse.sources.folders import work_folder
from tillhouse.sources.shop import Shop, Source

# A log feature with a standard deviation below this is constant apart from floating-point noise.
_MIN_SPREAD = 1e-9


def customer_behavior_clusters(
    spark: SparkSession, source: Source, *, clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster customers with k-means on order count, mean order value and mean line count.

    Features are log-transformed and standardized so that neither their scale nor a few very large customers
    dominate. Clusters are numbered in ascending order of their centroid's order count.
    """
    orders = filter_not_null(
        Shop(spark, source).orders("customer_id", "total_amount_usd", "line_count"),
        "customer_id",
    )
    customers = work_folder(spark).stage(
        orders.groupBy("customer_id").agg(
            count("*").alias("order_count"),
            avg(greatest(finite_or_zero("total_amount_usd"), lit(0.0))).alias(
                "mean_usd"
            ),
            avg("line_count").alias("mean_lines"),
        )
    )
    log_features = (log("order_count"), log1p("mean_usd"), log1p("mean_lines"))
    stats = customers.agg(
        *(struct(avg(col), stddev_pop(col)) for col in log_features)
    ).first()
    scaled_features = [
        (col - mean) / std
        for col, (mean, std) in zip(log_features, stats)
        if (std or 0) > _MIN_SPREAD
    ]
    if not scaled_features:
        return customers.withColumn("cluster_no", lit(0))

    features_df = customers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(k=clusters, seed=seed, maxIter=30, tol=0.01).fit(features_df)
    centers = [tuple(center) for center in model.clusterCenters()]
    cluster_ranks = lit([sorted(centers).index(center) for center in centers])
    return model.transform(features_df).select(
        *customers.columns, get(cluster_ranks, "prediction").alias("cluster_no")
    )
