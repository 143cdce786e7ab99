"""Tests for the machine learning jobs, evaluated on held-out data."""

from __future__ import annotations

import json
import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tests.compare import assert_same_rows, fetch_sql_rows, collect_rows
from tests.shops import timestamp_at, make_order, record, write_shop
from tillhouse.plans.models.anomalies import order_anomaly_scores
from tillhouse.plans.models.classifier import (
    fraud_classifier_scores,
    load_model,
    order_features,
    with_scores,
)
from tillhouse.plans.models.clusters import customer_behavior_clusters
from tillhouse.plans.models.forecast import order_volume_forecast
from tillhouse.sources.folders import work_folder
from tillhouse.sources.shop import Shop

LABEL_SPLIT_SQL = """
    SELECT order_id, arg_max(is_fraud, (reviewed_at, review_id)),
        epoch(max(reviewed_at)) > (SELECT epoch(max(reviewed_at)) - 14 * 86400 FROM fraud_reviews)
    FROM fraud_reviews JOIN current_orders USING (order_id)
    WHERE is_fraud IS NOT NULL
    GROUP BY order_id
"""


@pytest.fixture(params=["awkward", "sf0.001", "sf0.01", "sf0.1"])
def any_shop(request, awkward_shop, data_dir) -> str:
    return awkward_shop if request.param == "awkward" else str(data_dir / request.param)


def roc_area(scores: list[float], labels: list[bool]) -> float:
    ranks = pd.Series(scores).rank()[labels]
    positives = sum(labels)
    return (ranks.sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def test_classifier_fits_only_training_labels_and_can_be_reloaded(
    spark, data_dir, tmp_path
):
    folder = str(data_dir / "sf0.01")
    labels = fetch_sql_rows(LABEL_SPLIT_SQL, folder)
    test_labels = {
        order_id: is_fraud for order_id, is_fraud, is_test in labels if is_test
    }

    scored = fraud_classifier_scores(spark, folder, work_dir=str(tmp_path))

    splits = dict(
        fetch_sql_rows("SELECT order_id, 'unlabelled' FROM current_orders", folder)
    )
    splits |= {
        order_id: "test" if is_test else "train" for order_id, _, is_test in labels
    }
    assert sorted(scored.select("order_id", "data_split").collect()) == sorted(
        splits.items()
    )
    scores = dict(scored.select("order_id", "fraud_score").collect())
    auc = roc_area(
        [scores[order_id] for order_id in test_labels], list(test_labels.values())
    )
    assert auc >= 0.8
    metrics = json.loads(
        (tmp_path / "fraud_models" / "000000" / "quality.json").read_text()
    )
    assert metrics["roc_area"] == pytest.approx(auc, abs=0.005)

    shop = Shop(spark, folder)
    rescored = with_scores(
        order_features(shop, work_folder(spark)), load_model(spark, str(tmp_path))
    )
    assert dict(rescored.select("order_id", "fraud_score").collect()) == scores
    assert_same_rows(
        fraud_classifier_scores(spark, folder, retrain=False, work_dir=str(tmp_path)),
        scored,
    )
    assert not (tmp_path / "fraud_models" / "000001").exists()

    flipped_label = col("is_fraud") != col("order_id").isin(*test_labels)
    tables = {
        name: shop.table(name)
        for name in ("bronze_orders", "customer_profiles", "crypto_rates")
    }
    tables["fraud_reviews"] = shop.table("fraud_reviews").withColumn(
        "is_fraud", flipped_label
    )
    assert (
        dict(
            fraud_classifier_scores(spark, tables)
            .select("order_id", "fraud_score")
            .collect()
        )
        == scores
    )


def test_classifier_scores_edge_case_orders(spark, awkward_shop):
    scores = [
        row.fraud_score
        for row in fraud_classifier_scores(spark, awkward_shop).collect()
    ]
    assert [(len(scores),)] == fetch_sql_rows(
        "SELECT count(*) FROM current_orders", awkward_shop
    )
    assert all(0 <= score <= 1 for score in scores) and len(set(scores)) > 1


def test_classifier_works_in_session_with_observed_metrics(session_with, tmp_path):
    spark = session_with({})
    spark.range(1).observe(Observation(), F.count("*")).collect()
    amounts = {"a": 10.0, "b": 9000.0, "c": 20.0, "d": 8000.0}
    reviews = [
        ("a", timestamp_at(), False),
        ("b", timestamp_at(), True),
        ("c", timestamp_at(days=20), False),
        ("d", timestamp_at(days=20), True),
    ]
    shop = write_shop(
        tmp_path / "shop",
        bronze_orders=[
            record(make_order(order_id, total_amount=amount))
            for order_id, amount in amounts.items()
        ],
        fraud_reviews=[
            (review_id, *review) for review_id, review in enumerate(reviews)
        ],
    )

    scored = fraud_classifier_scores(spark, shop, work_dir=str(tmp_path))

    assert [row.order_id for row in scored.orderBy("fraud_score").collect()] == [
        "a",
        "c",
        "d",
        "b",
    ]
    metrics = json.loads(
        (tmp_path / "fraud_models" / "000000" / "quality.json").read_text()
    )
    assert metrics == {"test_orders": 2, "test_frauds": 1, "roc_area": 1.0}


def test_classifier_returns_constant_score_for_single_class_training_set(
    spark, tmp_path
):
    shop = write_shop(
        tmp_path,
        bronze_orders=[
            record(make_order(order_id, total_amount=10.0**exponent))
            for exponent, order_id in enumerate("abcd")
        ],
        fraud_reviews=[
            (1, "a", timestamp_at(), False),
            (2, "b", timestamp_at(days=6), False),
            (3, "c", timestamp_at(days=20), True),
        ],
    )
    scored = sorted(fraud_classifier_scores(spark, shop).collect())
    assert scored == [
        ("a", "train", 0.5),
        ("b", "train", 0.5),
        ("c", "test", 0.5),
        ("d", "unlabelled", 0.5),
    ]


def test_anomaly_scores_are_relative_to_customer_baseline(spark, tmp_path):
    baseline_amounts = {"thrifty": 10.0, "lavish": 5000.0}
    orders = [
        make_order(
            f"{customer_id} {day}",
            timestamp_at(days=day),
            customer_id=customer_id,
            total_amount=amount * (1 + day % 3 / 10),
        )
        for customer_id, amount in baseline_amounts.items()
        for day in range(200)
    ]
    orders.append(
        make_order(
            "splurge",
            timestamp_at(days=3, hours=5),
            customer_id="thrifty",
            total_amount=5000.0,
        )
    )
    orders.append(
        make_order(
            "elsewhere",
            timestamp_at(days=4, hours=5),
            customer_id="thrifty",
            shipping_address="9 Far Road",
        )
    )
    orders.append(
        make_order(
            "declined",
            timestamp_at(days=5, hours=5),
            customer_id="thrifty",
            payment_status="FAILED",
        )
    )
    orders += [
        make_order(
            f"burst {n}",
            timestamp_at(days=6, hours=5, minutes=n),
            customer_id="thrifty",
        )
        for n in range(8)
    ]

    scored = order_anomaly_scores(
        spark, write_shop(tmp_path, bronze_orders=list(map(record, orders)))
    )

    top_anomalies = (
        scored.orderBy(desc("anomaly_score"))
        .limit(11)
        .select("order_id", "main_reason")
    )
    injected_anomalies = {
        "splurge": "amount",
        "elsewhere": "address",
        "declined": "payment",
    }
    assert dict(top_anomalies.collect()) == injected_anomalies | {
        f"burst {n}": "pace" for n in range(8)
    }


def test_anomaly_scores_predict_unseen_fraud_labels(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    scores = dict(
        order_anomaly_scores(spark, folder)
        .select("order_id", "anomaly_score")
        .collect()
    )
    labels = fetch_sql_rows(LABEL_SPLIT_SQL, folder)
    assert (
        roc_area(
            [scores[order_id] for order_id, _, _ in labels],
            [is_fraud for _, is_fraud, _ in labels],
        )
        >= 0.8
    )


def test_every_edge_case_order_has_finite_anomaly_score(spark, awkward_shop):
    scores = [
        row.anomaly_score for row in order_anomaly_scores(spark, awkward_shop).collect()
    ]
    assert [(len(scores),)] == fetch_sql_rows(
        "SELECT count(*) FROM current_orders", awkward_shop
    )
    assert all(0 <= score < math.inf for score in scores)


def test_clusters_are_compact(spark, any_shop):
    clustered = customer_behavior_clusters(spark, any_shop)

    features_sql = """
        SELECT customer_id, count(*), avg(if(isfinite(usd) AND usd > 0, usd, 0)), avg(coalesce(len(order_items), 0))
        FROM current_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
    """
    expected = [
        dict(zip(clustered.columns, row))
        for row in fetch_sql_rows(features_sql, any_shop)
    ]
    assert_same_rows(clustered.drop("cluster_no"), expected)
    rows = clustered.collect()
    log_features = np.log(
        [(row.order_count, 1 + row.mean_usd, 1 + row.mean_lines) for row in rows]
    )
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    labels = np.array([row.cluster_no for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [scaled_features[labels == label].mean(axis=0) for label in range(4)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.9
    assert ((scaled_features - centroids[labels]) ** 2).sum() <= 0.55 * (
        scaled_features**2
    ).sum()


def test_identical_customers_share_a_cluster(spark, tmp_path):
    shop = write_shop(
        tmp_path,
        bronze_orders=[record(make_order(name, customer_id=name)) for name in "abc"],
    )
    assert [
        row.cluster_no for row in customer_behavior_clusters(spark, shop).collect()
    ] == [0, 0, 0]


def test_forecast_covers_last_week_and_beats_mean_baseline(spark, any_shop):
    counts = Counter(
        hour
        for (hour,) in fetch_sql_rows("SELECT order_hour FROM current_orders", any_shop)
        if hour
    )
    first_day = min(counts).replace(hour=0)
    forecast_start = max(counts).replace(hour=0) - timedelta(days=6)
    forecast_hours = [forecast_start + timedelta(hours=offset) for offset in range(168)]

    rows = collect_rows(order_volume_forecast(spark, any_shop).orderBy("hour_start"))

    assert [(row["hour_start"], row["actual_orders"]) for row in rows] == [
        (hour, counts[hour]) for hour in forecast_hours
    ]
    actual, forecast = np.array(
        [(row["actual_orders"], row["forecast_orders"]) for row in rows], float
    ).T
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    if (forecast_start - first_day).days >= 28 and actual.mean() >= 5:
        mean_baseline = (counts.total() - actual.sum()) / (
            (forecast_start - first_day) / timedelta(hours=1)
        )
        assert np.linalg.norm(forecast - actual) <= 0.75 * np.linalg.norm(
            mean_baseline - actual
        )


@pytest.mark.parametrize("days", [1, 8, 21])
def test_forecast_excludes_holdout_week_from_training(spark, tmp_path, days):
    baseline_records = [
        record(make_order(f"{day} {n}", timestamp_at(days=day, hours=9)))
        for day in range(days)
        for n in range(4)
    ]
    spike_records = [
        record(make_order(f"rush {n}", timestamp_at(days=days - 1, hours=20)))
        for n in range(50)
    ]

    rows = collect_rows(
        order_volume_forecast(
            spark, write_shop(tmp_path, bronze_orders=baseline_records + spike_records)
        )
    )

    assert len(rows) == 168
    for row in rows:
        assert row["forecast_orders"] == pytest.approx(
            4 if row["hour_start"].hour == 9 and days > 7 else 0
        )


def test_forecast_follows_trend_and_ignores_volume_and_date_outliers(spark, tmp_path):
    trend_records = [
        record(make_order(f"{day} {n}", timestamp_at(days=day, hours=9)))
        for day in range(42)
        for n in range(50 + day)
    ]
    flash_sale_records = [
        record(make_order(f"sale {n}", timestamp_at(days=30, hours=20)))
        for n in range(2000)
    ]
    shop = write_shop(
        tmp_path,
        bronze_orders=[
            *trend_records,
            *flash_sale_records,
            record(make_order("stray", timestamp_at(days=-3000))),
        ],
    )

    for row in order_volume_forecast(spark, shop).collect():
        assert row.forecast_orders == pytest.approx(row.actual_orders, abs=2)


def test_forecast_captures_weekly_seasonality(spark, tmp_path):
    def get_order_count(hour: int) -> int:
        return (
            100
            if 4 * 24 + 18 <= hour % 168 < 4 * 24 + 22
            else 10 if 8 <= hour % 24 < 22 else 4
        )

    orders = [
        make_order(f"{hour} {n}", timestamp_at(hours=hour))
        for hour in range(6 * 168)
        for n in range(get_order_count(hour))
    ]

    for row in order_volume_forecast(
        spark, write_shop(tmp_path, bronze_orders=list(map(record, orders)))
    ).collect():
        assert row.forecast_orders == pytest.approx(row.actual_orders, abs=5)


def test_forecast_uses_long_term_history(spark, tmp_path):
    def forecast_weekly_total(name: str, orders_per_day: list[int]) -> float:
        orders = [
            make_order(f"{day} {n}", timestamp_at(days=-day))
            for day, count in enumerate(orders_per_day)
            for n in range(count)
        ]
        shop = write_shop(tmp_path / name, bronze_orders=list(map(record, orders)))
        return sum(
            row.forecast_orders for row in order_volume_forecast(spark, shop).collect()
        )

    assert (
        forecast_weekly_total("recent", [5] * 70)
        == pytest.approx(35)
        != forecast_weekly_total("all", [5] * 70 + [9] * 77)
    )
