"""Classifier that predicts each order's fraud probability, trained on analyst labels."""

from __future__ import annotations

import json
import logging

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, log1p, when

from tillhouse.domain import HIGH_VALUE_LIMIT, HOURLY_LIMIT
from tillhouse.functions.times import DAY, add_seconds
from tillhouse.functions.values import holds
from tillhouse.plans.models.features import stage_order_facts, with_customer_features
from tillhouse.sources.folders import Folder, persisted, scratch_folder, work_folder
from tillhouse.sources.shop import Shop, Source

log = logging.getLogger(__name__)

# Fallback score for every order when the training set does not contain both classes.
DEFAULT_SCORE = 0.5

# Round scores to this many decimals to hide floating-point differences caused by task completion order.
_SCORE_DECIMALS = 6

_MODELS = "fraud_models"


def feature_columns() -> dict[str, Column]:
    """Return the model's feature expressions over the columns of ``with_customer_features``. All are non-null."""
    log_velocity = F.log(greatest("pace", lit(1)))
    non_home_flag = holds(~col("ships_home")).cast("double")
    features = {
        "log_usd": col("log_usd"),
        "usd_above_habit": col("log_usd") - col("log_usd_sum") / col("customer_orders"),
        "high_value": holds(col("total_amount_usd") > HIGH_VALUE_LIMIT),
        "log_lines": log1p("line_count"),
        "log_pace": log_velocity,
        "frequent": col("pace") > HOURLY_LIMIT,
        "log_customer_orders": F.log("customer_orders"),
        "away": non_home_flag,
        "home_unknown": col("ships_home").isNull(),
        "away_pace": non_home_flag * log_velocity,
        "address_share": col("address_orders") / col("customer_orders"),
        "failed": col("is_failed"),
        "failure_share": col("customer_failures") / col("customer_orders"),
        "cancelled": holds(col("order_status") == "CANCELLED"),
    }
    return {name: value.cast("double") for name, value in features.items()}


def order_features(shop: Shop, folder: Folder) -> DataFrame:
    """Return ``order_id`` and the model features for every current order."""
    enriched = with_customer_features(stage_order_facts(shop, folder), shop.profiles())
    return enriched.select(
        "order_id", *(value.alias(name) for name, value in feature_columns().items())
    )


def fit(train_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression on ``label``. Returns an assembler-only pipeline unless both classes are present."""
    assembler = VectorAssembler(inputCols=list(feature_columns()), outputCol="features")
    with persisted(
        assembler.transform(train_df).select("features", "label")
    ) as examples:
        if examples.select("label").distinct().count() < 2:
            return PipelineModel([assembler])
        lr_model = LogisticRegression(regParam=0.02, maxIter=30, tol=1e-4).fit(examples)
    return PipelineModel([assembler, _without_summary(lr_model, train_df.sparkSession)])


def _without_summary(
    lr_model: LogisticRegressionModel, spark: SparkSession
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary.

    The summary references the session, which cannot be serialized for tasks once it has used an ``Observation``.
    """
    with scratch_folder(spark) as scratch:
        lr_model.save(scratch.path)
        return LogisticRegressionModel.read().session(spark).load(scratch.path)


def with_scores(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Add a ``fraud_score`` column ranging from 0 to 1."""
    if not isinstance(model.stages[-1], LogisticRegressionModel):
        return features.withColumn("fraud_score", lit(DEFAULT_SCORE))
    score = F.round(vector_to_array("probability")[1], _SCORE_DECIMALS)
    return model.transform(features).select(
        *features.columns, score.alias("fraud_score")
    )


def evaluate_predictions(predictions: DataFrame) -> dict[str, float | None]:
    """Return the order count, fraud count and ROC AUC for scored orders with a ``label``."""
    order_count, fraud_count = predictions.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="fraud_score")
    roc_auc = evaluator.evaluate(predictions) if 0 < fraud_count < order_count else None
    return {"test_orders": order_count, "test_frauds": fraud_count, "roc_area": roc_auc}


def _model_names(models_folder: Folder) -> list[str]:
    return [name for name in models_folder.names() if name.isdigit()]


def save_model(
    model: PipelineModel, metrics: dict[str, float | None], folder: Folder
) -> None:
    """Store a model with its ``quality.json`` in the next numbered folder under ``fraud_models``."""
    models_folder = folder / _MODELS
    with models_folder.adding(
        f"{len(_model_names(models_folder)):06d}"
    ) as version_folder:
        model.save((version_folder / "model").path)
        version_folder.write_text("quality.json", json.dumps(metrics))


def load_model(spark: SparkSession, work_dir: str | None) -> PipelineModel:
    """Load the latest model saved by ``fraud_classifier_scores`` under ``work_dir``, for scoring new orders."""
    models_folder = work_folder(spark, work_dir) / _MODELS
    if not (versions := _model_names(models_folder)):
        raise FileNotFoundError(f"no model at {models_folder.path}")
    return PipelineModel.load((models_folder / versions[-1] / "model").path)


def split_train_test_labels(shop: Shop, test_days: int) -> DataFrame:
    """Return ``order_id``, ``label`` and ``data_split``: 'test' for the last ``test_days`` of reviews, else 'train'."""
    cutoff = (
        shop.table("fraud_reviews")
        .agg(add_seconds(F.max("reviewed_at"), -test_days * DAY))
        .scalar()
    )
    split = when(col("reviewed_at") > cutoff, "test").otherwise("train")
    return shop.verdicts().select(
        "order_id",
        split.alias("data_split"),
        col("is_fraud").cast("int").alias("label"),
    )


def fraud_classifier_scores(
    spark: SparkSession,
    source: Source,
    *,
    test_days: int = 14,
    retrain: bool = True,
    work_dir: str | None = None,
) -> DataFrame:
    """Train on analyst labels, holding out the last ``test_days`` of reviews, and score every order.

    ``data_split`` is 'train', 'test' or 'unlabelled'. Test labels are used only for evaluation, and each training run
    saves its model and metrics. If ``retrain`` is false, the latest model saved under ``work_dir`` is used instead.
    """
    shop = Shop(spark, source)
    with scratch_folder(spark) as scratch:
        labelled = order_features(shop, scratch).join(
            split_train_test_labels(shop, test_days), "order_id", "left"
        )
        orders = work_folder(spark).stage(labelled.fillna("unlabelled", "data_split"))

    model = (
        fit(orders.filter("data_split = 'train'"))
        if retrain
        else load_model(spark, work_dir)
    )
    scored = with_scores(orders, model)
    if retrain:
        metrics = evaluate_predictions(scored.filter("data_split = 'test'"))
        log.info("fraud model quality: %s", metrics)
        save_model(model, metrics, work_folder(spark, work_dir))
    return scored.select("order_id", "data_split", "fraud_score")
