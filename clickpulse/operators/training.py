"""Training and hold-out evaluation of the dropout classifier on DataFrames."""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.functions.columns import predicted_label
from clickpulse.operators import evaluate as ev
from clickpulse.operators.labels import labelled_features
from clickpulse.operators.model import fit_classifier, model_inputs, score
from clickpulse.operators.split import stratified_split, with_class_weight

# Boosting passes over its rows a thousand times. With fewer rows than the first figure a
# task costs more than it saves; more than the second would strain a core's share of memory.
MIN_ROWS_PER_TASK = 25_000
MAX_ROWS_PER_TASK = 1_000_000

METRIC_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("measure", T.StringType()),
        T.StructField("class_label", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)


def training_tasks(rows: int, cores: int) -> int:
    """Tasks for one pass over the training rows: one per core or a multiple of
    that, so that no core waits for others, and fewer for small tables."""
    waves = max(1, math.ceil(rows / (cores * MAX_ROWS_PER_TASK)))
    return max(1, min(cores * waves, math.ceil(rows / MIN_ROWS_PER_TASK)))


def training_rows(split: DataFrame, key: str = "enrollment_id", label: str = "dropout") -> DataFrame:
    """The training split as filled model inputs with class weights, dealt evenly
    over the cores and in order of the key, however the split was stored."""
    train = split.where(F.col("split") == "train")
    rows = with_class_weight(model_inputs(train, keep=(key, label)), label)
    tasks = training_tasks(train.count(), split.sparkSession.sparkContext.defaultParallelism)
    return rows.repartition(tasks, key).sortWithinPartitions(key)


def fit_on_split(split: DataFrame, key: str = "enrollment_id", label: str = "dropout", **params) -> PipelineModel:
    """Fit the class-weighted boosted trees on the training rows of a split."""
    return fit_classifier(training_rows(split, key, label), label, **params)


def evaluate_holdout(
    model: PipelineModel, split: DataFrame, key: str = "enrollment_id", label: str = "dropout"
) -> tuple[DataFrame, DataFrame]:
    """Score the test rows; return (scores with hard predictions, metric rows).

    Metric rows are (report, measure, class_label, value): the model's ROC area
    and class report, and the class report of always predicting dropout.
    """
    test_scores = (
        score(model, split.where(F.col("split") == "test"), keep=(key, label))
        .withColumn("predicted", predicted_label("score"))
        .persist()
    )
    auc = ev.roc_auc_value(test_scores, label, "score")
    metrics = (
        test_scores.sparkSession.createDataFrame([("model", "auc", None, auc)], METRIC_SCHEMA)
        .unionByName(ev.report_rows(ev.class_report(test_scores, label, "predicted"), "model"))
        .unionByName(ev.report_rows(ev.baseline_report(test_scores, label), "baseline"))
    )
    return test_scores, metrics


def train_and_evaluate(
    features: DataFrame, truth: DataFrame, key: str = "enrollment_id", label: str = "dropout", **params
) -> tuple[PipelineModel, DataFrame]:
    """Features and raw labels to a fitted model and its hold-out metrics beside
    the always-dropout baseline (seeded, exact, stratified 80/20 split)."""
    split = stratified_split(labelled_features(features, truth, key), label, key).persist()
    model = fit_on_split(split, key, label, **params)
    _, metrics = evaluate_holdout(model, split, key, label)
    return model, metrics
