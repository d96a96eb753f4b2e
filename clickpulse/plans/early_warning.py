"""A dropout model that learns from the first two weeks of each course only."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators.labels import labelled_features
from clickpulse.operators.model import save_model
from clickpulse.operators.split import stratified_split
from clickpulse.operators.training import evaluate_holdout, fit_on_split
from clickpulse.plans.features import early_engagement_features_job
from clickpulse.plans.store import LABELLED_INPUTS, feature_store, input_stamp, outputs
from clickpulse.sources.tables import read_table

EARLY_MODEL = "early_dropout_model"


def compare_early_and_full(early: DataFrame, full: DataFrame, truth: DataFrame, **params):
    """Fit one model on early features and one on full features of the same
    training rows, and measure both on the same hold-out rows.

    Both are fitted at the same time, as boosting spends much of its time between
    its many short jobs. Returns the early model and metric rows of the reports
    `early`, `full` and `baseline` (always a dropout).
    """
    spark = early.sparkSession
    split = stratified_split(labelled_features(early, truth)).persist()
    whole = split.select("enrollment_id", "dropout", "split").join(full, "enrollment_id").persist()
    with ThreadPoolExecutor(2) as pool:
        fits = [pool.submit(inheritable_thread_target(spark)(fit_on_split), rows, **params) for rows in (whole, split)]
        models = [fit.result() for fit in fits]
    reports = []
    for name, rows, model in zip(("full", "early"), (whole, split), models):
        metrics = evaluate_holdout(model, rows)[1]
        reports.append(metrics.withColumn("report", F.when(F.col("report") == "model", name).otherwise(F.col("report"))))
    return model, reports[1].unionByName(reports[0].where("report = 'full'"))


def early_warning_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out metrics of the early model beside those of full-course features.
    The early model is saved on its own, beside the model of the whole course."""
    stamp, store = input_stamp(spark, folder, *LABELLED_INPUTS), outputs(spark, folder)
    early, truth = early_engagement_features_job(spark, folder), read_table(spark, folder, "dropout_truth")
    model, metrics = compare_early_and_full(early, feature_store(spark, folder), truth)
    path = store.new_path(EARLY_MODEL)
    save_model(model, path)
    store.record(EARLY_MODEL, store.next_seq(EARLY_MODEL), path, stamp)
    return metrics
