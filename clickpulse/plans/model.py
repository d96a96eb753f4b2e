"""Model jobs: train and evaluate the dropout classifier, rank its inputs, and
score enrollments and what-if scenarios.

A training run fits the model once for the input files of a data folder, saves
it with its input names, and loads it back; every scoring job, in this process
or a later one, uses that saved model. Boosting makes hundreds of passes over the training rows, so
they are persisted and held in as few partitions as their size allows.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators import evaluate as ev
from clickpulse.operators.calibration import calibration_table, fit_calibration, with_calibrated_score
from clickpulse.operators.model import (
    feature_importances,
    input_names,
    load_model,
    rank_importances,
    save_model,
    score,
)
from clickpulse.operators.profile import null_counts
from clickpulse.operators.scoring import course_risk_summary, risk_roster, scenario_inputs, score_scenarios
from clickpulse.operators.split import stratified_split
from clickpulse.operators.training import evaluate_holdout, fit_on_split
from clickpulse.plans.labelled import labelled
from clickpulse.plans.store import LABELLED_INPUTS, feature_store, input_stamp, outputs, report
from clickpulse.schemas import FEATURES, FORM_MAXIMA
from clickpulse.sources.tables import read_table

SCENARIO_INPUTS_SQL = (
    "SELECT scenario_id, round_even(total_events / greatest(active_days, 1), 2) AS events_per_active_day,\n  ("
    + " AND ".join(f"{c} BETWEEN 0 AND {hi}" for c, hi in FORM_MAXIMA.items())
    + ") AS in_range,\n  ["
    + ", ".join(
        "round_even(total_events / greatest(active_days, 1), 2)" if c == "events_per_active_day" else f"{c}::DOUBLE"
        for c in FEATURES
    )
    + "] AS features\nFROM risk_scenarios"
)

@dataclass
class TrainingRun:
    """Everything one training run produced."""

    model_path: str
    fitted: PipelineModel
    model: PipelineModel
    split: DataFrame
    test_scores: DataFrame
    metrics: DataFrame
    null_report: DataFrame
    confusion: DataFrame


# Runs and models of this process, by application and input files, so that a
# stopped session's tables are never used again.
_RUNS: dict[tuple[str, str, str], TrainingRun] = {}
_LOADED: dict[tuple[str, str], PipelineModel] = {}
_RUN_LOCK = threading.RLock()
MODEL = "dropout_model"


def saved_model(spark: SparkSession, path: str) -> PipelineModel:
    """The model saved at `path`, loaded once per application."""
    at = spark.sparkContext.applicationId, path
    with _RUN_LOCK:
        if at not in _LOADED:
            _LOADED[at] = load_model(path)
        return _LOADED[at]


def train_dropout_model(
    spark: SparkSession,
    folder: str,
    key: str = "enrollment_id",
    label: str = "dropout",
    path: str | None = None,
    **params,
) -> TrainingRun:
    """Fit the class-weighted boosted trees on the training split of the labelled
    features, save the model with its input names, load it back, and evaluate
    the saved model on the hold-out beside the always-dropout baseline.

    With the `path` of a model saved earlier for the same input files, that
    model is evaluated and nothing is fitted. Null counts, metrics and the
    hold-out confusion matrix are stored as reports.
    """
    stamp = input_stamp(spark, folder, *LABELLED_INPUTS)
    rows = labelled(spark, folder)
    null_report = null_counts(rows)
    split = stratified_split(rows, label, key).persist()
    if path is None:
        fitted, store = fit_on_split(split, key, label, **params), outputs(spark, folder)
        path = store.new_path(MODEL)
        save_model(fitted, path)
        store.record(MODEL, store.next_seq(MODEL), path, stamp)
    else:
        fitted = load_model(path)
    model = saved_model(spark, path)
    test_scores, metrics = evaluate_holdout(model, split, key, label)
    confusion = ev.confusion(test_scores, label, "predicted")
    report(spark, folder, training_nulls=null_report, model_metrics=metrics, model_confusion=confusion)
    return TrainingRun(path, fitted, model, split, test_scores, metrics, null_report, confusion)


def saved_model_path(spark: SparkSession, folder: str) -> str | None:
    """Where the current model lies, if it was fitted on the input files as they are now."""
    return outputs(spark, folder).current(MODEL, input_stamp(spark, folder, *LABELLED_INPUTS))


def training_run(spark: SparkSession, folder: str, refresh: bool = False) -> TrainingRun:
    """The evaluated model of `folder`. It is fitted if there is none for the
    present input files, or when `refresh` asks for a new fit."""
    application = spark.sparkContext.applicationId
    at = application, outputs(spark, folder).root, input_stamp(spark, folder, *LABELLED_INPUTS)
    with _RUN_LOCK:
        for other in [k for k in _RUNS if k[0] != application or (k[:2] == at[:2] and (refresh or k != at))]:
            old = _RUNS.pop(other)
            if other[0] == application:
                old.split.unpersist()
                old.test_scores.unpersist()
        if at not in _RUNS:
            path = None if refresh else saved_model_path(spark, folder)
            _RUNS[at] = train_dropout_model(spark, folder, path=path)
        return _RUNS[at]


def trained_model(spark: SparkSession, folder: str) -> PipelineModel:
    """The saved model of `folder`, trained first if there is none for its present files."""
    path = saved_model_path(spark, folder)
    return saved_model(spark, path) if path else training_run(spark, folder).model


def train_dropout_model_job(spark: SparkSession, folder: str) -> DataFrame:
    return training_run(spark, folder).metrics


def model_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    return training_run(spark, folder).test_scores.select("enrollment_id", "dropout", "score", "predicted")


def model_confusion_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    return training_run(spark, folder).confusion


def model_quality_by_course_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out quality of the trained model per course (null course kept)."""
    run = training_run(spark, folder)
    courses = run.split.select("enrollment_id", "course_id")
    return ev.quality_by_group(run.test_scores.join(courses, "enrollment_id", "inner"), "course_id")


def model_auc_by_course_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact hold-out ROC area of the trained model per course (null course kept)."""
    run = training_run(spark, folder)
    courses = run.split.select("enrollment_id", "course_id")
    return ev.grouped_roc_auc(run.test_scores.join(courses, "enrollment_id", "inner"), "course_id")


def score_calibration_job(spark: SparkSession, folder: str) -> DataFrame:
    """Risk percentages of the hold-out rows beside the share that really dropped out."""
    return calibration_table(training_run(spark, folder).test_scores)


def calibrated_roster_job(spark: SparkSession, folder: str) -> DataFrame:
    """The roster with `calibrated_score`, the dropout rate that each score stood for among the hold-out rows."""
    calibration = fit_calibration(training_run(spark, folder).test_scores)
    return with_calibrated_score(stored_roster(spark, folder), calibration)


def model_reload_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every labelled row from the fitted model and from a fresh load of
    the saved one, side by side."""
    run = training_run(spark, folder)
    reloaded = load_model(run.model_path)
    if input_names(reloaded) != list(FEATURES):
        raise ValueError(f"reloaded model has inputs {input_names(reloaded)}")
    rows = labelled(spark, folder)
    before = score(run.fitted, rows, keep=("enrollment_id",)).withColumnRenamed("score", "score_before")
    after = score(reloaded, rows, keep=("enrollment_id",)).withColumnRenamed("score", "score_after")
    return before.join(after, "enrollment_id", "inner")


def importance_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """All model inputs ranked by importance, names read from the saved model."""
    return rank_importances(feature_importances(spark, trained_model(spark, folder)))


def feature_importance_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return importance_ranking(spark, folder).select("feature", "importance", "rank", "cumulative_share")


def top_importances_job(spark: SparkSession, folder: str) -> DataFrame:
    return importance_ranking(spark, folder).where(F.col("rank") <= 3).select(
        "rank", "feature", "importance", "cumulative_share"
    )


ROSTER = "at_risk_roster"


def at_risk_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Score every logged enrollment, make the result the current roster table
    and return it as stored."""
    stamp = input_stamp(spark, folder, *LABELLED_INPUTS)
    roster = risk_roster(trained_model(spark, folder), feature_store(spark, folder))
    return outputs(spark, folder).publish(ROSTER, roster, stamp)


def stored_roster(spark: SparkSession, folder: str) -> DataFrame:
    """The current roster table, written first if its input files have changed."""
    path = outputs(spark, folder).current(ROSTER, input_stamp(spark, folder, *LABELLED_INPUTS))
    return spark.read.parquet(path) if path else at_risk_roster(spark, folder)


def at_risk_roster_job(spark: SparkSession, folder: str) -> DataFrame:
    return at_risk_roster(spark, folder)


def course_risk_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return course_risk_summary(stored_roster(spark, folder))


def scenario_inputs_job(spark: SparkSession, folder: str) -> DataFrame:
    return scenario_inputs(read_table(spark, folder, "risk_scenarios"))


def scenario_risk_scoring_job(spark: SparkSession, folder: str) -> DataFrame:
    return score_scenarios(trained_model(spark, folder), read_table(spark, folder, "risk_scenarios"))
