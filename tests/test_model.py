"""Model checks: hold-out quality, importances, reload and the scoring laws."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from clickpulse.operators.model import feature_importances, fit_classifier, input_names, load_model, model_inputs, save_model, score
from clickpulse.operators.split import stratified_split, with_class_weight
from clickpulse.operators.training import training_rows, training_tasks
from clickpulse.plans import labelled as pl
from clickpulse.plans import model as pm
from clickpulse.schemas import FEATURES
from tests.conftest import data_folder


@pytest.fixture(scope="module")
def small_model(spark):
    """A 10-round model: enough to check the mechanics, quick to fit."""
    rows = stratified_split(pl.labelled(spark, data_folder("sf0.01")))
    train = with_class_weight(model_inputs(rows.where("split = 'train'"), keep=("enrollment_id", "dropout")))
    return fit_classifier(train, rounds=10), rows


def test_importances_pair_with_stored_names(spark, small_model):
    model, _ = small_model
    assert input_names(model) == list(FEATURES)
    imp = feature_importances(spark, model).collect()
    assert [r["feature"] for r in imp] == list(FEATURES)
    assert all(r["importance"] >= 0 for r in imp)
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0, abs=1e-6)


def test_reloaded_model_scores_the_same(spark, small_model):
    model, rows = small_model
    path = f"{tempfile.mkdtemp(prefix='clickpulse-test-')}/model"
    save_model(model, path)
    again = load_model(path)
    a = {r["enrollment_id"]: r["score"] for r in score(model, rows, keep=("enrollment_id",)).collect()}
    b = {r["enrollment_id"]: r["score"] for r in score(again, rows, keep=("enrollment_id",)).collect()}
    assert a.keys() == b.keys()
    assert all(a[k] == pytest.approx(b[k], rel=1e-12) for k in a)
    assert all(0.0 <= v <= 1.0 for v in a.values())


def test_equal_inputs_get_equal_scores(spark, small_model):
    model, rows = small_model
    one = rows.limit(1)
    doubled = one.unionByName(one.withColumn("enrollment_id", F.col("enrollment_id") + 1))
    scores = [r["score"] for r in score(model, doubled, keep=("enrollment_id",)).collect()]
    assert scores[0] == scores[1]


def test_training_rows_are_dealt_evenly(spark):
    inputs = [F.lit(1).alias(c) for c in FEATURES]
    split = spark.range(0, 60_000, 1, 1).select(F.col("id").alias("enrollment_id"), (F.col("id") % 2).alias("dropout"), F.lit("train").alias("split"), *inputs)
    shares = training_rows(split).groupBy(F.spark_partition_id()).count().collect()
    assert len(shares) == 3 and sum(r["count"] for r in shares) == 60_000
    assert all(19_000 < r["count"] < 21_000 for r in shares)


def test_every_core_takes_part_in_training():
    assert [training_tasks(rows, 12) for rows in (0, 10_000, 100_000, 1_000_000, 12_000_000, 13_000_000)] == [1, 1, 4, 12, 12, 24]


@pytest.fixture(scope="module")
def trained(spark):
    """The full training job (200 rounds) where each hold-out class has at least 50 rows."""
    folder = data_folder("sf0.1")
    return folder, pm.training_run(spark, folder)


def test_holdout_quality_and_report_layout(spark, trained):
    _, run = trained
    metrics = {(r["report"], r["measure"], r["class_label"]): r["value"] for r in run.metrics.collect()}
    assert metrics[("model", "auc", None)] > 0.70
    assert ("baseline", "auc", None) not in metrics
    assert metrics[("baseline", "recall", "1")] == 1.0
    assert metrics[("baseline", "precision", "0")] == 0.0
    for report in ("model", "baseline"):
        for label in ("0", "1", "macro", "weighted"):
            for measure in ("precision", "recall", "f1", "support"):
                assert (report, measure, label) in metrics
        assert (report, "accuracy", None) in metrics


def test_confusion_matches_test_quotas(spark, trained):
    folder, run = trained
    cells = {(r["actual"], r["predicted"]): r["rows"] for r in pm.model_confusion_matrix_job(spark, folder).collect()}
    quotas = {r["dropout"]: r["count"] for r in run.split.where("split = 'test'").groupBy("dropout").count().collect()}
    assert cells[(0, 0)] + cells[(0, 1)] == quotas[0]
    assert cells[(1, 0)] + cells[(1, 1)] == quotas[1]


def test_model_reload_law(spark, trained):
    folder, _ = trained
    rows = pm.model_reload_job(spark, folder).collect()
    assert rows and all(r["score_after"] == pytest.approx(r["score_before"], rel=1e-12) for r in rows)


def test_importance_ranking(spark, trained):
    folder, _ = trained
    ranked = sorted(pm.feature_importance_report_job(spark, folder).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, 16))
    assert sorted(r["feature"] for r in ranked) == sorted(FEATURES)
    assert ranked[-1]["cumulative_share"] == pytest.approx(1.0, abs=1e-6)
    top = pm.top_importances_job(spark, folder).collect()
    assert [r["rank"] for r in top] == [1, 2, 3]
    assert top[2]["cumulative_share"] == pytest.approx(ranked[2]["cumulative_share"])


def test_roster_and_course_summary_laws(spark, trained):
    folder, _ = trained
    roster = pm.at_risk_roster_job(spark, folder)
    bad = roster.where(
        ~(
            ((F.col("risk_pct") >= 60) & (F.col("band") == "high") & (F.col("action") == "personal outreach"))
            | ((F.col("risk_pct") < 60) & (F.col("risk_pct") >= 30) & (F.col("band") == "medium"))
            | ((F.col("risk_pct") < 30) & (F.col("band") == "low") & (F.col("action") == "none"))
        )
    )
    assert bad.count() == 0
    total = roster.count()
    summary = pm.course_risk_summary_job(spark, folder).collect()
    assert sum(r["enrollments"] for r in summary) == total
    assert all(r["enrollments"] == r["high"] + r["medium"] + r["low"] for r in summary)


def test_scenarios_are_all_scored(spark, trained):
    folder, _ = trained
    rows = pm.scenario_risk_scoring_job(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/risk_scenarios.parquet").count()
    assert all(r["band"] in ("low", "medium", "high") for r in rows)
    assert any(not r["in_range"] for r in rows)


def test_quality_by_course_adds_up(spark, trained):
    folder, run = trained
    rows = pm.model_quality_by_course_job(spark, folder).collect()
    assert sum(r["rows"] for r in rows) == run.test_scores.count()
    assert all(0.0 <= r["accuracy"] <= 1.0 for r in rows)


def test_auc_by_course_covers_the_holdout(spark, trained):
    folder, run = trained
    rows = pm.model_auc_by_course_job(spark, folder).collect()
    quotas = {r["dropout"]: r["count"] for r in run.split.where("split = 'test'").groupBy("dropout").count().collect()}
    assert sum(r["positives"] for r in rows) == quotas[1]
    assert sum(r["negatives"] for r in rows) == quotas[0]
    assert all(r["auc"] is None or 0.0 <= r["auc"] <= 1.0 for r in rows)
