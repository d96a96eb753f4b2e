"""Hand-worked rows for the feature table, the metrics, rounding and risk bands."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from clickpulse.functions.columns import pct_label, risk_action, risk_band, risk_pct, scenario_intensity
from clickpulse.operators import evaluate as ev
from clickpulse.operators.features import engagement_features, enrollment_calendar
from clickpulse.operators.labels import dashboard_rows, label_join_coverage, labelled_features, valid_labels
from clickpulse.operators.split import class_weights, stratified_split, with_class_weight
from clickpulse.schemas import CALENDAR_SCHEMA, ENROLLMENT_SCHEMA, FEATURES, LABEL_SCHEMA, LOG_SCHEMA

T = dt.datetime


def ts(text):
    return T.fromisoformat(text)


# Learners, courses and actions below are made up for the test.
# key 1: a repeated row and activity on the last course day; key 2: a midnight
# crossing, a leap day and a null object; key 3: unlisted event and source after
# the course ended; key 4: a course missing from the calendar; key 5: enrolled
# but silent; key 6: no enrollment and a null time.
LOG_ROWS = [
    (1, ts("2020-03-01T09:00:00"), "server", "access", "o1"),
    (1, ts("2020-03-01T09:00:00"), "server", "access", "o1"),
    (1, ts("2020-03-01T09:05:00"), "browser", "video", "o2"),
    (1, ts("2020-03-10T12:00:00"), "browser", "problem", "o3"),
    (1, ts("2020-03-30T23:59:59"), "browser", "page_close", "o3"),
    (2, ts("2020-02-28T23:59:59"), "server", "navigate", "o4"),
    (2, ts("2020-02-29T00:00:01"), "server", "wiki", None),
    (3, ts("2020-04-02T08:00:00"), "mobile", "quiz", None),
    (4, ts("2020-03-05T10:00:00"), "server", "discussion", "o5"),
    (6, None, "server", "access", "o1"),
]
ENROLLMENT_ROWS = [(1, "u1", "c1"), (2, "u1", "c2"), (3, "u2", "c1"), (4, "u3", "c9"), (5, "u4", "c1")]
CALENDAR_ROWS = [
    ("c1", dt.date(2020, 3, 1), dt.date(2020, 3, 30)),
    ("c1", dt.date(2020, 3, 1), dt.date(2020, 3, 30)),
    ("c2", dt.date(2020, 2, 1), dt.date(2020, 3, 1)),
]
LABEL_ROWS = [(1, 0), (2, 1), (3, 1), (4, 1), (5, 1), (4, 1), (7, 0), (8, None), (9, 2)]

# key, then the 15 model inputs in order (None is null).
EXPECTED = {
    1: (5, 3, 3, 2, 1, 1, 0, 1, 0, 0, 2, 3, 0, 29, 5 / 3),
    2: (2, 2, 1, 0, 0, 0, 1, 0, 0, 1, 2, 0, 1, 1, 1.0),
    3: (1, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, -3, 0, 1.0),
    4: (1, 1, 1, 0, 0, 0, 0, 0, 1, 0, 1, 0, None, 0, 1.0),
    6: (1, 0, 1, 1, 0, 0, 0, 0, 0, 0, 1, 0, None, None, None),
}


@pytest.fixture(scope="module")
def tables(spark):
    return (
        spark.createDataFrame(LOG_ROWS, LOG_SCHEMA),
        spark.createDataFrame(ENROLLMENT_ROWS, ENROLLMENT_SCHEMA),
        spark.createDataFrame(CALENDAR_ROWS, CALENDAR_SCHEMA),
        spark.createDataFrame(LABEL_ROWS, LABEL_SCHEMA),
    )


def test_golden_features(tables):
    log, enrollments, calendar, _ = tables
    rows = {r["enrollment_id"]: r for r in engagement_features(log, enrollments, calendar).collect()}
    assert set(rows) == set(EXPECTED)
    for key, want in EXPECTED.items():
        got = tuple(rows[key][c] for c in FEATURES)
        for g, w in zip(got, want):
            assert (g is None and w is None) or g == pytest.approx(w)
    assert rows[6]["course_id"] is None and rows[6]["first_event_time"] is None
    assert rows[4]["course_id"] == "c9" and rows[4]["to"] is None


def test_features_ignore_partitioning(tables):
    log, enrollments, calendar, _ = tables
    a = engagement_features(log, enrollments, calendar).collect()
    b = engagement_features(log.repartition(7).orderBy(F.rand(3)), enrollments, calendar).collect()
    assert sorted(a) == sorted(b)


def test_calendar_keeps_every_enrollment_once(tables):
    _, enrollments, calendar, _ = tables
    rows = enrollment_calendar(enrollments, calendar).collect()
    assert len(rows) == len(ENROLLMENT_ROWS)


def test_labels_are_validated_and_joined(tables):
    log, enrollments, calendar, truth = tables
    features = engagement_features(log, enrollments, calendar)
    assert sorted(r["enrollment_id"] for r in labelled_features(features, truth).collect()) == [1, 2, 3, 4]
    export = {r["enrollment_id"]: r["dropout_label"] for r in dashboard_rows(features, truth).collect()}
    assert export == {1: "Retained", 2: "Dropped Out", 3: "Dropped Out", 4: "Dropped Out"}
    assert len(dashboard_rows(features, truth).columns) == 22


def test_conflicting_labels_are_left_out(spark):
    truth = spark.createDataFrame([(1, 0), (1, 1), (2, 1), (2, 1), (3, None)], LABEL_SCHEMA)
    assert [tuple(r) for r in valid_labels(truth).collect()] == [(2, 1)]


def test_label_join_coverage(tables):
    log, _, _, truth = tables
    row = label_join_coverage(log, truth).first().asDict()
    assert row == {
        "logged": 5,
        "labelled": 6,
        "matched": 4,
        "log_only": 1,
        "label_only": 2,
        "invalid_label_rows": 2,
        "repeated_label_rows": 1,
    }


# Scores made up for the test: rows 3 and 4 tie; row 5 sits on the threshold and predicts 0.
SCORES = [(1, 1, 0.9), (2, 1, 0.8), (3, 1, 0.6), (4, 0, 0.6), (5, 1, 0.5), (6, 0, 0.3), (7, 1, 0.2), (8, 0, 0.1)]


@pytest.fixture(scope="module")
def scored(spark):
    df = spark.createDataFrame(SCORES, "enrollment_id long, dropout int, score double")
    return df.withColumn("predicted", (F.col("score") > 0.5).cast("int"))


def test_exact_auc_with_ties(spark, scored):
    row = ev.roc_auc(spark, scored).first()
    assert row["auc"] == pytest.approx(11.5 / 15)
    assert (row["positives"], row["negatives"]) == (5, 3)
    flipped = scored.withColumn("score", -F.col("score"))
    assert ev.roc_auc_value(flipped) == pytest.approx(1 - 11.5 / 15)


def test_auc_is_null_for_one_class(spark, scored):
    assert ev.roc_auc(spark, scored.where("dropout = 1")).first()["auc"] is None


def test_confusion_and_report(scored):
    cells = {(r["actual"], r["predicted"]): r["rows"] for r in ev.confusion(scored).collect()}
    assert cells == {(0, 0): 2, (0, 1): 1, (1, 0): 2, (1, 1): 3}
    report = {r["class_label"]: r for r in ev.class_report(scored).collect()}
    expected = {
        "0": (0.5, 2 / 3, 4 / 7, 3),
        "1": (0.75, 0.6, 2 / 3, 5),
        "macro": (0.625, 19 / 30, 0.619048, 8),
        "weighted": (0.65625, 0.625, 0.630952, 8),
    }
    for label, (p, r, f, s) in expected.items():
        row = report[label]
        assert (row["precision"], row["recall"], row["f1"]) == pytest.approx((p, r, f), abs=1e-6)
        assert row["support"] == s
    assert report["accuracy"]["f1"] == pytest.approx(0.625)
    assert report["accuracy"]["precision"] is None


def test_baseline_report(scored):
    report = {r["class_label"]: r for r in ev.baseline_report(scored).collect()}
    assert (report["0"]["precision"], report["0"]["recall"], report["0"]["f1"]) == (0.0, 0.0, 0.0)
    assert report["1"]["recall"] == 1.0
    assert report["1"]["f1"] == pytest.approx(0.769231, abs=1e-6)


def test_weights_and_split_on_fixture(scored):
    weighted = {r["dropout"]: r["weight"] for r in with_class_weight(scored).collect()}
    assert weighted == {0: 1.0, 1: pytest.approx(0.6)}
    split = stratified_split(scored.select("enrollment_id", "dropout"))
    test_rows = split.where("split = 'test'").groupBy("dropout").count().collect()
    assert sorted(tuple(r) for r in test_rows) == [(0, 1), (1, 1)]
    weights = {r["dropout"]: (r["train_rows"], r["weight"]) for r in class_weights(split).collect()}
    assert weights == {0: (2, 1.0), 1: (4, 0.5)}


@pytest.mark.parametrize(
    "score, pct, label, band, action",
    [
        (0.2994, 29.9, "29.9%", "low", "none"),
        (0.2996, 30.0, "30.0%", "medium", "automated nudge"),
        (0.5994, 59.9, "59.9%", "medium", "automated nudge"),
        (0.5996, 60.0, "60.0%", "high", "personal outreach"),
        (None, None, None, None, None),
        (math.nan, None, None, None, None),
    ],
)
def test_risk_band_boundaries(spark, score, pct, label, band, action):
    df = spark.createDataFrame([(score,)], "score double").select(risk_pct("score").alias("p"))
    row = df.select("p", pct_label("p").alias("l"), risk_band("p").alias("b"), risk_action(risk_band("p")).alias("a")).first()
    assert (row["p"], row["l"], row["b"], row["a"]) == (pct, label, band, action)


@pytest.mark.parametrize("events, days, ratio", [(50, 5, 10.0), (50, 0, 50.0), (1, 8, 0.12), (3, 8, 0.38)])
def test_scenario_ratio_rounds_half_even(spark, events, days, ratio):
    df = spark.createDataFrame([(events, days)], "e int, d int")
    assert df.select(scenario_intensity("e", "d")).first()[0] == ratio


def test_quality_by_group(scored):
    rows = {r["g"]: r for r in ev.quality_by_group(scored.withColumn("g", F.lit("all")), "g").collect()}
    row = rows["all"]
    assert (row["rows"], row["dropouts"]) == (8, 5)
    assert row["accuracy"] == pytest.approx(0.625)
    assert (row["recall_dropout"], row["recall_retained"]) == pytest.approx((0.6, 2 / 3))
    assert row["precision_dropout"] == pytest.approx(0.75)
