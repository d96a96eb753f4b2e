"""Course structure, survival, drift, history, calibration and silence on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from clickpulse.operators import calibration, drift, history, structure, survival
from clickpulse.plans.journeys import LATER_COURSES_FROM
from clickpulse.schemas import TABLE_SCHEMAS
from clickpulse.streaming import silence
from tests.conftest import  data_folder


def at(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 1, 1, hour, minute) + dt.timedelta(days=day)


def day(n: int) -> dt.date:
    return at(n).date()


def rows(spark, table: str, *values):
    return spark.createDataFrame(list(values), TABLE_SCHEMAS[table])


def log(spark, *values):
    """Log rows from (enrollment, time, object)."""
    return rows(spark, "activity_log", *((e, t, "server", "video", o) for e, t, o in values))


def test_a_chapter_reaches_everything_below_it(spark):
    objects = rows(
        spark, "course_objects",
        ("c", "top", "chapter", "part  shared gone", None), ("c", "top", "chapter", "part", at(3)), ("c", "part", "vertical", "leaf top", None),
        ("c", "leaf", "video", None, None), ("c", "other", "chapter", "shared", None), ("c", "empty", "chapter", None, None), ("d", "leaf", "chapter", None, None),
    )
    enrollments = rows(spark, "enrollments", (1, "u", "c"), (2, "v", "c"), (3, "w", "d"))
    touches = log(spark, (1, at(1), "leaf"), (1, at(1), "leaf"), (1, None, "gone"), (2, at(1), "shared"), (3, at(1), "leaf"), (9, at(1), "leaf"), (2, at(1), None))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in structure.chapter_reach(touches, enrollments, objects).collect()}
    assert got == {("c", "top"): (at(3), 5, 2, 4), ("c", "other"): (None, 2, 1, 1), ("c", "empty"): (None, 1, 0, 0), ("d", "leaf"): (None, 1, 1, 1)}


def test_visits_follow_each_other_within_a_session(spark):
    moves = [
        (1, at(1, 9, 0), "a"), (1, at(1, 9, 5), "a"), (1, at(1, 9, 5), None), (1, at(1, 9, 20), "b"), (1, at(1, 9, 45), "b"), (1, at(1, 10, 14), "a"),
        (1, at(1, 12, 0), "b"), (1, at(1, 12, 0), "a"), (9, at(1), "a"), (1, None, "a"),
    ]
    enrollments = rows(spark, "enrollments", (1, "u", "c"))
    for delivered in (moves, moves + moves[::-1]):
        got = {tuple(r) for r in structure.module_transitions(log(spark, *delivered), enrollments).collect()}
        assert got == {("c", "a", "b", 2, 2 / 3), ("c", "a", None, 1, 1 / 3), ("c", "b", "a", 1, 0.5), ("c", "b", None, 1, 0.5), (None, "a", None, 1, 1.0)}


def test_visits_are_put_in_order_without_the_long_module_ids(spark, capsys):
    enrollments = rows(spark, "enrollments", (1, "ann", "c"))
    moves = structure.module_transitions(log(spark, (1, at(1, 9), "a"), (1, at(1, 9, 5), "b")), enrollments)
    moves.explain("formatted")
    sent = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert sent and not [columns for columns in sent if "time#" in columns and ("object#" in columns or "module_id#" in columns)]


def test_survival_with_ties_and_censoring(spark):
    ends = [(1, 2, True), (2, 2, True), (3, 2, False), (4, 5, True), (5, 9, False), (6, 9, False), (7, -1, True), (8, 9, True)]
    last = spark.createDataFrame([(i, "c", d, gone) for i, d, gone in ends], "enrollment_id long, course_id string, course_day int, dropped boolean")
    got = [tuple(r)[1:5] + (round(r.survival, 9),) for r in survival.survival_curve(last).orderBy("course_day").collect()]
    first, second = 7 / 8, 7 / 8 * 5 / 7
    assert got == [(-1, 8, 1, 0, first), (2, 7, 2, 1, second), (5, 4, 1, 0, round(second * 3 / 4, 9)), (9, 3, 1, 2, round(second * 3 / 4 * 2 / 3, 9))]


def test_last_days_by_label(spark):
    features = spark.createDataFrame(
        [(i, at(last) if last is not None else None, "c", day(30)) for i, last in enumerate([5, 5, 5, 40, None, 5])],
        "enrollment_id long, last_event_time timestamp_ntz, course_id string, to date",
    )
    truth = rows(spark, "dropout_truth", (0, 1), (0, 1), (1, 0), (3, 1), (4, 1), (5, 0), (5, 1))
    calendar = rows(spark, "course_dates", ("c", day(0), day(30)), ("c", day(0), day(30)))
    got = {r.enrollment_id: (r.course_day, r.dropped) for r in survival.last_days(features, truth, calendar).collect()}
    assert got == {0: (5, True), 1: (30, False), 2: (5, False), 3: (30, True), 5: (5, False)}


def test_drift_is_the_greatest_distance_of_the_curves(spark):
    values = [(False, 1.0, 5.0), (False, 2.0, 5.0), (False, None, 5.0), (False, 4.0, 5.0), (True, 2.0, None), (True, -3.5, None), (True, 900.0, None), (True, 800.0, None)]
    table = spark.createDataFrame(values, "later boolean, a double, b double")
    for later, swap in ((F.col("later"), False), (~F.col("later"), True)):
        got = {r.feature: r for r in drift.drift_report(table, later, ["a", "b"]).collect()}
        assert got["a"].distance == pytest.approx(0.5)
        sides = (got["a"].earlier_rows, got["a"].earlier_missing, got["a"].earlier_mean), (got["a"].later_rows, got["a"].later_missing, got["a"].later_mean)
        assert sides[::-1 if swap else 1] == ((4, 1, pytest.approx(7 / 3)), (4, 0, pytest.approx(424.625)))
        assert got["b"].distance is None and {got["b"].earlier_mean, got["b"].later_mean} == {5.0, None}
    same = table.select(F.explode(F.array(F.lit(True), F.lit(False))).alias("later"), "a")
    assert drift.drift_report(same, F.col("later"), ["a"]).first().distance == 0
    assert dt.date.fromisoformat(LATER_COURSES_FROM) == day(0)


def test_history_leaves_out_the_enrollment_itself(spark):
    enrollments = rows(spark, "enrollments", (1, "Ann ", "old"), (2, "ann", "old"), (3, "\tANN", "new"), (4, " ", "new"), (5, None, "old"), (6, "ann", "undated"), (7, "bob", "new"))
    calendar = rows(spark, "course_dates", ("old", day(0), day(20)), ("new", day(21), day(50)), ("undated", None, day(10)))
    truth = rows(spark, "dropout_truth", (1, 1), (2, 0), (3, 1), (6, 1), (6, 0))
    got = {r.enrollment_id: tuple(r)[1:] for r in history.learner_history(enrollments, calendar, truth).collect()}
    none = (0, 0, 0, 0, None)
    assert got == {1: (0, 1, 0, 0, None), 2: (0, 1, 0, 0, None), 3: (3, 0, 2, 1, 0.5), 4: none, 5: none, 6: none, 7: none}


def test_calibration_table_has_all_ranges(spark):
    scores = spark.createDataFrame([(0.2999, 1), (0.3, 0), (0.35, 1), (1.0, 1), (0.99949, 0)], "score double, dropout int")
    got = {r.pct_from: tuple(r)[1:] for r in calibration.calibration_table(scores).collect()}
    assert sorted(got) == list(range(0, 100, 10))
    assert got[30] == ("medium", 3, 2, pytest.approx(2 / 3), pytest.approx((30.0 + 30.0 + 35.0) / 3))
    assert got[90] == ("high", 2, 1, 0.5, pytest.approx(99.95)) and got[20] == ("low", 0, 0, None, None)


def test_calibrated_scores_meet_known_rates(spark):
    known = spark.range(20_000).select((F.col("id") % 100 / 100).alias("score"), (F.rand(5) < F.col("id") % 100 / 200).cast("int").alias("dropout"))
    fitted = calibration.fit_calibration(known)
    got = calibration.with_calibrated_score(spark.range(0, 100, 10).select((F.col("id") / 100).alias("risk_score")), fitted).collect()
    assert all(abs(r.calibrated_score - r.risk_score / 2) < 0.07 for r in got)
    assert sorted(r.calibrated_score for r in got) == [r.calibrated_score for r in sorted(got)]


def test_a_late_row_withdraws_an_alert():
    week = 7 * silence.MICROS_A_DAY
    assert silence.joined_spells([(0, 5), (5 + week + 1, 5 + week + 1)], week) == [(0, 5), (week + 6, week + 6)]
    assert silence.joined_spells([(0, 5), (week + 6, week + 6), (9, 9)], week) == [(0, week + 6)]
    assert silence.joined_spells([(5 + week, 5 + week), (0, 5)], week) == [(0, 5 + week)]
