"""Course and learner rollups on a few rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickpulse.operators import analytics
from clickpulse.operators.features import object_code

T, D = dt.datetime, dt.date


@pytest.fixture(scope="module")
def tables(spark):
    # Rows made up for this test.
    log = spark.createDataFrame(
        [
            (1, T(2026, 3, 1, 9), "server", "access", "o1"),
            (1, T(2026, 3, 1, 9), "server", "access", "o1"),  # delivered twice
            (1, T(2026, 3, 2, 0), "browser", "video", "o2"),
            (2, T(2026, 3, 1, 23), "server", "wiki", None),
            (3, T(2026, 3, 1, 8), "server", "quiz", "o3"),
            (3, None, "server", "access", "o1"),
            (9, T(2026, 3, 1, 8), "server", "access", "o4"),  # no such enrollment
        ],
        "enrollment_id long, time timestamp_ntz, source string, event string, object string",
    )
    enrollments = spark.createDataFrame(
        [(1, "ann", "c1"), (2, "bob", "c1"), (3, "ann", "c2"), (4, None, "c1")],
        "enrollment_id long, username string, course_id string",
    )
    return log, enrollments


def rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_daily_course_activity(tables):
    got = rows(analytics.daily_course_activity(*tables), "course_id", "activity_date", "events", "active_enrollments")
    assert got == {
        ("c1", D(2026, 3, 1), 3, 2),
        ("c1", D(2026, 3, 2), 1, 1),
        ("c2", D(2026, 3, 1), 1, 1),
        (None, D(2026, 3, 1), 1, 1),
    }


def test_learner_days_are_counted_once_over_all_courses(tables):
    got = rows(analytics.learner_engagement_rollup(*tables), "username", "courses", "enrollments", "total_events", "active_days")
    assert got == {("ann", 2, 2, 5, 2), ("bob", 1, 1, 1, 1)}


def test_silent_enrollments_and_orphan_keys(tables):
    assert rows(analytics.silent_enrollments(*tables), "enrollment_id") == {(4,)}
    assert rows(analytics.orphan_log_keys(*tables), "enrollment_id", "rows") == {(9, 1)}


def test_course_summary(tables):
    columns = ("course_id", "enrollments", "learners", "active_enrollments", "total_events", "mean_active_days")
    got = rows(analytics.course_engagement_summary(*tables), *columns)
    assert got == {("c1", 3, 2, 2, 4, 1.5), ("c2", 1, 1, 1, 2, 1.0)}


def test_learning_sessions_split_after_more_than_thirty_minutes(spark):
    times = [T(2026, 3, 1, 23, 50), T(2026, 3, 2, 0, 20), T(2026, 3, 2, 0, 20), T(2026, 3, 2, 0, 50, 1), None]
    log = spark.createDataFrame(
        [(1, t, o) for t, o in zip(times, ["a", "b", None, "a", "a"])], "enrollment_id long, time timestamp_ntz, object string"
    )
    assert {tuple(r) for r in analytics.learning_sessions(log).collect()} == {
        (1, 1, times[0], times[1], 1800.0, 3, 2),
        (1, 2, times[3], times[3], 0.0, 1, 1),
    }


def test_learning_sessions_send_the_log_without_joins(spark):
    log = spark.createDataFrame([(1, T(2026, 3, 1), "a")], "enrollment_id long, time timestamp_ntz, object string")
    plan = analytics.learning_sessions(log)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange hashpartitioning") == 2


def test_object_codes_never_mix_objects(spark):
    log = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "object string")
    assert log.select(object_code(log).alias("code")).agg(F.count("code"), F.count_distinct("code")).first()[:] == (3, 2)
    same_for_all = object_code(log, F.length("object"))
    assert [r[0] for r in log.select(same_for_all).collect()] == ["a", "b", "b", None]
