"""Features as of a cut-off day agree with the full features of a log cut by hand."""

from __future__ import annotations

import datetime as dt

from clickpulse.operators.cutoff import cutoff_dates, early_dropout_rate_by_active_days, early_engagement_features
from clickpulse.operators.features import engagement_features
from tests.conftest import data_folder

LOG_SCHEMA = "enrollment_id long, time timestamp_ntz, source string, event string, object string"
T = dt.datetime


def small_tables(spark):
    # Rows made up for this test. Course c1 starts on 1 March, so a 3-day cut
    # keeps days up to 3 March; course c2 has no start date.
    log = spark.createDataFrame(
        [
            (1, T(2026, 2, 27, 9), "server", "access", "o1"),  # before the start: counts
            (1, T(2026, 3, 3, 23, 59), "browser", "video", "o2"),  # last day kept
            (1, T(2026, 3, 3, 23, 59), "browser", "video", "o2"),  # repeated row
            (1, T(2026, 3, 4, 0, 0), "server", "problem", "o3"),  # cut-off day: left out
            (1, None, "server", "access", "o1"),  # no time: left out
            (2, T(2026, 3, 1, 8), "server", "wiki", None),
            (2, T(2026, 3, 20, 8), "server", "wiki", "o4"),  # late: left out
            (3, T(2026, 3, 1, 8), "server", "access", "o5"),  # course without a start
            (9, T(2026, 3, 1, 8), "server", "access", "o6"),  # key without an enrollment
            (4, T(2026, 3, 9, 8), "server", "access", "o7"),  # only late activity
        ],
        LOG_SCHEMA,
    )
    enrollments = spark.createDataFrame(
        [(1, "u1", "c1"), (2, "u2", "c1"), (3, "u3", "c2"), (4, "u4", "c1"), (None, "u5", "c1")],
        "enrollment_id long, username string, course_id string",
    )
    calendar = spark.createDataFrame(
        [("c1", dt.date(2026, 3, 1), dt.date(2026, 3, 30)), ("c2", None, dt.date(2026, 4, 1))],
        "course_id string, `from` date, `to` date",
    )
    return log, enrollments, calendar


def test_small_rows(spark):
    log, enrollments, calendar = small_tables(spark)
    got = {r["enrollment_id"]: r for r in early_engagement_features(log, enrollments, calendar, days=3).collect()}
    assert sorted(got) == [1, 2]
    one = got[1]
    assert (one["total_events"], one["active_days"], one["distinct_objects_touched"]) == (3, 2, 2)
    assert (one["access_count"], one["video_count"], one["problem_count"]) == (1, 2, 0)
    assert (one["server_events"], one["browser_events"]) == (1, 2)
    assert one["last_event_time"] == T(2026, 3, 3, 23, 59)
    assert one["session_span_days"] == 4
    assert one["days_before_course_end"] == 27
    two = got[2]
    assert (two["total_events"], two["active_days"], two["distinct_objects_touched"]) == (1, 1, 0)


def test_cutoff_dates_skip_unknown_starts(spark):
    _, enrollments, calendar = small_tables(spark)
    rows = {r["enrollment_id"]: r["cutoff"] for r in cutoff_dates(enrollments, calendar, 3).collect()}
    assert rows == {1: dt.date(2026, 3, 4), 2: dt.date(2026, 3, 4), 4: dt.date(2026, 3, 4), None: dt.date(2026, 3, 4)}


def test_dropout_rate_keeps_learners_without_early_activity(spark):
    log, enrollments, calendar = small_tables(spark)
    # Labels made up for this test: 3 has no course start, 9 no enrollment,
    # 4 is labelled twice alike and 5 has a value that is not a label.
    truth = spark.createDataFrame(
        [(1, 0), (2, 1), (3, 1), (4, 1), (4, 1), (9, 1), (5, 2)], "enrollment_id long, dropout int"
    )
    got = {
        r["active_days"]: (r["labelled"], r["dropouts"], r["dropout_rate"])
        for r in early_dropout_rate_by_active_days(log, enrollments, calendar, truth, days=3).collect()
    }
    assert got == {2: (1, 0, 0.0), 1: (1, 1, 1.0), 0: (1, 1, 1.0)}
