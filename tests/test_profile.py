"""Table profiles and log reports on a few rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from clickpulse.operators import analytics, profile

T, D = dt.datetime, dt.date


@pytest.fixture(scope="module")
def log(spark):
    # Rows made up for this test.
    return spark.createDataFrame(
        [
            (1, T(2026, 3, 1, 9), "server", "access", "m1"),
            (1, T(2026, 3, 1, 9), "server", "access", "m1"),  # delivered twice
            (1, T(2026, 3, 9, 7), "browser", "video", "m2"),
            (2, T(2026, 2, 27, 8), "browser", "Video", "m1"),  # before the course, wrong case
            (2, T(2026, 3, 31, 8), "phone", None, "m9"),  # after the course, unknown source
            (None, None, None, "access", None),
            (7, T(2026, 3, 2, 0), "server", "access", "m1"),  # no such enrollment
        ],
        "enrollment_id long, time timestamp_ntz, source string, event string, object string",
    )


@pytest.fixture(scope="module")
def enrollments(spark):
    return spark.createDataFrame([(1, "ann", "c1"), (2, "bob", "c1"), (3, "cy", "c1"), (4, "ann", "c2")], "enrollment_id long, username string, course_id string")


@pytest.fixture(scope="module")
def calendar(spark):
    return spark.createDataFrame([("c1", D(2026, 3, 1), D(2026, 3, 30)), ("c2", None, None)], "course_id string, from date, to date")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_shapes_and_schema(spark, log, calendar):
    assert rows(profile.shape(log, "log")) == [("log", 7, 5)]
    assert rows(profile.table_shapes({"log": log, "none": calendar.where("false")})) == [("log", 7, 5), ("none", 0, 3)]
    assert rows(profile.schema_table(spark, calendar)) == [(1, "course_id", "string"), (2, "from", "date"), (3, "to", "date")]


def test_distinct_counts_treat_null_as_stated(log):
    assert rows(profile.cardinality(log, {"ids": "enrollment_id", "sources": "source"})) == [(3, 3)]
    assert rows(profile.key_coverage(log)) == [(4,)]
    assert rows(profile.key_coverage(log.where("enrollment_id IS NOT NULL"))) == [(3,)]
    assert rows(profile.key_coverage(log.where("false"))) == [(0,)]


def test_frequencies_are_ordered_and_tell_case_apart(log):
    assert rows(profile.frequencies(log, "event")) == [("access", 4), ("Video", 1), ("video", 1), (None, 1)]
    assert rows(profile.frequencies(log, "source", drop_nulls=True)) == [("server", 3), ("browser", 2), ("phone", 1)]
    with pytest.raises(ValueError, match="no column 'colour'"):
        profile.frequencies(log, "colour")


def test_class_shares_leave_out_rows_without_a_label(spark):
    labels = spark.createDataFrame([(1,), (1,), (1,), (0,), (None,)], "dropout int")
    assert sorted(rows(profile.class_shares(labels))) == [(0, 1, 0.25), (1, 3, 0.75)]


def test_time_range_and_missing_values(spark, log):
    assert rows(profile.time_range(log)) == [(T(2026, 2, 27, 8), T(2026, 3, 31, 8))]
    assert rows(profile.null_counts(log)) == [("enrollment_id", 1), ("time", 1), ("source", 1), ("event", 1), ("object", 1)]
    numbers = spark.createDataFrame([(1.0, None), (float("nan"), 2), (None, 3)], "share double, days int")
    assert rows(profile.null_counts(numbers)) == [("share", 2), ("days", 1)]


def test_preview_takes_the_first_rows_in_order(log):
    first = profile.preview(log.select("enrollment_id", "time"), 2, ["enrollment_id", "time"])
    assert rows(first) == [(None, None), (1, T(2026, 3, 1, 9))]
    assert profile.preview(log, 50).count() == 7


def test_quality_report_counts_rows_of_every_check(log, enrollments, calendar):
    assert dict(rows(analytics.log_quality_report(log, enrollments, calendar))) == {
        "null_time": 1,
        "null_event": 1,
        "null_source": 1,
        "null_object": 1,
        "unlisted_event": 1,
        "unlisted_source": 1,
        "unknown_enrollment": 2,
        "repeated_row": 1,
        "before_course_start": 1,
        "after_course_end": 1,
    }


def test_retention_curve_counts_weeks_from_the_course_start(log, enrollments, calendar):
    got = {r.week: (r.active_enrollments, r.events, r.enrollments, r.active_share) for r in analytics.course_retention_curve(log, enrollments, calendar).collect()}
    third = 1 / 3
    assert got == {-1: (1, 1, 3, third), 0: (1, 2, 3, third), 1: (1, 1, 3, third), 4: (1, 1, 3, third)}


def test_module_engagement_marks_modules_the_course_does_not_list(spark, log, enrollments):
    objects = spark.createDataFrame([("c1", "m1", "video"), ("c1", "m1", "chapter"), ("c1", "m2", None), ("c2", "m9", "video")], "course_id string, module_id string, category string")
    assert sorted(rows(analytics.module_engagement(log, enrollments, objects))) == [
        ("c1", "m1", "video", True, 3, 2),
        ("c1", "m2", None, True, 1, 1),
        ("c1", "m9", None, False, 1, 1),
    ]
