"""Declared schemas, vocabularies and model inputs of the clickstream data.

Every table is read with one of these schemas, never by inference, so a
scan costs one pass and types do not drift between files.
"""

from __future__ import annotations

from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("enrollment_id", T.LongType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("object", T.StringType()),
    ]
)

ENROLLMENT_SCHEMA = T.StructType(
    [
        T.StructField("enrollment_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("course_id", T.StringType()),
    ]
)

LABEL_SCHEMA = T.StructType(
    [
        T.StructField("enrollment_id", T.LongType()),
        T.StructField("dropout", T.IntegerType()),
    ]
)

CALENDAR_SCHEMA = T.StructType(
    [
        T.StructField("course_id", T.StringType()),
        T.StructField("from", T.DateType()),
        T.StructField("to", T.DateType()),
    ]
)

OBJECT_SCHEMA = T.StructType(
    [
        T.StructField("course_id", T.StringType()),
        T.StructField("module_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("children", T.StringType()),
        T.StructField("start", T.TimestampNTZType()),
    ]
)

# What-if scenario inputs: each is a whole number with a form range of 0..max.
FORM_MAXIMA = {
    "active_days": 30,
    "total_events": 500,
    "server_events": 300,
    "browser_events": 300,
    "distinct_objects_touched": 100,
    "days_before_course_end": 60,
    "session_span_days": 90,
    "access_count": 300,
    "problem_count": 200,
    "video_count": 200,
    "page_close_count": 200,
    "navigate_count": 200,
    "discussion_count": 100,
    "wiki_count": 50,
}

SCENARIO_SCHEMA = T.StructType(
    [T.StructField("scenario_id", T.LongType())]
    + [T.StructField(name, T.IntegerType()) for name in FORM_MAXIMA]
)

TABLE_SCHEMAS = {
    "activity_log": LOG_SCHEMA,
    "enrollments": ENROLLMENT_SCHEMA,
    "dropout_truth": LABEL_SCHEMA,
    "course_dates": CALENDAR_SCHEMA,
    "course_objects": OBJECT_SCHEMA,
    "risk_scenarios": SCENARIO_SCHEMA,
}

# Known event types and log sources, in output order.
EVENTS = ("access", "problem", "page_close", "navigate", "video", "discussion", "wiki")
SOURCES = ("server", "browser")

EVENT_COUNT_COLUMNS = tuple(f"{e}_count" for e in EVENTS)
SOURCE_COUNT_COLUMNS = tuple(f"{s}_events" for s in SOURCES)

# The 15 model inputs, in the order the model sees them.
FEATURES = (
    "total_events",
    "active_days",
    "distinct_objects_touched",
    *EVENT_COUNT_COLUMNS,
    *SOURCE_COUNT_COLUMNS,
    "days_before_course_end",
    "session_span_days",
    "events_per_active_day",
)

ACTIVITY_COLUMNS = (
    "total_events",
    "active_days",
    "first_event_time",
    "last_event_time",
    "distinct_objects_touched",
)

# The feature store: one row per logged enrollment, 20 columns in order.
FEATURE_STORE_COLUMNS = (
    "enrollment_id",
    *ACTIVITY_COLUMNS,
    *EVENT_COUNT_COLUMNS,
    *SOURCE_COUNT_COLUMNS,
    "course_id",
    "to",
    "days_before_course_end",
    "session_span_days",
    "events_per_active_day",
)

LABEL_TEXT = {1: "Dropped Out", 0: "Retained"}
