"""Per-enrollment engagement features from the raw clickstream log.

The whole feature block is grouped by enrollment: row counts,
distinct active days and objects, first and last time, and the event-type and
source counts as `count_if` columns. The two exact distinct counts are made from
their own narrow (key, value) rows and put beside the rest. All of them are reduced
map-side before any shuffle, also those of a key with a large share of the log (a crawler).
Only the aggregate, one row per enrollment, meets the enrollment table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.columns import activity_day, intensity, recency_days, span_days
from clickpulse.schemas import (
    ACTIVITY_COLUMNS,
    EVENT_COUNT_COLUMNS,
    EVENTS,
    FEATURE_STORE_COLUMNS,
    SOURCE_COUNT_COLUMNS,
    SOURCES,
)


def object_code(log: DataFrame, code: Column | None = None) -> Column:
    """A short stand-in for `object`, equal for two rows of the log only if their objects are.

    It is a hash of 8 bytes in place of a long id, so that counting distinct
    objects takes less disk. One pass over the log's distinct objects makes
    sure that no two share a hash; if any do, the objects themselves are used.
    """
    code = F.xxhash64("object") if code is None else code
    objects = log.select("object").where("object IS NOT NULL").distinct().select(code.alias("code"))
    shared = objects.groupBy("code").count().where("count > 1")
    return F.when(F.col("object").isNotNull(), code) if shared.isEmpty() else F.col("object")


def activity_by_key(
    log: DataFrame, key: str, more: Sequence[Column] = (), distinct: Sequence[str] = ("active_days", "distinct_objects_touched")
) -> DataFrame:
    """Per key: rows, first and last time, the aggregates `more`, and distinct
    active days and non-null objects.

    Counted in the same aggregate, every distinct object would take room for all
    other columns too, in memory and on disk.
    """
    rest = [F.count(F.lit(1)).alias("total_events"), F.min("time").alias("first_event_time"), F.max("time").alias("last_event_time")]
    values = {name: activity_day("time") if name == "active_days" else object_code(log) for name in distinct}
    blocks = with_distinct_counts(
        log.groupBy(key).agg(*rest, *more), key, {name: log.select(key, value.alias("_value")) for name, value in values.items()}
    )
    first = [c for c in ACTIVITY_COLUMNS if c in blocks.columns]
    return blocks.select(key, *first, *[c for c in blocks.columns if c not in (key, *first)])


def with_distinct_counts(blocks: DataFrame, key: str, pairs: dict[str, DataFrame]) -> DataFrame:
    """Add to one row per key how many distinct non-null values it has in each table of (key, value) rows."""
    others = [c for c in blocks.columns if c != key]
    for name, rows in pairs.items():
        found = rows.where(F.col(rows.columns[1]).isNotNull()).distinct().groupBy(key).agg(F.count(F.lit(1)).alias(name))
        blocks = blocks.unionByName(found, allowMissingColumns=True)
    counts = [F.coalesce(F.max(c), F.lit(0)).alias(c) for c in pairs]
    return blocks.groupBy(key).agg(*[F.max(c).alias(c) for c in others], *counts)


def category_aggregates(column: str, values: Sequence[str], suffix: str) -> list[Column]:
    """Zero-filled count per listed value; matching is exact (case and spaces count).

    Unlisted and null values fall in no column. One `count_if` per value in the
    same aggregate replaces a pivot, which would cost its own shuffle.
    """
    return [F.count_if(F.col(column) == F.lit(v)).alias(f"{v}{suffix}") for v in values]


def event_aggregates(event: str = "event") -> list[Column]:
    return category_aggregates(event, EVENTS, "_count")


def source_aggregates(source: str = "source") -> list[Column]:
    return category_aggregates(source, SOURCES, "_events")


def activity_summary(log: DataFrame, key: str = "enrollment_id") -> DataFrame:
    """One row per logged key: rows, active days, first/last time, distinct objects."""
    return activity_by_key(log, key)


def event_type_counts(log: DataFrame, key: str = "enrollment_id") -> DataFrame:
    return log.groupBy(key).agg(*event_aggregates())


def source_counts(log: DataFrame, key: str = "enrollment_id") -> DataFrame:
    return log.groupBy(key).agg(*source_aggregates())


def joined_blocks(log: DataFrame, key: str = "enrollment_id") -> DataFrame:
    """Activity summary, event-type counts and source counts side by side.

    Equal to left-joining the three separate blocks on the key, without the joins.
    """
    return activity_by_key(log, key, [*event_aggregates(), *source_aggregates()])


def join_blocks(base: DataFrame, blocks: Sequence[DataFrame], key: str = "enrollment_id") -> DataFrame:
    """Left-join per-key blocks onto `base`, side by side.

    `joined_blocks` gives the same rows without joins; this form is
    for blocks computed elsewhere.
    """
    out = base
    for block in blocks:
        out = out.join(block, key, "left")
    return out


def course_calendar(calendar: DataFrame) -> DataFrame:
    """One calendar row per course: identical repeats collapse; when a course has
    differing rows, the latest `to` wins, then the latest `from` (nulls last)."""
    latest = F.max(F.struct(F.col("to"), F.col("from"))).alias("latest")
    return calendar.groupBy("course_id").agg(latest).select(
        "course_id", F.col("latest.from").alias("from"), F.col("latest.to").alias("to")
    )


def enrollment_calendar(enrollments: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every enrollment with its course's start and end dates (null when unknown).

    The calendar has one row per course, so the join cannot multiply rows; it
    is a small side that Spark broadcasts when its measured size allows.
    """
    return enrollments.join(course_calendar(calendar), "course_id", "left").select(
        "enrollment_id", "username", "course_id", "from", "to"
    )


def with_course(
    activity: DataFrame, enrollments: DataFrame, calendar: DataFrame, key: str = "enrollment_id"
) -> DataFrame:
    """Left-join course id and course end to per-enrollment rows.

    A logged key without an enrollment keeps its row with a null course.
    """
    courses = enrollment_calendar(enrollments, calendar).select(key, "course_id", "to")
    return activity.join(courses, key, "left")


def derived_features(df: DataFrame) -> DataFrame:
    """Add recency, span and intensity to rows that carry the activity block and `to`."""
    return df.select(
        "*",
        recency_days("to", "last_event_time").alias("days_before_course_end"),
        span_days("first_event_time", "last_event_time").alias("session_span_days"),
        intensity("total_events", "active_days").alias("events_per_active_day"),
    )


def engagement_features(
    log: DataFrame, enrollments: DataFrame, calendar: DataFrame, key: str = "enrollment_id"
) -> DataFrame:
    """The 20-column feature store: one row per distinct logged enrollment."""
    blocks = joined_blocks(log, key)
    return derived_features(with_course(blocks, enrollments, calendar, key)).select(*FEATURE_STORE_COLUMNS)


def recency_span_intensity(
    log: DataFrame, enrollments: DataFrame, calendar: DataFrame, key: str = "enrollment_id"
) -> DataFrame:
    """Per logged enrollment: course, course end, recency, span and intensity."""
    blocks = activity_by_key(log, key, distinct=["active_days"])
    return derived_features(with_course(blocks, enrollments, calendar, key)).select(
        key, "course_id", "to", "days_before_course_end", "session_span_days", "events_per_active_day"
    )


def enrollment_daily_activity(log: DataFrame, key: str = "enrollment_id") -> DataFrame:
    """Events per (enrollment, calendar day) among rows with a time."""
    return (
        log.where(F.col("time").isNotNull())
        .groupBy(key, activity_day("time").alias("activity_date"))
        .agg(F.count(F.lit(1)).alias("events"))
    )


__all__ = [
    "ACTIVITY_COLUMNS",
    "EVENT_COUNT_COLUMNS",
    "SOURCE_COUNT_COLUMNS",
    "activity_by_key",
    "activity_summary",
    "category_aggregates",
    "course_calendar",
    "derived_features",
    "engagement_features",
    "enrollment_calendar",
    "enrollment_daily_activity",
    "event_type_counts",
    "join_blocks",
    "joined_blocks",
    "object_code",
    "recency_span_intensity",
    "source_counts",
    "with_course",
    "with_distinct_counts",
]
