"""Course, learner, daily and data-quality rollups of the clickstream.

The log is always reduced first, per enrollment or per enrollment and day,
with partial aggregation before its shuffle; only that compact result meets
the enrollment table. A key holding a large share of the log (a crawler)
therefore never reaches a join as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clickpulse.functions.columns import activity_day
from clickpulse.operators.features import course_calendar, event_aggregates, object_code
from clickpulse.operators.labels import valid_labels
from clickpulse.schemas import EVENT_COUNT_COLUMNS, EVENTS, SOURCES

DEFAULT_SKETCH_LG_K = 14


def enrollment_day_events(log: DataFrame, key: str = "enrollment_id") -> DataFrame:
    """Rows per (enrollment, calendar day); rows without a time get a null day."""
    return log.groupBy(key, activity_day("time").alias("activity_date")).agg(
        F.count(F.lit(1)).alias("events")
    )


def per_enrollment_activity(log: DataFrame, key: str = "enrollment_id") -> DataFrame:
    """Rows and distinct active days per logged enrollment."""
    return log.groupBy(key).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(activity_day("time")).alias("active_days"),
    )


def course_engagement_summary(log: DataFrame, enrollments: DataFrame, key: str = "enrollment_id") -> DataFrame:
    """Per course: enrollments, distinct learners, active enrollments, log rows of
    its enrollments and mean active days over its active enrollments."""
    activity = per_enrollment_activity(log, key)
    joined = enrollments.join(activity, key, "left")
    return joined.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("enrollments"),
        F.count_distinct("username").alias("learners"),
        F.count_if(F.col("events").isNotNull()).alias("active_enrollments"),
        F.coalesce(F.sum("events"), F.lit(0)).cast("long").alias("total_events"),
        F.avg("active_days").alias("mean_active_days"),
    )


def learner_engagement_rollup(log: DataFrame, enrollments: DataFrame, key: str = "enrollment_id") -> DataFrame:
    """Per exact non-null username: courses, enrollments, log rows and distinct
    active days over all of the learner's enrollments together.

    Courses and enrollments come from the enrollment table alone. The log is
    reduced to (enrollment, day) rows, which meet the enrollments and are then
    reduced to (learner, day), so active days are a plain count with no
    distinct-count expansion of the joined rows.
    """
    learners = enrollments.where(F.col("username").isNotNull())
    per_learner = learners.groupBy("username").agg(
        F.count_distinct("course_id").alias("courses"), F.count(F.lit(1)).alias("enrollments")
    )
    learner_days = (
        enrollment_day_events(log, key)
        .join(learners.select(key, "username"), key, "inner")
        .groupBy("username", "activity_date")
        .agg(F.sum("events").alias("events"))
        .groupBy("username")
        .agg(F.sum("events").alias("total_events"), F.count("activity_date").alias("active_days"))
    )
    return per_learner.join(learner_days, "username", "left").select(
        "username",
        "courses",
        "enrollments",
        F.coalesce(F.col("total_events"), F.lit(0)).cast("long").alias("total_events"),
        F.coalesce(F.col("active_days"), F.lit(0)).cast("long").alias("active_days"),
    )


def daily_course_activity(log: DataFrame, enrollments: DataFrame, key: str = "enrollment_id") -> DataFrame:
    """Per (course, day) with rows: events and distinct active enrollments.

    Rows without a time are left out; ids without an enrollment form the
    null-course group.
    """
    days = enrollment_day_events(log.where(F.col("time").isNotNull()), key)
    joined = days.join(enrollments.select(key, "course_id"), key, "left")
    return joined.groupBy("course_id", "activity_date").agg(
        F.sum("events").cast("long").alias("events"),
        F.count(F.lit(1)).alias("active_enrollments"),
    )


def event_mix_by_course(log: DataFrame, enrollments: DataFrame, key: str = "enrollment_id") -> DataFrame:
    """Per course: exact counts of each known event type and of all other rows."""
    per_enrollment = log.groupBy(key).agg(F.count(F.lit(1)).alias("rows"), *event_aggregates())
    joined = per_enrollment.join(enrollments.select(key, "course_id"), key, "left")
    sums = [F.sum(c).cast("long").alias(c) for c in EVENT_COUNT_COLUMNS]
    known = sum((F.col(c) for c in EVENT_COUNT_COLUMNS), F.lit(0))
    return (
        joined.groupBy("course_id")
        .agg(F.sum("rows").cast("long").alias("rows"), *sums)
        .select("course_id", *EVENT_COUNT_COLUMNS, (F.col("rows") - known).alias("other_events"))
    )


def dropout_rate_by(labelled: DataFrame, group: str) -> DataFrame:
    """Labelled rows, dropouts and dropout rate per value of `group` (null kept)."""
    return labelled.groupBy(group).agg(
        F.count(F.lit(1)).alias("labelled"),
        F.count_if(F.col("dropout") == 1).alias("dropouts"),
    ).withColumn("dropout_rate", F.col("dropouts") / F.col("labelled"))


def dropout_rate_by_active_days(log: DataFrame, truth: DataFrame, key: str = "enrollment_id") -> DataFrame:
    days = log.groupBy(key).agg(F.count_distinct(activity_day("time")).alias("active_days"))
    return dropout_rate_by(days.join(valid_labels(truth, key), key, "inner"), "active_days")


def recency_by_label(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("dropout", "days_before_course_end").agg(F.count(F.lit(1)).alias("enrollments"))


def silent_enrollments(log: DataFrame, enrollments: DataFrame, key: str = "enrollment_id") -> DataFrame:
    """Enrollment rows whose id never occurs in the log."""
    logged = log.select(key).distinct()
    return enrollments.join(logged, key, "left_anti").select(key, "username", "course_id")


def orphan_log_keys(log: DataFrame, enrollments: DataFrame, key: str = "enrollment_id") -> DataFrame:
    """Non-null log ids without an enrollment, with their log row counts."""
    per_key = log.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return per_key.join(enrollments.select(key), key, "left_anti")


QUALITY_CHECKS = (
    "null_time",
    "null_event",
    "null_source",
    "null_object",
    "unlisted_event",
    "unlisted_source",
    "unknown_enrollment",
    "repeated_row",
    "before_course_start",
    "after_course_end",
)


def log_quality_report(
    log: DataFrame, enrollments: DataFrame, calendar: DataFrame, key: str = "enrollment_id"
) -> DataFrame:
    """Rows failing each check the feature job relies on, one row per check.

    Row-level checks are folded into a per (enrollment, day) pre-aggregate,
    which alone meets the enrollment calendar for the key and date checks.
    Exact repeats need a grouping by all columns.
    """
    ev, src = F.col("event"), F.col("source")
    per_day = log.groupBy(key, activity_day("time").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("time").isNull()).alias("null_time"),
        F.count_if(ev.isNull()).alias("null_event"),
        F.count_if(src.isNull()).alias("null_source"),
        F.count_if(F.col("object").isNull()).alias("null_object"),
        F.count_if(ev.isNotNull() & ~ev.isin(*EVENTS)).alias("unlisted_event"),
        F.count_if(src.isNotNull() & ~src.isin(*SOURCES)).alias("unlisted_source"),
    )
    courses = enrollments.select(key, "course_id").join(course_calendar(calendar), "course_id", "left")
    joined = per_day.join(courses.select(key, F.lit(True).alias("known"), "from", "to"), key, "left")
    row_checks = QUALITY_CHECKS[:6]
    checked = joined.select(
        *row_checks,
        F.when(F.col("known").isNull(), F.col("rows")).alias("unknown_enrollment"),
        F.when(F.col("day") < F.col("from"), F.col("rows")).alias("before_course_start"),
        F.when(F.col("day") > F.col("to"), F.col("rows")).alias("after_course_end"),
        F.lit(None).cast("long").alias("repeated_row"),
    )
    # Exact repeats: rows beyond the first of each group of identical rows.
    repeats = (
        log.groupBy(*log.columns)
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            *[F.lit(None).cast("long").alias(c) for c in QUALITY_CHECKS if c != "repeated_row"],
            (F.col("n") - 1).alias("repeated_row"),
        )
    )
    wide = checked.unionByName(repeats).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in QUALITY_CHECKS]
    )
    return wide.unpivot([], list(QUALITY_CHECKS), "check", "rows")


def approx_distinct(column: str, lg_k: int = DEFAULT_SKETCH_LG_K) -> F.Column:
    """Distinct non-null values from a mergeable HLL sketch.

    Small sets are held as exact coupon lists, so small counts come out exact;
    with lg_k = 14 the relative standard error of large counts is under 1%.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_k))


def approx_distinct_learners(enrollments: DataFrame, lg_k: int = DEFAULT_SKETCH_LG_K) -> DataFrame:
    return enrollments.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("enrollments"), approx_distinct("username", lg_k).alias("learners")
    )


def approx_key_coverage(log: DataFrame, key: str = "enrollment_id", lg_k: int = DEFAULT_SKETCH_LG_K) -> DataFrame:
    return log.agg(F.count(F.lit(1)).alias("row_count"), approx_distinct(key, lg_k).alias("distinct_enrollment_ids"))


def approx_distinct_objects(log: DataFrame, key: str = "enrollment_id", lg_k: int = DEFAULT_SKETCH_LG_K) -> DataFrame:
    return log.groupBy(key).agg(
        F.count(F.lit(1)).alias("total_events"), approx_distinct("object", lg_k).alias("distinct_objects_touched")
    )


__all__ = [
    "QUALITY_CHECKS",
    "approx_distinct",
    "approx_distinct_learners",
    "approx_distinct_objects",
    "approx_key_coverage",
    "course_engagement_summary",
    "daily_course_activity",
    "dropout_rate_by",
    "dropout_rate_by_active_days",
    "enrollment_day_events",
    "event_mix_by_course",
    "learner_engagement_rollup",
    "log_quality_report",
    "orphan_log_keys",
    "per_enrollment_activity",
    "recency_by_label",
    "silent_enrollments",
]


def course_retention_curve(
    log: DataFrame, enrollments: DataFrame, calendar: DataFrame, key: str = "enrollment_id"
) -> DataFrame:
    """Per course and week since the course start: active enrollments, their share
    of the course's enrollments, and events.

    Week 0 holds the first seven days from the course start; activity before
    the start gives negative weeks. Rows without a time, enrollments of courses
    without a start date and log ids without an enrollment are left out.
    """
    days = enrollment_day_events(log.where(F.col("time").isNotNull()), key)
    starts = enrollments.select(key, "course_id").join(course_calendar(calendar), "course_id", "inner")
    week = F.floor(F.datediff("activity_date", "from") / F.lit(7.0)).cast("int")
    weekly = (
        days.join(starts.where(F.col("from").isNotNull()), key, "inner")
        .groupBy("course_id", week.alias("week"))
        .agg(F.count_distinct(key).alias("active_enrollments"), F.sum("events").cast("long").alias("events"))
    )
    sizes = enrollments.groupBy("course_id").agg(F.count(F.lit(1)).alias("enrollments"))
    return weekly.join(sizes, "course_id", "inner").select(
        "course_id",
        "week",
        "active_enrollments",
        "events",
        "enrollments",
        (F.col("active_enrollments") / F.col("enrollments")).alias("active_share"),
    )


def module_engagement(
    log: DataFrame, enrollments: DataFrame, objects: DataFrame, key: str = "enrollment_id"
) -> DataFrame:
    """Per course and module touched by its enrollments: events, distinct
    enrollments, the module's category and whether the course lists it.

    The log is reduced per (enrollment, object) before it meets the
    enrollments; rows without an object or without an enrollment are left out.
    A module listed more than once under a course takes its greatest category.
    """
    touches = log.where(F.col("object").isNotNull()).groupBy(key, "object").agg(F.count(F.lit(1)).alias("events"))
    per_module = (
        touches.join(enrollments.select(key, "course_id"), key, "inner")
        .groupBy("course_id", F.col("object").alias("module_id"))
        .agg(F.sum("events").cast("long").alias("events"), F.count(F.lit(1)).alias("enrollments"))
    )
    listed = objects.groupBy("course_id", "module_id").agg(
        F.max("category").alias("category"), F.lit(True).alias("listed")
    )
    return per_module.join(listed, ["course_id", "module_id"], "left").select(
        "course_id",
        "module_id",
        "category",
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
        "events",
        "enrollments",
    )


def half_hour(time: str = "time") -> F.Column:
    """The number of a time's half-hour of the clock, counted from 1970."""
    return F.datediff(activity_day(time), F.lit("1970-01-01")) * 48 + F.hour(time) * 2 + F.floor(F.minute(time) / 30)


def session_starts(in_order: WindowSpec) -> F.Column:
    """1 where a half-hour with its `first` and `last` time begins a study session, else 0."""
    continues = F.col("first") <= F.lag("last").over(in_order) + F.expr("INTERVAL 30 MINUTES")
    return F.when(continues, 0).otherwise(1)


def learning_sessions(log: DataFrame, key: str = "enrollment_id") -> DataFrame:
    """Each enrollment's study sessions: runs of log rows with no gap above 30 minutes.

    Rows of one half-hour of the clock always share a session, so the log is
    reduced to half-hours and objects before an enrollment's rows are put in
    order, and repeats are no burden. From there on each enrollment stays where it
    is: its rows are sent only twice. Rows without a time are left out.
    """
    timed = log.where(F.col("time").isNotNull()).select(key, "time", half_hour().alias("half_hour"), object_code(log).alias("object"))
    cells = timed.groupBy(key, "half_hour", "object").agg(
        F.min("time").alias("first"), F.max("time").alias("last"), F.count(F.lit(1)).alias("rows")
    )
    in_order = Window.partitionBy(key).orderBy("first")
    latest = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("first") <= latest + F.expr("INTERVAL 30 MINUTES"), 0).otherwise(1)
    numbered = cells.withColumn("starts", starts).withColumn("session_number", F.sum("starts").over(in_order))
    bounds = F.min("first").alias("first"), F.max("last").alias("last"), F.sum("rows").alias("rows")
    length = F.col("end_time") - F.col("start_time")
    return (
        numbered.groupBy(key, "session_number", "object")
        .agg(*bounds)
        .groupBy(key, "session_number")
        .agg(
            F.min("first").alias("start_time"),
            F.max("last").alias("end_time"),
            F.sum("rows").alias("events"),
            F.count("object").alias("distinct_objects"),
        )
        .select(
            key,
            "session_number",
            "start_time",
            "end_time",
            length.cast("interval second").cast("decimal(18,6)").cast("double").alias("duration_seconds"),
            "events",
            "distinct_objects",
        )
    )
