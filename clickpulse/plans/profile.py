"""Profiling jobs over the raw tables, with SQL statements of the same results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators import profile as prof
from clickpulse.schemas import TABLE_SCHEMAS
from clickpulse.plans.store import outputs, report
from clickpulse.sources.tables import read_csv, read_parquet, read_table, table_path, write_csv

LOG_ORDER = ("enrollment_id", "time", "source", "event", "object")

TABLE_SHAPES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*)::BIGINT AS row_count, {len(schema.fields)}::INTEGER AS column_count FROM {name}"
    for name, schema in TABLE_SCHEMAS.items()
)

LOG_SCHEMA_SQL = """SELECT * FROM (VALUES
  (1, 'enrollment_id', 'bigint'),
  (2, 'time', 'timestamp_ntz'),
  (3, 'source', 'string'),
  (4, 'event', 'string'),
  (5, 'object', 'string')) AS t(position, column_name, data_type)"""

CARDINALITIES_SQL = """SELECT count(DISTINCT username)::BIGINT AS distinct_learners,
  count(DISTINCT course_id)::BIGINT AS distinct_courses FROM enrollments"""

KEY_COVERAGE_SQL = """SELECT count(*)::BIGINT AS distinct_enrollment_ids
FROM (SELECT DISTINCT enrollment_id FROM activity_log)"""

EVENT_FREQUENCIES_SQL = """SELECT event, count(*)::BIGINT AS count FROM activity_log
GROUP BY event ORDER BY count DESC, event ASC NULLS LAST"""

SOURCE_FREQUENCIES_SQL = """SELECT source, count(*)::BIGINT AS count FROM activity_log
GROUP BY source ORDER BY count DESC, source ASC NULLS LAST"""

CATEGORY_FREQUENCIES_SQL = """SELECT category, count(*)::BIGINT AS count FROM course_objects
WHERE category IS NOT NULL GROUP BY category ORDER BY count DESC, category ASC"""

CLASS_SHARES_SQL = """SELECT dropout, count(*)::BIGINT AS rows,
  count(*) / sum(count(*)) OVER () AS share
FROM dropout_truth WHERE dropout IS NOT NULL GROUP BY dropout"""

TIME_RANGE_SQL = """SELECT min("time") AS min_time, max("time") AS max_time FROM activity_log"""

LOG_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL)::BIGINT AS missing FROM activity_log"
    for c in LOG_ORDER
)

LOG_PREVIEW_SQL = """SELECT * FROM activity_log
ORDER BY enrollment_id ASC NULLS FIRST, "time" ASC NULLS FIRST, source ASC NULLS FIRST,
  event ASC NULLS FIRST, object ASC NULLS FIRST
LIMIT 5"""

LOG_ROWS_SQL = """SELECT enrollment_id, "time", source, event, object FROM activity_log"""

LABEL_ROWS_SQL = """SELECT enrollment_id, dropout FROM dropout_truth"""

EVENT_COUNTS_SQL = """SELECT event, count(*)::BIGINT AS count FROM activity_log GROUP BY event"""

LOG_PROFILE_SQL = """SELECT count(*)::BIGINT AS row_count, 5::INTEGER AS column_count,
  (count(DISTINCT enrollment_id) + max(CASE WHEN enrollment_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_enrollment_ids,
  count(DISTINCT event)::BIGINT AS distinct_event_values,
  count(DISTINCT source)::BIGINT AS distinct_source_values,
  min("time") AS min_time, max("time") AS max_time
FROM activity_log"""

SMALL_TABLE_PROFILE_SQL = """SELECT 'enrollments' AS table_name, count(*)::BIGINT AS row_count, 3::INTEGER AS column_count,
  count(DISTINCT username)::BIGINT AS distinct_learners, count(DISTINCT course_id)::BIGINT AS distinct_courses
FROM enrollments
UNION ALL SELECT 'dropout_truth', count(*)::BIGINT, 2, NULL, NULL FROM dropout_truth
UNION ALL SELECT 'course_objects', count(*)::BIGINT, 5, NULL, NULL FROM course_objects
UNION ALL SELECT 'course_dates', count(*)::BIGINT, 3, NULL, NULL FROM course_dates"""


@dataclass
class LogProfile:
    """The log profile row and its side outputs, all lazy."""

    summary: DataFrame
    schema: DataFrame
    event_frequencies: DataFrame
    source_frequencies: DataFrame
    preview: DataFrame


def profile_log(spark: SparkSession, log: DataFrame) -> LogProfile:
    return LogProfile(
        summary=prof.log_profile(log),
        schema=prof.schema_table(spark, log),
        event_frequencies=prof.frequencies(log, "event"),
        source_frequencies=prof.frequencies(log, "source"),
        preview=prof.preview(log, 5, LOG_ORDER),
    )


@dataclass
class SmallTableProfile:
    """Shapes and cardinalities of the small tables, with their side outputs."""

    summary: DataFrame
    class_shares: DataFrame
    category_frequencies: DataFrame
    previews: dict[str, DataFrame]


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "activity_log")


def log_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """The log profile row; the schema, frequency tables and preview are reported."""
    profile = profile_log(spark, _log(spark, folder))
    report(
        spark,
        folder,
        log_schema=profile.schema,
        event_frequencies=profile.event_frequencies,
        source_frequencies=profile.source_frequencies,
        log_preview=profile.preview,
    )
    return profile.summary


def headerless_labels(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Labels as delivered: written as headerless CSV, then read back with the
    supplied names and types, so the first line stays data."""
    path = path or outputs(spark, folder).new_path("labels_csv")
    write_csv(read_table(spark, folder, "dropout_truth"), path, header=False)
    return read_csv(spark, path, TABLE_SCHEMAS["dropout_truth"], header=False)


def profile_small_tables(spark: SparkSession, folder: str) -> SmallTableProfile:
    enrollments = read_table(spark, folder, "enrollments")
    truth = headerless_labels(spark, folder)
    objects = read_table(spark, folder, "course_objects")
    calendar = read_table(spark, folder, "course_dates")
    first = prof.shape(
        enrollments,
        "enrollments",
        {"distinct_learners": F.count_distinct("username"), "distinct_courses": F.count_distinct("course_id")},
    )
    others = [
        prof.shape(df, name).selectExpr("*", "CAST(NULL AS BIGINT) AS distinct_learners", "CAST(NULL AS BIGINT) AS distinct_courses")
        for name, df in (("dropout_truth", truth), ("course_objects", objects), ("course_dates", calendar))
    ]
    summary = first
    for o in others:
        summary = summary.unionByName(o)
    return SmallTableProfile(
        summary=summary,
        class_shares=prof.class_shares(truth),
        category_frequencies=prof.frequencies(objects, "category", drop_nulls=True),
        previews={
            "enrollments": prof.preview(enrollments, 5, ("enrollment_id",)),
            "dropout_truth": prof.preview(truth, 5, ("enrollment_id", "dropout")),
            "course_objects": prof.preview(objects, 5, ("course_id", "module_id")),
            "course_dates": prof.preview(calendar, 5, ("course_id", "to")),
        },
    )


def small_table_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Shapes and cardinalities; label shares, categories and previews are reported."""
    profile = profile_small_tables(spark, folder)
    report(spark, folder, class_shares=profile.class_shares, category_frequencies=profile.category_frequencies)
    report(spark, folder, **{f"{name}_preview": preview for name, preview in profile.previews.items()})
    return profile.summary


def table_shapes_job(spark: SparkSession, folder: str) -> DataFrame:
    return prof.table_shapes({name: read_table(spark, folder, name) for name in TABLE_SCHEMAS})


def log_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    """The columns and types of the log's files, columns beyond the declared ones included."""
    return prof.schema_table(spark, read_parquet(spark, table_path(folder, "activity_log")))


def cardinalities_job(spark: SparkSession, folder: str) -> DataFrame:
    return prof.cardinality(
        read_table(spark, folder, "enrollments"),
        {"distinct_learners": "username", "distinct_courses": "course_id"},
    )


def key_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    return prof.key_coverage(_log(spark, folder))


def event_frequencies_job(spark: SparkSession, folder: str) -> DataFrame:
    return prof.frequencies(_log(spark, folder), "event")


def source_frequencies_job(spark: SparkSession, folder: str) -> DataFrame:
    return prof.frequencies(_log(spark, folder), "source")


def category_frequencies_job(spark: SparkSession, folder: str) -> DataFrame:
    return prof.frequencies(read_table(spark, folder, "course_objects"), "category", drop_nulls=True)


def class_shares_job(spark: SparkSession, folder: str) -> DataFrame:
    return prof.class_shares(read_table(spark, folder, "dropout_truth"))


def time_range_job(spark: SparkSession, folder: str) -> DataFrame:
    return prof.time_range(_log(spark, folder))


def log_null_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return prof.null_counts(_log(spark, folder))


def log_preview_job(spark: SparkSession, folder: str) -> DataFrame:
    return prof.preview(_log(spark, folder), 5, LOG_ORDER)


def csv_roundtrip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the log as CSV with a header to a fresh folder and read it back
    with the declared schema."""
    path = outputs(spark, folder).new_path("log_csv")
    write_csv(_log(spark, folder), path, header=True)
    return read_csv(spark, path, TABLE_SCHEMAS["activity_log"], header=True, multiline=True)


def headerless_labels_read_job(spark: SparkSession, folder: str) -> DataFrame:
    return headerless_labels(spark, folder)
