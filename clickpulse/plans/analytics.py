"""Rollup and data-quality jobs, with SQL statements of the same results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.operators import analytics as an
from clickpulse.plans.features import COURSE_CALENDAR_CTE
from clickpulse.schemas import EVENTS, SOURCES
from clickpulse.sources.tables import read_table

COURSE_ENGAGEMENT_SUMMARY_SQL = """WITH a AS (
  SELECT enrollment_id, count(*) AS events, count(DISTINCT CAST("time" AS DATE)) AS active_days
  FROM activity_log GROUP BY enrollment_id
)
SELECT e.course_id, count(*)::BIGINT AS enrollments, count(DISTINCT e.username)::BIGINT AS learners,
  count(a.enrollment_id)::BIGINT AS active_enrollments, coalesce(sum(a.events), 0)::BIGINT AS total_events,
  avg(a.active_days)::DOUBLE AS mean_active_days
FROM enrollments e LEFT JOIN a ON a.enrollment_id = e.enrollment_id
GROUP BY e.course_id"""

LEARNER_ENGAGEMENT_ROLLUP_SQL = """SELECT e.username, count(DISTINCT e.course_id)::BIGINT AS courses,
  count(DISTINCT e.enrollment_id)::BIGINT AS enrollments,
  count(l.enrollment_id)::BIGINT AS total_events,
  count(DISTINCT CAST(l."time" AS DATE))::BIGINT AS active_days
FROM enrollments e LEFT JOIN activity_log l ON l.enrollment_id = e.enrollment_id
WHERE e.username IS NOT NULL
GROUP BY e.username"""

DAILY_COURSE_ACTIVITY_SQL = """SELECT e.course_id, CAST(l."time" AS DATE) AS activity_date,
  count(*)::BIGINT AS events, count(DISTINCT l.enrollment_id)::BIGINT AS active_enrollments
FROM activity_log l LEFT JOIN enrollments e ON e.enrollment_id = l.enrollment_id
WHERE l."time" IS NOT NULL
GROUP BY 1, 2"""

LEARNING_SESSIONS_SQL = """WITH gaps AS (
  SELECT *, "time" - lag("time") OVER (PARTITION BY enrollment_id ORDER BY "time") AS gap
  FROM activity_log WHERE "time" IS NOT NULL
), numbered AS (
  SELECT *, sum(CASE WHEN gap <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
    OVER (PARTITION BY enrollment_id ORDER BY "time" RANGE UNBOUNDED PRECEDING)::BIGINT AS session_number
  FROM gaps
)
SELECT enrollment_id, session_number, min("time") AS start_time, max("time") AS end_time,
  (epoch_us(max("time")) - epoch_us(min("time"))) / 1e6 AS duration_seconds,
  count(*)::BIGINT AS events, count(DISTINCT object)::BIGINT AS distinct_objects
FROM numbered GROUP BY enrollment_id, session_number"""

EVENT_MIX_BY_COURSE_SQL = (
    """SELECT e.course_id, """
    + ", ".join(f"count(*) FILTER (WHERE l.event = '{v}')::BIGINT AS {v}_count" for v in EVENTS)
    + ", count(*) FILTER (WHERE l.event IS NULL OR l.event NOT IN ("
    + ", ".join(f"'{v}'" for v in EVENTS)
    + """))::BIGINT AS other_events
FROM activity_log l LEFT JOIN enrollments e ON e.enrollment_id = l.enrollment_id
GROUP BY e.course_id"""
)

SILENT_ENROLLMENTS_SQL = """SELECT enrollment_id, username, course_id FROM enrollments e
WHERE NOT EXISTS (SELECT 1 FROM activity_log l WHERE l.enrollment_id = e.enrollment_id)"""

ORPHAN_LOG_KEYS_SQL = """SELECT enrollment_id, count(*)::BIGINT AS rows FROM activity_log l
WHERE enrollment_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM enrollments e WHERE e.enrollment_id = l.enrollment_id)
GROUP BY enrollment_id"""

_EVENT_LIST = ", ".join(f"'{v}'" for v in EVENTS)
_SOURCE_LIST = ", ".join(f"'{v}'" for v in SOURCES)

LOG_QUALITY_REPORT_SQL = f"""WITH {COURSE_CALENDAR_CTE},
ec AS (SELECT e.enrollment_id, c."from", c."to" FROM enrollments e LEFT JOIN course_calendar c ON c.course_id = e.course_id),
l AS (SELECT l.*, ec.enrollment_id AS known, ec."from", ec."to" FROM activity_log l LEFT JOIN ec ON ec.enrollment_id = l.enrollment_id),
repeats AS (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM activity_log)) AS n FROM activity_log)
SELECT 'null_time' AS "check", count(*) FILTER (WHERE "time" IS NULL)::BIGINT AS rows FROM l
UNION ALL SELECT 'null_event', count(*) FILTER (WHERE event IS NULL) FROM l
UNION ALL SELECT 'null_source', count(*) FILTER (WHERE source IS NULL) FROM l
UNION ALL SELECT 'null_object', count(*) FILTER (WHERE object IS NULL) FROM l
UNION ALL SELECT 'unlisted_event', count(*) FILTER (WHERE event IS NOT NULL AND event NOT IN ({_EVENT_LIST})) FROM l
UNION ALL SELECT 'unlisted_source', count(*) FILTER (WHERE source IS NOT NULL AND source NOT IN ({_SOURCE_LIST})) FROM l
UNION ALL SELECT 'unknown_enrollment', count(*) FILTER (WHERE known IS NULL) FROM l
UNION ALL SELECT 'repeated_row', n FROM repeats
UNION ALL SELECT 'before_course_start', count(*) FILTER (WHERE CAST("time" AS DATE) < "from") FROM l
UNION ALL SELECT 'after_course_end', count(*) FILTER (WHERE CAST("time" AS DATE) > "to") FROM l"""


def _read(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def course_engagement_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return an.course_engagement_summary(*_read(spark, folder, "activity_log", "enrollments"))


def learner_engagement_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    return an.learner_engagement_rollup(*_read(spark, folder, "activity_log", "enrollments"))


def daily_course_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    return an.daily_course_activity(*_read(spark, folder, "activity_log", "enrollments"))


def event_mix_by_course_job(spark: SparkSession, folder: str) -> DataFrame:
    return an.event_mix_by_course(*_read(spark, folder, "activity_log", "enrollments"))


def silent_enrollments_job(spark: SparkSession, folder: str) -> DataFrame:
    return an.silent_enrollments(*_read(spark, folder, "activity_log", "enrollments"))


def orphan_log_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return an.orphan_log_keys(*_read(spark, folder, "activity_log", "enrollments"))


def log_quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return an.log_quality_report(*_read(spark, folder, "activity_log", "enrollments", "course_dates"))


def approx_distinct_learners_job(spark: SparkSession, folder: str) -> DataFrame:
    return an.approx_distinct_learners(read_table(spark, folder, "enrollments"))


def approx_key_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    return an.approx_key_coverage(read_table(spark, folder, "activity_log"))


def approx_distinct_objects_job(spark: SparkSession, folder: str) -> DataFrame:
    return an.approx_distinct_objects(read_table(spark, folder, "activity_log"))


COURSE_RETENTION_CURVE_SQL = f"""WITH {COURSE_CALENDAR_CTE},
days AS (
  SELECT l.enrollment_id, CAST(l."time" AS DATE) AS activity_date, count(*) AS events
  FROM activity_log l WHERE l."time" IS NOT NULL GROUP BY 1, 2
),
starts AS (
  SELECT e.enrollment_id, e.course_id, c."from" FROM enrollments e JOIN course_calendar c ON c.course_id = e.course_id
  WHERE c."from" IS NOT NULL
),
weekly AS (
  SELECT s.course_id, floor((d.activity_date - s."from") / 7.0)::INTEGER AS week,
    count(DISTINCT d.enrollment_id)::BIGINT AS active_enrollments, sum(d.events)::BIGINT AS events
  FROM days d JOIN starts s ON s.enrollment_id = d.enrollment_id
  GROUP BY 1, 2
),
sizes AS (SELECT course_id, count(*)::BIGINT AS enrollments FROM enrollments GROUP BY course_id)
SELECT w.course_id, w.week, w.active_enrollments, w.events, s.enrollments,
  w.active_enrollments / s.enrollments AS active_share
FROM weekly w JOIN sizes s ON s.course_id = w.course_id"""

MODULE_ENGAGEMENT_SQL = """WITH per_module AS (
  SELECT e.course_id, l.object AS module_id, count(*)::BIGINT AS events,
    count(DISTINCT l.enrollment_id)::BIGINT AS enrollments
  FROM activity_log l JOIN enrollments e ON e.enrollment_id = l.enrollment_id
  WHERE l.object IS NOT NULL
  GROUP BY 1, 2
),
listed AS (SELECT course_id, module_id, max(category) AS category FROM course_objects GROUP BY 1, 2)
SELECT p.course_id, p.module_id, o.category, o.module_id IS NOT NULL AS listed, p.events, p.enrollments
FROM per_module p LEFT JOIN listed o ON o.course_id = p.course_id AND o.module_id = p.module_id"""


def course_retention_curve_job(spark: SparkSession, folder: str) -> DataFrame:
    return an.course_retention_curve(*_read(spark, folder, "activity_log", "enrollments", "course_dates"))


def module_engagement_job(spark: SparkSession, folder: str) -> DataFrame:
    return an.module_engagement(*_read(spark, folder, "activity_log", "enrollments", "course_objects"))


def learning_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Study sessions of every enrollment, to measure time spent learning."""
    return an.learning_sessions(read_table(spark, folder, "activity_log"))
