"""Jobs on how learners move through courses and when they leave, with SQL statements of the same results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators.drift import drift_report
from clickpulse.operators.features import course_calendar
from clickpulse.operators.history import learner_history
from clickpulse.operators.structure import chapter_reach, module_transitions
from clickpulse.operators.survival import last_days, survival_curve
from clickpulse.plans.features import COURSE_CALENDAR_CTE, ENGAGEMENT_FEATURES_CTE
from clickpulse.plans.store import feature_store
from clickpulse.schemas import FEATURES
from clickpulse.sources.tables import read_table

LATER_COURSES_FROM = "2026-01-01"

CHAPTER_REACH_SQL = """WITH RECURSIVE children AS (
  SELECT DISTINCT course_id, module_id, unnest(string_split(children, ' ')) AS child_id FROM course_objects
), held AS (
  SELECT DISTINCT course_id, module_id AS chapter_id, module_id FROM course_objects WHERE category = 'chapter'
  UNION
  SELECT h.course_id, h.chapter_id, c.child_id FROM held h
  JOIN children c ON c.course_id = h.course_id AND c.module_id = h.module_id WHERE c.child_id <> ''
), touched AS (
  SELECT h.course_id, h.chapter_id, count(*) AS events, count(DISTINCT l.enrollment_id) AS active_enrollments
  FROM activity_log l JOIN enrollments e ON e.enrollment_id = l.enrollment_id
  JOIN held h ON h.course_id = e.course_id AND h.module_id = l.object
  GROUP BY 1, 2
)
SELECT o.course_id, o.module_id AS chapter_id, min(o."start") AS released,
  (SELECT count(*) FROM held h WHERE h.course_id = o.course_id AND h.chapter_id = o.module_id) AS modules,
  coalesce(any_value(t.active_enrollments), 0) AS active_enrollments, coalesce(any_value(t.events), 0) AS events
FROM course_objects o LEFT JOIN touched t ON t.course_id = o.course_id AND t.chapter_id = o.module_id
WHERE o.category = 'chapter' GROUP BY o.course_id, o.module_id"""

MODULE_TRANSITIONS_SQL = """WITH gaps AS (
  SELECT *, "time" - lag("time") OVER (PARTITION BY enrollment_id ORDER BY "time") AS gap
  FROM activity_log WHERE "time" IS NOT NULL
), numbered AS (
  SELECT *, sum(CASE WHEN gap <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
    OVER (PARTITION BY enrollment_id ORDER BY "time" RANGE UNBOUNDED PRECEDING) AS session
  FROM gaps
), steps AS (
  SELECT enrollment_id, object, lead(object) OVER (PARTITION BY enrollment_id, session ORDER BY "time", object) AS next_object
  FROM numbered WHERE object IS NOT NULL
), counts AS (
  SELECT e.course_id, s.object AS module_id, s.next_object AS next_module_id, count(*) AS visits
  FROM steps s LEFT JOIN enrollments e ON e.enrollment_id = s.enrollment_id
  WHERE s.object IS DISTINCT FROM s.next_object GROUP BY 1, 2, 3
)
SELECT *, visits / sum(visits) OVER (PARTITION BY course_id, module_id) AS share FROM counts"""

DROPOUT_SURVIVAL_CURVE_SQL = f"""WITH {ENGAGEMENT_FEATURES_CTE},
labels AS (
  SELECT enrollment_id, min(dropout) AS dropout FROM dropout_truth WHERE dropout IN (0, 1)
  GROUP BY enrollment_id HAVING min(dropout) = max(dropout)
), days AS (
  SELECT f.course_id,
    (CASE WHEN l.dropout = 0 THEN c."to" ELSE least(f.last_event_time::DATE, c."to") END - c."from")::INTEGER AS course_day,
    count(*) FILTER (WHERE l.dropout = 1) AS dropouts, count(*) FILTER (WHERE l.dropout IS DISTINCT FROM 1) AS censored
  FROM features f JOIN course_calendar c ON c.course_id = f.course_id LEFT JOIN labels l ON l.enrollment_id = f.enrollment_id
  WHERE c."from" IS NOT NULL AND f.last_event_time IS NOT NULL GROUP BY 1, 2
), risks AS (
  SELECT *, sum(dropouts + censored) OVER (PARTITION BY course_id ORDER BY course_day DESC)::BIGINT AS at_risk FROM days
)
SELECT course_id, course_day, at_risk, dropouts, censored,
  product(1 - dropouts / at_risk) OVER (PARTITION BY course_id ORDER BY course_day) AS survival
FROM risks"""

_TALL_FEATURES_SQL = "\n  UNION ALL ".join(f"SELECT '{c}' AS feature, {c}::DOUBLE AS v, later FROM rows_compared" for c in FEATURES)

FEATURE_DRIFT_REPORT_SQL = f"""WITH {ENGAGEMENT_FEATURES_CTE},
rows_compared AS (
  SELECT f.*, c."from" >= DATE '{LATER_COURSES_FROM}' AS later
  FROM features f JOIN course_calendar c ON c.course_id = f.course_id WHERE c."from" IS NOT NULL
), tall AS (
  {_TALL_FEATURES_SQL}
), sizes AS (
  SELECT feature, count(*) FILTER (WHERE NOT later) AS earlier_rows, count(*) FILTER (WHERE later) AS later_rows,
    count(*) FILTER (WHERE NOT later AND v IS NULL) AS earlier_missing, count(*) FILTER (WHERE later AND v IS NULL) AS later_missing,
    avg(v) FILTER (WHERE NOT later) AS earlier_mean, avg(v) FILTER (WHERE later) AS later_mean
  FROM tall GROUP BY feature
), curves AS (
  SELECT DISTINCT feature, count(*) FILTER (WHERE NOT later) OVER upto AS e, count(*) FILTER (WHERE later) OVER upto AS l
  FROM tall WHERE v IS NOT NULL WINDOW upto AS (PARTITION BY feature ORDER BY v)
)
SELECT s.*, (SELECT max(abs(e / nullif(earlier_rows - earlier_missing, 0) - l / nullif(later_rows - later_missing, 0)))
  FROM curves c WHERE c.feature = s.feature) AS distance
FROM sizes s"""

LEARNER_HISTORY_FEATURES_SQL = f"""WITH {COURSE_CALENDAR_CTE},
labels AS (
  SELECT enrollment_id, min(dropout) AS dropout FROM dropout_truth WHERE dropout IN (0, 1)
  GROUP BY enrollment_id HAVING min(dropout) = max(dropout)
), e AS (
  SELECT e.enrollment_id, c."from", c."to", l.dropout,
    nullif(translate(trim(e.username, E' \\t\\r\\n'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS learner
  FROM enrollments e LEFT JOIN course_calendar c ON c.course_id = e.course_id LEFT JOIN labels l ON l.enrollment_id = e.enrollment_id
), counts AS (
  SELECT a.enrollment_id, count(*) FILTER (WHERE b."to" < a."from") AS earlier_enrollments,
    count(*) FILTER (WHERE b."from" <= a."to" AND b."to" >= a."from") AS parallel_enrollments,
    count(b.dropout) FILTER (WHERE b."to" < a."from") AS earlier_labelled,
    count(*) FILTER (WHERE b."to" < a."from" AND b.dropout = 1) AS earlier_dropouts
  FROM e a LEFT JOIN e b ON b.learner = a.learner AND b.enrollment_id <> a.enrollment_id GROUP BY a.enrollment_id
)
SELECT *, earlier_dropouts / nullif(earlier_labelled, 0) AS earlier_dropout_rate FROM counts"""


def chapter_reach_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many enrollments touched anything inside each course chapter."""
    return chapter_reach(*(read_table(spark, folder, t) for t in ("activity_log", "enrollments", "course_objects")))


def module_transitions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which module learners open after each one, and how often they stop there."""
    return module_transitions(read_table(spark, folder, "activity_log"), read_table(spark, folder, "enrollments"))


def dropout_survival_curve_job(spark: SparkSession, folder: str) -> DataFrame:
    """The share of each course's learners not yet lost after each course day."""
    truth, calendar = (read_table(spark, folder, t) for t in ("dropout_truth", "course_dates"))
    return survival_curve(last_days(feature_store(spark, folder), truth, calendar))


def feature_drift_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The model's inputs in courses from 2026 on, compared with those of earlier courses."""
    starts = course_calendar(read_table(spark, folder, "course_dates")).select("course_id", "from").where("`from` IS NOT NULL")
    rows = feature_store(spark, folder).join(starts, "course_id")
    return drift_report(rows, F.col("from") >= F.lit(LATER_COURSES_FROM).cast("date"), FEATURES)


def learner_history_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each enrollment with its learner's record from other courses."""
    return learner_history(*(read_table(spark, folder, t) for t in ("enrollments", "course_dates", "dropout_truth")))
