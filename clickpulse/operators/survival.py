"""When learners drop out of a course, counting those whose outcome is unknown."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.operators.features import course_calendar
from clickpulse.operators.labels import valid_labels


def last_days(features: DataFrame, truth: DataFrame, calendar: DataFrame, key: str = "enrollment_id") -> DataFrame:
    """The course day on which each enrollment dropped out or was last known to stay.

    Day 0 is the course start. Dropouts leave on their last active day, retained
    learners stay until the course ends, and the others are followed up to their last
    active day. No day is after the course end. Enrollments without activity or a
    course start are left out.
    """
    starts = course_calendar(calendar).select("course_id", "from").where("`from` IS NOT NULL")
    known = features.where("last_event_time IS NOT NULL").join(starts, "course_id").join(valid_labels(truth, key), key, "left")
    active = F.least(F.to_date("last_event_time"), F.col("to"))
    day = F.when(F.col("dropout") == 0, F.col("to")).otherwise(active)
    return known.select(key, "course_id", F.datediff(day, "from").alias("course_day"), F.col("dropout").eqNullSafe(1).alias("dropped"))


def survival_curve(last: DataFrame) -> DataFrame:
    """Kaplan-Meier curve of each course from its enrollments' last days.

    One row per day on which anyone drops out or is no longer followed. The log
    is long gone here: a course has as many rows as it has days.
    """
    days = last.groupBy("course_id", "course_day").agg(
        F.count_if("dropped").alias("dropouts"), F.count_if(~F.col("dropped")).alias("censored")
    )
    course = Window.partitionBy("course_id").orderBy("course_day")
    later = course.rowsBetween(0, Window.unboundedFollowing)
    at_risk = days.withColumn("at_risk", F.sum(F.col("dropouts") + F.col("censored")).over(later))
    stayed = at_risk.withColumn("stayed", 1 - F.col("dropouts") / F.col("at_risk"))
    survival = F.product("stayed").over(course.rowsBetween(Window.unboundedPreceding, 0))
    return stayed.select("course_id", "course_day", "at_risk", "dropouts", "censored", survival.alias("survival"))
