"""Engagement features as of a cut-off: only activity logged before a given
number of days after each course started.

Dropout labels describe what happens late in a course, so a model meant to
warn early must learn from early activity alone. The feature store uses the
whole log; this cut keeps only each enrollment's activity before its course
start plus `days`, and returns the same 20 columns, so the model inputs,
training and scoring apply unchanged.

The log is first reduced to (enrollment, day, object) cells, with partial
aggregation before the shuffle, and only the cells are joined to the
cut-off dates. An enrollment with a large share of the log therefore sends
its cells, not its raw rows, through the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.columns import activity_day
from clickpulse.operators.analytics import dropout_rate_by
from clickpulse.operators.features import enrollment_calendar, object_code
from clickpulse.operators.incremental import activity_partials, features_from_partials
from clickpulse.operators.labels import valid_labels


def cutoff_dates(
    enrollments: DataFrame, calendar: DataFrame, days: int, key: str = "enrollment_id"
) -> DataFrame:
    """One row per enrollment whose course start is known: (key, cutoff), the
    first day no longer counted. An enrollment listed under several courses
    takes the earliest cut-off."""
    starts = enrollment_calendar(enrollments, calendar).where(F.col("from").isNotNull())
    return starts.groupBy(key).agg(F.min(F.date_add("from", days)).alias("cutoff"))


def early_engagement_features(
    log: DataFrame,
    enrollments: DataFrame,
    calendar: DataFrame,
    days: int = 14,
    key: str = "enrollment_id",
) -> DataFrame:
    """The 20 feature columns computed from activity on calendar days before
    course start + `days`; activity before the course start counts.

    Rows without a time cannot be placed before the cut-off and are left out,
    as are enrollments whose course start is unknown and logged keys without
    an enrollment. An enrollment with no activity before its cut-off has no
    row, as in the full feature store.
    """
    if days < 0:
        raise ValueError(f"days must be zero or more, got {days}")
    coded = log.withColumn("object", object_code(log))  # objects are only counted
    early = early_cells(coded, cutoff_dates(enrollments, calendar, days, key), key)
    return features_from_partials(early, enrollments, calendar, key)


def early_cells(log: DataFrame, cutoffs: DataFrame, key: str = "enrollment_id") -> DataFrame:
    """The log's (enrollment, day, object) cells on days before each
    enrollment's cut-off; cells without a day are left out."""
    cells = activity_partials(log, key)
    return (
        cells.join(cutoffs, key, "inner").where(F.col("activity_date") < F.col("cutoff")).drop("cutoff")
    )


def early_dropout_rate_by_active_days(
    log: DataFrame,
    enrollments: DataFrame,
    calendar: DataFrame,
    truth: DataFrame,
    days: int = 14,
    key: str = "enrollment_id",
) -> DataFrame:
    """Labelled enrollments whose course start is known, grouped by their
    distinct active days before the cut-off (0 when they logged nothing
    early): enrollments, dropouts and dropout rate per group."""
    population = cutoff_dates(enrollments, calendar, days, key).join(valid_labels(truth, key), key, "inner")
    # Distinct (enrollment, day) pairs, deduplicated before the shuffle: a hot
    # enrollment contributes one row per active day.
    days_seen = (
        log.select(F.col(key).alias("_k"), activity_day("time").alias("_day")).where(F.col("_day").isNotNull()).distinct()
    )
    early = (F.col(key) == F.col("_k")) & (F.col("_day") < F.col("cutoff"))
    rows = population.join(days_seen, early, "left").groupBy(key, "dropout").agg(F.count("_day").alias("active_days"))
    return dropout_rate_by(rows, "active_days")
