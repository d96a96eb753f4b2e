"""A clean copy of the clickstream log for later jobs, with its unusable rows set apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.plans.store import outputs, publish_folder
from clickpulse.schemas import LOG_SCHEMA, TABLE_SCHEMAS
from clickpulse.sources.tables import read_table

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

CLEAN_ACTIVITY_LOG_SQL = r"""WITH repaired AS (
  SELECT DISTINCT enrollment_id, time,
    translate(trim(source, E' \t\r\n'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS source,
    translate(trim(event, E' \t\r\n'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS event,
    object
  FROM activity_log)
SELECT r.*, CASE WHEN r.enrollment_id NOT IN (SELECT enrollment_id FROM enrollments) THEN 'unknown_enrollment'
  WHEN r.time IS NULL THEN 'null_time' END AS reject_reason
FROM repaired r"""


def repaired_word(name: str):
    """A word without white space at its ends and with A-Z in lower case."""
    return F.translate(F.trim(F.col(name), F.lit(" \t\r\n")), LETTERS, LETTERS.lower()).alias(name)


def clean_log(log: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Distinct log rows with repaired event and source words, and why a row is
    not usable (`reject_reason`, null for a clean row)."""
    repaired = log.select(*(repaired_word(c) if c in ("event", "source") else c for c in LOG_SCHEMA.names)).distinct()
    known = enrollments.select("enrollment_id", F.lit(True).alias("known")).distinct()
    reason = F.when(F.col("known").isNull(), "unknown_enrollment").when(F.col("time").isNull(), "null_time")
    return repaired.join(known, "enrollment_id", "left").select(*LOG_SCHEMA.names, reason.alias("reject_reason"))


CLEAN_DATA = "clean_data"
OTHER_TABLES = tuple(name for name in TABLE_SCHEMAS if name != "activity_log")


def clean_activity_log_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a copy of the data folder whose log is clean, and return all judged rows.

    Every other job runs on the copy as it does on the input:
    `published_folder(spark, folder, CLEAN_DATA)` is its path. Rows that can't be
    used are stored with their reasons as `log_quarantine`.
    """
    store = outputs(spark, folder)
    judged = store.publish("judged_log", clean_log(read_table(spark, folder, "activity_log"), read_table(spark, folder, "enrollments")))
    clean = {"activity_log": judged.where("reject_reason IS NULL").drop("reject_reason")}
    publish_folder(spark, folder, CLEAN_DATA, clean | {name: read_table(spark, folder, name) for name in OTHER_TABLES})
    store.publish("log_quarantine", judged.where("reject_reason IS NOT NULL"))
    return judged
