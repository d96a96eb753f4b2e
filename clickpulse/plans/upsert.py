"""Build the feature store from an early batch of the log, then merge a later one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators.features import object_code
from clickpulse.operators.incremental import feature_rollup
from clickpulse.plans.store import outputs
from clickpulse.sources.tables import read_table

# Rows before this time form the first batch; later rows and rows without a time, the second.
DEFAULT_CUTOFF = "2026-01-01 00:00:00"


def split_by_time(log: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> tuple[DataFrame, DataFrame]:
    """(rows before the cutoff, every other row including those without a time)."""
    early = F.col("time") < F.lit(cutoff).cast("timestamp_ntz")
    return log.where(early), log.where(~early | F.col("time").isNull())


def feature_store_upsert(spark: SparkSession, folder: str, root: str | None = None, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Write the store from the early batch, merge the later batch into it by
    enrollment (updating and inserting rows) and return the merged store."""
    root = root or outputs(spark, folder).new_path("upsert_store")
    store = feature_rollup(
        spark, root, read_table(spark, folder, "enrollments"), read_table(spark, folder, "course_dates")
    )
    log = read_table(spark, folder, "activity_log")
    early, late = split_by_time(log.withColumn("object", object_code(log)), cutoff)  # objects are only counted
    store.merge(0, early)
    store.merge(1, late)
    return store.read()


def feature_store_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    return feature_store_upsert(spark, folder)
