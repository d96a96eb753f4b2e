"""Tables written on the way, where every executor can read them, and how they are handed to Python."""

from __future__ import annotations

from pyspark.sql import SparkSession

from clickpulse.sources.tables import stored

__all__ = ["small_batches", "stored"]


def small_batches(spark: SparkSession) -> None:
    """Hand Python tasks no more than two megabytes at a time.

    Spark's usual ten thousand rows are tens of megabytes of text, and the idle Python
    workers of a long pipeline keep the memory that such a batch took.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 2 << 20)
