"""Dropout labels: validation, joining to features and readable text.

The label table is delivered dirty (repeats, nulls, out-of-range values,
conflicting labels, unknown ids). One grouped aggregate turns it into at most
one valid label per enrollment; joins to per-enrollment features are then
key-to-key, so nothing multiplies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.columns import label_text


def valid_labels(truth: DataFrame, key: str = "enrollment_id", label: str = "dropout") -> DataFrame:
    """One label per enrollment: values 0 or 1 only, identical repeats once, and
    enrollments labelled both 0 and 1 left out."""
    return (
        truth.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(label).alias("lo"), F.max(label).alias("hi"))
        .where(F.col("lo") == F.col("hi"))
        .select(key, F.col("lo").cast("int").alias(label))
    )


def with_labels(features: DataFrame, labels: DataFrame, key: str = "enrollment_id") -> DataFrame:
    """Inner join of per-enrollment rows to labels; null keys never match."""
    return features.join(labels, key, "inner")


def labelled_features(features: DataFrame, truth: DataFrame, key: str = "enrollment_id") -> DataFrame:
    """Feature rows of enrollments with one valid label, plus `dropout`."""
    return with_labels(features, valid_labels(truth, key), key)


def dropout_label_text(truth: DataFrame, label: str = "dropout") -> DataFrame:
    """Every label row with readable text: 'Dropped Out', 'Retained' or null."""
    return truth.select("*", label_text(label).alias("dropout_label"))


def dashboard_rows(features: DataFrame, truth: DataFrame, key: str = "enrollment_id") -> DataFrame:
    """Features matched to every distinct label row of their enrollment, with text.

    Identical label rows collapse; differing values (even invalid ones) each
    give a row, and nothing in the features is filled.
    """
    labels = truth.where(F.col(key).isNotNull()).select(key, "dropout").distinct()
    return dropout_label_text(features.join(labels, key, "inner"))


def label_join_coverage(log: DataFrame, truth: DataFrame, key: str = "enrollment_id") -> DataFrame:
    """How logged and validly labelled enrollments overlap, plus label-table defects.

    The two key sets are tagged and grouped once by key instead of joined, and
    the label rows are grouped by (key, label) to count repeats; one global
    aggregate over both gives the single result row.
    """
    logged = log.select(key).where(F.col(key).isNotNull()).select(
        key, F.lit(1).alias("in_log"), F.lit(0).alias("in_labels")
    )
    labelled = valid_labels(truth, key).select(key, F.lit(0).alias("in_log"), F.lit(1).alias("in_labels"))
    keys = (
        logged.unionByName(labelled)
        .groupBy(key)
        .agg(F.max("in_log").alias("in_log"), F.max("in_labels").alias("in_labels"))
        .select("in_log", "in_labels", F.lit(None).cast("long").alias("n"), F.lit(None).cast("boolean").alias("invalid"))
    )
    label_rows = (
        truth.groupBy(key, "dropout")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            F.lit(None).cast("int").alias("in_log"),
            F.lit(None).cast("int").alias("in_labels"),
            "n",
            (F.col("dropout").isNull() | ~F.col("dropout").isin(0, 1)).alias("invalid"),
        )
    )
    both = keys.unionByName(label_rows)
    in_log, in_labels = F.col("in_log") == 1, F.col("in_labels") == 1
    return both.agg(
        F.count_if(in_log).alias("logged"),
        F.count_if(in_labels).alias("labelled"),
        F.count_if(in_log & in_labels).alias("matched"),
        F.count_if(in_log & (F.col("in_labels") == 0)).alias("log_only"),
        F.count_if((F.col("in_log") == 0) & in_labels).alias("label_only"),
        F.coalesce(F.sum(F.when(F.col("invalid"), F.col("n"))), F.lit(0)).cast("long").alias("invalid_label_rows"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("repeated_label_rows"),
    )
