"""Outputs that last, inputs that grow, and logs stored as many files."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F
from tests.conftest import TABLES, assert_same_rows, data_folder

from clickpulse.plans import labelled, profile, store
from clickpulse.sources.tables import read_csv, write_csv


@pytest.fixture
def split_log(spark, tmp_path):
    """The smallest tables, with the log as a folder of part files."""
    for t in TABLES:
        if t != "activity_log":
            shutil.copy(f"{data_folder('sf0.001')}/{t}.parquet", tmp_path)
    log = spark.read.parquet(f"{data_folder('sf0.001')}/activity_log.parquet")
    log.repartition(4).write.parquet(f"{tmp_path}/activity_log.parquet")
    return str(tmp_path)


def test_a_store_is_reused_until_its_inputs_change(spark, split_log):
    before = labelled.labelled_features_job(spark, split_log)
    events = before.agg(F.sum("total_events")).first()[0]
    path = store.outputs(spark, split_log).latest("features")
    labelled.labelled_features_job(spark, split_log)
    assert store.outputs(spark, split_log).latest("features") == path
    log = spark.read.parquet(f"{split_log}/activity_log.parquet")
    log.persist().count()
    log.write.mode("append").parquet(f"{split_log}/activity_log.parquet")
    log.unpersist()
    after = labelled.labelled_features_job(spark, split_log)
    assert after.agg(F.sum("total_events")).first()[0] == 2 * events
    assert before.agg(F.sum("total_events")).first()[0] == events


def test_reports_are_stored_without_logging(spark, split_log):
    profile.log_profile_job(spark, split_log).collect()
    stored = store.outputs(spark, split_log).read("report_event_frequencies")
    assert_same_rows(stored.collect(), profile.event_frequencies_job(spark, split_log).collect())


def test_schema_lists_columns_beyond_the_declared_ones(spark, split_log):
    log = spark.read.parquet(f"{split_log}/activity_log.parquet").withColumn("device", F.lit("phone"))
    log.write.parquet(f"{split_log}/more/activity_log.parquet")
    rows = profile.log_schema_job(spark, f"{split_log}/more").collect()
    assert tuple(rows[-1]) == (6, "device", "string")


def test_csv_keeps_empty_strings_apart_from_nulls(spark, tmp_path):
    rows = spark.createDataFrame([("", 1), (None, 2), (' "x",\n', 3)], "a string, b int")
    write_csv(rows, f"{tmp_path}/rows")
    assert_same_rows(read_csv(spark, f"{tmp_path}/rows", rows.schema, multiline=True).collect(), rows.collect())
    inferred = read_csv(spark, f"{tmp_path}/rows", multiline=True)
    assert inferred.dtypes == [("a", "string"), ("b", "int")]
