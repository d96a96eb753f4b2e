"""Merged and streamed tables equal the same result computed over the whole log,
whatever the batch boundaries, replays and restarts."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from clickpulse.plans.analytics import DAILY_COURSE_ACTIVITY_SQL
from clickpulse.plans.upsert import split_by_time
from clickpulse.sources.tables import read_table
from clickpulse.sources.versions import VersionStore
from clickpulse.streaming.state import (
    ROCKSDB_PROVIDER,
    STATE_PROVIDER,
    off_heap_state,
    refreshed_rows,
)
from tests.conftest import  data_folder

def scratch():
    return tempfile.mkdtemp(prefix="clickpulse-test-")


def test_split_by_time_keeps_every_row(spark):
    log = read_table(spark, data_folder("odd"), "activity_log")
    early, late = split_by_time(log)
    assert early.count() + late.count() == log.count()
    assert late.where(F.col("time").isNull()).count() == log.where(F.col("time").isNull()).count()


def test_new_days_are_counted_once_after_the_clock_is_set_back(spark):
    """The first batch ran at noon and saw day 1; the second ran at eleven and saw days 1 and 2."""
    schema = "id long, kind string, events long, first_seen string, last_seen string"
    noon, eleven = "2025-01-01 12:00:00", "2025-01-01 11:00:00"

    def batch(*rows):
        frame = spark.createDataFrame(rows, schema)
        return frame.withColumns({c: F.col(c).cast("timestamp") for c in ("first_seen", "last_seen")})

    first = refreshed_rows(batch((1, "total", 1, noon, noon), (1, "days", 0, noon, noon)), None, ["id"], ["events"], ["days"])
    assert [tuple(r) for r in first.collect()] == [(1, 1, 1)]
    changed = batch((1, "total", 3, eleven, noon), (1, "days", 0, eleven, noon), (1, "days", 0, eleven, eleven))
    second = refreshed_rows(changed, first, ["id"], ["events"], ["days"])
    assert [tuple(r) for r in second.collect()] == [(1, 3, 2)]


def test_version_store_appends_and_reads_newest(spark):
    store = VersionStore(spark, f"{scratch()}/store")
    assert store.latest_seq("t") is None
    first = store.write("t", 0, spark.range(3))
    store.write("t", 1, spark.range(5))
    # A replay of batch 1 records a newer copy; the older folders stay on disk.
    store.write("t", 1, spark.range(7))
    assert store.latest_seq("t") == 1 and store.latest_seq("t", before=1) == 0
    assert store.read("t").count() == 7
    assert store.read("t", 0).count() == 3
    assert spark.read.parquet(first).count() == 3
    assert len(store.paths("t")) == 2


def test_state_store_setting_is_scoped(spark):
    before = spark.conf.get(STATE_PROVIDER, None)
    with off_heap_state(spark):
        assert spark.conf.get(STATE_PROVIDER) == ROCKSDB_PROVIDER
    assert spark.conf.get(STATE_PROVIDER, None) == before
