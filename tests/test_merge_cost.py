"""How often tables are computed, and what is kept of them. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile
from clickpulse.streaming.state import refreshed_rows


def test_a_batch_of_changes_is_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    rows = [(1, "total", 3, 5, 6), (1, "days", None, 5, 5), (1, "days", None, 6, 6), (1, "days", None, 5, 6), (None, "total", 1, 6, 6)]
    schema = "k long, kind string, n long, first_seen long, last_seen long"
    changed = spark.createDataFrame(rows, schema).mapInPandas(counted, schema)
    got = refreshed_rows(changed, None, ["k"], ["n"], ["days"]).collect()
    assert {tuple(r) for r in got} == {(1, 3, 2), (None, 1, 0)}
    assert read.value == len(rows)
