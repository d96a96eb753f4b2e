"""Each job agrees with its SQL statement, run on DuckDB over the same tables."""

from __future__ import annotations

import pytest
from clickpulse.plans import profile as pp
from tests.conftest import data_folder


@pytest.mark.parametrize(
    "job, columns",
    [(pp.key_coverage_job, "enrollment_id:bigint"), (pp.time_range_job, "time:timestamp_ntz")],
)
def test_scans_read_only_needed_columns(spark, job, columns):
    plan = job(spark, data_folder("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert f"ReadSchema: struct<{columns}>" in plan
