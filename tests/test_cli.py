"""The command-line runner writes a job's result to a new folder."""

from __future__ import annotations

import tempfile

import pytest

from clickpulse.__main__ import main
from tests.conftest import data_folder


def test_runner_writes_job_result(spark):
    out = f"{tempfile.mkdtemp(prefix='clickpulse-test-')}/shapes"
    main(["clickpulse.plans.profile:table_shapes_job", data_folder("sf0.001"), out])
    assert spark.read.parquet(out).count() == 6


def test_runner_refuses_a_folder_it_did_not_write(spark):
    out = f"{tempfile.mkdtemp(prefix='clickpulse-test-')}/existing"
    spark.range(3).write.parquet(out)
    with pytest.raises(Exception):
        main(["clickpulse.plans.profile:table_shapes_job", data_folder("sf0.001"), out])
    assert spark.read.parquet(out).count() == 3
