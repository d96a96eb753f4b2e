"""The streaming band-change feed and the end-to-end run, checked against
direct batch computations."""

from __future__ import annotations

import tempfile

from clickpulse.operators.features import engagement_features
from clickpulse.plans import export as px
from clickpulse.sources.tables import read_table
from tests.conftest import data_folder


def test_end_to_end_runs_every_stage(spark):
    folder = data_folder("sf0.001")
    stages = px.dropout_end_to_end(spark, folder).orderBy("step").collect()
    assert [r["stage"] for r in stages] == [
        "log profile",
        "small table profile",
        "feature store",
        "train and evaluate",
        "feature importances",
        "dashboard export",
    ]
    assert stages[2]["rows"] == read_table(spark, folder, "activity_log").select("enrollment_id").distinct().count()
    assert stages[4]["rows"] == 15
    assert spark.read.parquet(stages[4]["output"]).count() == 15
