"""The dashboard export and the end-to-end run of every stage."""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.operators.labels import dashboard_rows
from clickpulse.plans import model as pm
from clickpulse.plans.features import ENGAGEMENT_FEATURES_CTE
from clickpulse.plans.profile import profile_log, profile_small_tables
from clickpulse.plans.store import build_feature_store, feature_store, feature_store_path, outputs, report
from clickpulse.schemas import FEATURE_STORE_COLUMNS
from clickpulse.sources.tables import read_csv, read_table, write_csv

DASHBOARD_EXPORT_SQL = f"""WITH {ENGAGEMENT_FEATURES_CTE},
labels AS (SELECT DISTINCT enrollment_id, dropout FROM dropout_truth WHERE enrollment_id IS NOT NULL)
SELECT {", ".join(f'f."{c}"' for c in FEATURE_STORE_COLUMNS)}, l.dropout,
  CASE WHEN l.dropout = 1 THEN 'Dropped Out' WHEN l.dropout = 0 THEN 'Retained' END AS dropout_label
FROM features f JOIN labels l ON l.enrollment_id = f.enrollment_id"""


def export_schema(features: DataFrame) -> T.StructType:
    """The declared schema of the dashboard CSV: the features, the label and its text."""
    return T.StructType(
        list(features.schema.fields)
        + [T.StructField("dropout", T.IntegerType()), T.StructField("dropout_label", T.StringType())]
    )


def dashboard_export(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Join the feature store to the label rows, write the 22-column CSV (header,
    no index column) as the current export and return it as read back."""
    features = feature_store(spark, folder)
    rows = dashboard_rows(features, read_table(spark, folder, "dropout_truth"))
    store = outputs(spark, folder)
    path = path or store.new_path("dashboard_export")
    write_csv(rows, path, header=True)
    store.record("dashboard_export", store.next_seq("dashboard_export"), path)
    exported = read_csv(spark, path, export_schema(features), header=True, multiline=True)
    size = exported.agg(F.count("*").alias("row_count"), F.lit(len(exported.columns)).alias("column_count"))
    report(spark, folder, dashboard_export_size=size)
    return exported


def dashboard_export_job(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard_export(spark, folder)


@dataclass
class StageLog:
    """Seconds, rows and output location of each stage of a run."""

    rows: list[tuple[int, str, str, int, float]] = field(default_factory=list)

    def record(self, stage: str, output: str, rows: int, started: float) -> None:
        self.rows.append((len(self.rows) + 1, stage, output, rows, round(time.time() - started, 3)))


_STAGE_SCHEMA = T.StructType(
    [
        T.StructField("step", T.IntegerType()),
        T.StructField("stage", T.StringType()),
        T.StructField("output", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("seconds", T.DoubleType()),
    ]
)


def dropout_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Run every stage in order and return one row per stage: profile the log and
    the small tables, build and store the features, train and evaluate the
    model, rank its inputs, and export the dashboard table."""
    stages = StageLog()

    t = time.time()
    log_profile = profile_log(spark, read_table(spark, folder, "activity_log"))
    profile_path = outputs(spark, folder).root
    report(
        spark,
        folder,
        log_summary=log_profile.summary,
        event_frequencies=log_profile.event_frequencies,
        source_frequencies=log_profile.source_frequencies,
    )
    stages.record("log profile", profile_path, 1, t)

    t = time.time()
    small = profile_small_tables(spark, folder)
    report(
        spark,
        folder,
        small_tables=small.summary,
        class_shares=small.class_shares,
        category_frequencies=small.category_frequencies,
    )
    stages.record("small table profile", profile_path, 4, t)

    t = time.time()
    store = build_feature_store(spark, folder)
    stages.record("feature store", feature_store_path(spark, folder), store.count(), t)

    t = time.time()
    run = pm.training_run(spark, folder, refresh=True)
    stages.record("train and evaluate", run.model_path, run.test_scores.count(), t)

    t = time.time()
    ranking = pm.importance_ranking(spark, folder)
    report(spark, folder, feature_importances=ranking)
    stages.record("feature importances", f"{outputs(spark, folder).root}/report_feature_importances", len(pm.input_names(run.model)), t)

    t = time.time()
    export_path = outputs(spark, folder).new_path("dashboard_export")
    exported = dashboard_export(spark, folder, export_path)
    stages.record("dashboard export", export_path, exported.count(), t)

    return spark.createDataFrame(stages.rows, _STAGE_SCHEMA)


def dropout_end_to_end_job(spark: SparkSession, folder: str) -> DataFrame:
    return dropout_end_to_end(spark, folder)
