"""Where jobs keep what they write: the feature store, models, reports and stream state.

Everything lives under the session's shared work root (its checkpoint folder),
in one lasting subfolder per input data folder, so a later process finds it.
Each output is a new version, recorded with the input files it was made from.
Readers take the current version, and rebuild it when the files have changed.
"""

from __future__ import annotations

import hashlib
import os
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators.features import engagement_features
from clickpulse.operators.profile import schema_table
from clickpulse.sources.tables import read_features, read_table, table_path, work_root
from clickpulse.sources.versions import VersionStore

FEATURES_TABLE = "features"
FEATURE_INPUTS = ("activity_log", "enrollments", "course_dates")
LABELLED_INPUTS = (*FEATURE_INPUTS, "dropout_truth")
_STORE_LOCK = threading.RLock()


def dataset_tag(folder: str) -> str:
    """A short stable name for an input data folder."""
    norm = folder.rstrip("/")
    if "://" not in norm:
        norm = os.path.abspath(norm)
    return hashlib.sha1(norm.encode()).hexdigest()[:16]


def dataset_path(spark: SparkSession, folder: str, kind: str) -> str:
    """The lasting output folder of one kind for an input folder."""
    return f"{work_root(spark)}/clickpulse/{dataset_tag(folder)}/{kind}"


def outputs(spark: SparkSession, folder: str) -> VersionStore:
    """All tables, models and reports made from an input folder."""
    return VersionStore(spark, dataset_path(spark, folder, "outputs"))


def input_stamp(spark: SparkSession, folder: str, *tables: str) -> str:
    """A value that changes when a file of these tables is added, removed or written again."""
    files = spark.read.format("binaryFile").load([table_path(folder, t) for t in tables])
    one = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    count, total = files.select("path", "length", "modificationTime").agg(F.count("*"), F.sum(one)).first()
    return f"{count}:{total}"


def publish_folder(spark: SparkSession, folder: str, name: str, tables: dict[str, DataFrame]) -> str:
    """Write tables as a new data folder that every job can read, record it as the
    current `name` of an input folder, and return its path. It is recorded only once all are written."""
    store = outputs(spark, folder)
    path = store.new_path(name)
    for table, rows in tables.items():
        rows.write.mode("errorifexists").parquet(table_path(path, table))
    store.record(name, store.next_seq(name), path)
    return path


def published_folder(spark: SparkSession, folder: str, name: str) -> str:
    """The data folder last published as `name` for an input folder."""
    found = outputs(spark, folder).latest(name)
    if found is None:
        raise ValueError(f"no {name} was made from {folder}")
    return found[1]


def report(spark: SparkSession, folder: str, **tables: DataFrame) -> None:
    """Store small tables that describe a result beside it, as `report_<name>`."""
    for name, table in tables.items():
        outputs(spark, folder).publish(f"report_{name}", table)


def feature_store_path(spark: SparkSession, folder: str) -> str:
    return f"{outputs(spark, folder).root}/{FEATURES_TABLE}"


def build_feature_store(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the engagement features of `folder`, make them the current
    version of the Parquet feature store and return the store as read back.

    A build that stops half-way is never seen. The store's schema and row count
    are reported beside it.
    """
    stamp = input_stamp(spark, folder, *FEATURE_INPUTS)
    features = engagement_features(*(read_table(spark, folder, t) for t in FEATURE_INPUTS))
    with _STORE_LOCK:
        result = outputs(spark, folder).publish(FEATURES_TABLE, features, stamp)
    rows = result.agg(F.count("*").alias("row_count"), F.lit(len(result.columns)).alias("column_count"))
    report(spark, folder, feature_store_schema=schema_table(spark, result), feature_store_size=rows)
    return result


def feature_store(spark: SparkSession, folder: str) -> DataFrame:
    """The current feature store of `folder`, built first if there is none or its input files have changed."""
    with _STORE_LOCK:
        path = outputs(spark, folder).current(FEATURES_TABLE, input_stamp(spark, folder, *FEATURE_INPUTS))
        return read_features(spark, path) if path else build_feature_store(spark, folder)
