"""Readers and writers for the clickstream tables and the feature store."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.schemas import TABLE_SCHEMAS

# Timestamps keep microseconds in text form; the default format drops them.
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
DATE_TEXT_FORMAT = "yyyy-MM-dd"

# Options shared by CSV writes and reads so a round trip is lossless:
# no white-space trimming (Spark trims on write by default), RFC 4180 quote
# escaping, an unquoted empty field for null and a quoted one for ''.
_CSV_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": TIMESTAMP_TEXT_FORMAT,
    "timestampFormat": TIMESTAMP_TEXT_FORMAT,
    "dateFormat": DATE_TEXT_FORMAT,
}


# Frees what a query shuffled as soon as it has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Stands for a quoted empty field while reading, as '' itself would be taken for null.
_EMPTY_MARK = "\u0001empty\u0001"

# Output paths this process has written. Only these may be replaced: a write to
# any other existing path fails instead of deleting what is there.
_OWN_OUTPUTS: set[str] = set()


def _save_mode(path: str) -> str:
    return "overwrite" if path in _OWN_OUTPUTS else "errorifexists"


def _claim(path: str) -> None:
    _OWN_OUTPUTS.add(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write `df` to `path`, replacing it only if this process wrote it before."""
    df.write.mode(_save_mode(path)).format(fmt).save(path)
    _claim(path)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the known tables from `folder` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_csv(df: DataFrame, path: str, header: bool = True, single_file: bool = False) -> None:
    """Write `df` as a CSV folder, replacing this process's earlier output at `path`.

    One file per partition keeps the write parallel; `single_file` funnels
    everything through one task and is only for small exports.
    """
    if single_file:
        df = df.coalesce(1)
    (
        df.write.mode(_save_mode(path))
        .options(**_CSV_OPTIONS)
        .option("header", "true" if header else "false")
        .csv(path)
    )
    _claim(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    header: bool = True,
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV folder with a declared schema, or inferred types when none is given.

    Without a header, the first line is data and columns take the schema's names.
    `multiline` allows quoted line breaks; each file is then read by one task.
    """
    reader = (
        spark.read.options(**_CSV_OPTIONS)
        .option("header", "true" if header else "false")
        .option("multiLine", "true" if multiline else "false")
        .option("mode", "FAILFAST")
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    rows = reader.option("emptyValue", _EMPTY_MARK).csv(path)
    texts = [f.name for f in rows.schema.fields if isinstance(f.dataType, T.StringType)]
    return rows.withColumns({c: F.when(F.col(f"`{c}`") == _EMPTY_MARK, "").otherwise(F.col(f"`{c}`")) for c in texts})


def write_features(df: DataFrame, path: str) -> None:
    """Write the feature store as Parquet, replacing the store this process wrote
    there before; an append would double it.

    Files are committed only when every task has finished, so a stopped run
    leaves no success marker. A rerun in a new process writes a complete store
    of its own instead of deleting one it did not write.
    """
    write_table(df, path)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read the Parquet feature store."""
    return spark.read.parquet(path)


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables, models and stream checkpoints this library writes.

    It is the cluster's `spark.checkpoint.dir`. Only a local session without
    one gets a fresh temporary folder, which also becomes its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="clickpulse-")
    sc.setCheckpointDir(local)
    return local


def stored(df: DataFrame) -> DataFrame:
    """Write a table to a new folder under the session's shared work folder and read it back.

    It cuts the plan, survives lost executors and is computed once. The files
    stay, like checkpoints, for results that still read them. What the write
    shuffled is of no more use after it and leaves the disks at once.
    """
    spark, path = df.sparkSession, f"{work_root(df.sparkSession)}/table-{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure reliable checkpoints have a folder, and return it.

    Long iterative jobs must cut their lineage;
    without a checkpoint folder Spark skips those checkpoints silently.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        root = work_root(spark)
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        current = sc.getCheckpointDir()
    return current
