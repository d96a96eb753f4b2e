"""Append-only, versioned table storage on plain Parquet.

Every write goes to a new folder, and only after it has finished is it
recorded in an append-only manifest as (name, seq, path). Readers take, for
each sequence number, the folder recorded last. A write that stops half-way
is never recorded, a replayed batch simply records a newer folder, and
nothing is ever deleted or written over.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType(), False),
        T.StructField("seq", T.LongType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("source", T.StringType(), True),
    ]
)


@dataclass
class VersionStore:
    """Named tables under `root`, each written once per sequence number."""

    spark: SparkSession
    root: str

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/manifest"

    def new_path(self, name: str) -> str:
        """A folder that nothing has been written to."""
        return f"{self.root}/{name}/attempt={uuid.uuid4().hex}"

    def write(self, name: str, seq: int, df: DataFrame, source: str | None = None) -> str:
        """Write `df` as (name, seq) to a fresh folder, then record it."""
        path = self.new_path(f"{name}/seq={seq}")
        df.write.mode("errorifexists").parquet(path)
        self.record(name, seq, path, source)
        return path

    def publish(self, name: str, df: DataFrame, source: str | None = None) -> DataFrame:
        """Write `df` as the current version of `name` and return it as stored.
        Earlier versions stay readable."""
        return self.spark.read.parquet(self.write(name, self.next_seq(name), df, source))

    def next_seq(self, name: str) -> int:
        latest = self.latest_seq(name)
        return 0 if latest is None else latest + 1

    def current(self, name: str, source: str) -> str | None:
        """The folder of the current version of `name`, if it was made from `source`."""
        recorded = self._recorded(name)
        row = recorded.orderBy(F.desc("seq")).first() if recorded is not None else None
        return row["path"] if row is not None and row["source"] == source else None

    def record(self, name: str, seq: int, path: str, source: str | None = None) -> None:
        """Make a finished folder the version `seq` of `name`. `source` says what it was made from."""
        (
            self.spark.createDataFrame([(name, seq, path, source)], _MANIFEST_SCHEMA)
            .withColumn("recorded_at", F.current_timestamp())
            .write.mode("append")
            .parquet(self.manifest_path)
        )

    def _recorded(self, name: str) -> DataFrame | None:
        try:
            manifest = self.spark.read.parquet(self.manifest_path)
        except AnalysisException:
            return None
        last = F.struct("recorded_at", "path")
        latest = [F.max_by(c, last).alias(c) for c in ("path", "source")]
        return manifest.where(F.col("name") == name).groupBy("seq").agg(*latest)

    def latest(self, name: str, before: int | None = None) -> tuple[int, str] | None:
        """(seq, folder) of the newest recorded version of `name`, or of the newest
        below `before`, from one read of the manifest."""
        recorded = self._recorded(name)
        if recorded is None:
            return None
        if before is not None:
            recorded = recorded.where(F.col("seq") < before)
        row = recorded.orderBy(F.desc("seq")).limit(1).first()
        return (row["seq"], row["path"]) if row is not None else None

    def latest_seq(self, name: str, before: int | None = None) -> int | None:
        """The newest recorded sequence number of `name`, or the newest below `before`."""
        found = self.latest(name, before)
        return found[0] if found else None

    def paths(self, name: str, upto: int | None = None) -> dict[int, str]:
        """The recorded folder of each sequence number (one small row per batch)."""
        recorded = self._recorded(name)
        if recorded is None:
            return {}
        if upto is not None:
            recorded = recorded.where(F.col("seq") <= upto)
        return {r["seq"]: r["path"] for r in recorded.collect()}

    def read(self, name: str, seq: int | None = None) -> DataFrame:
        """One recorded version: `seq`, or the newest."""
        if seq is None:
            found = self.latest(name)
            path = found[1] if found else None
        else:
            path = self.paths(name, seq).get(seq)
        if path is None:
            raise ValueError(f"no {name} version {seq} recorded under {self.root}")
        return self.spark.read.parquet(path)

    def read_upto(self, name: str, upto: int) -> DataFrame | None:
        """All recorded versions up to `upto`, unioned (rows carry their own `seq`)."""
        paths = list(self.paths(name, upto).values())
        return self.spark.read.parquet(*paths) if paths else None
