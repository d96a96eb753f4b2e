"""Streaming tables kept exact with Spark's state store.

Exact distinct counts (active days, objects, enrollments) do not merge from
finished rows, and rescanning every earlier batch would cost more with each
batch. Instead, one streaming aggregation keeps, per key, its running totals
and one group per distinct (key, value) pair it has seen, each stamped with
the earliest and latest time of the batches that held it. In update mode a
micro-batch emits only the groups it touched. A pair seen before then carries
two times and a new one carries one, even if the clock was set back in between,
so a table row is refreshed from:

- the running totals, which the state already holds complete;
- the previous distinct counts plus the pairs first seen in this batch.

State grows with distinct pairs, not with rows, and each batch reads and
writes only the state of its own keys. It is kept in RocksDB, off the JVM
heap, unless the session chose another state store. The aggregation combines rows
map-side before its shuffle, so a key holding a large share of the log is
reduced first. Spark records each batch's timestamp in its offset log, so a
replayed batch stamps the same time and records the same table version again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.columns import activity_day
from clickpulse.operators.features import derived_features, event_aggregates, source_aggregates, with_course
from clickpulse.operators.incremental import null_safe_join
from clickpulse.schemas import FEATURE_STORE_COLUMNS
from clickpulse.sources.tables import stored
from clickpulse.sources.versions import VersionStore

TOTALS = "total"
TABLE = "table"

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
HEAP_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def off_heap_state(spark: SparkSession):
    """Start streaming queries with their state in RocksDB rather than on the JVM
    heap, unless the session already chose a provider other than the default.

    The setting is read when a query starts and recorded in its checkpoint, so
    it holds across restarts; the session's own value is restored afterwards.
    """
    current = spark.conf.get(STATE_PROVIDER, None)
    if current not in (None, HEAP_PROVIDER):
        yield
        return
    spark.conf.set(STATE_PROVIDER, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if current is None:
            spark.conf.unset(STATE_PROVIDER)
        else:
            spark.conf.set(STATE_PROVIDER, current)


def tagged_rows(stream: DataFrame, keys: Sequence[str], pairs: dict[str, Column], carry: Sequence[str]) -> DataFrame:
    """Each row once as a totals row (kind 'total', null value) and once per
    distinct-count column whose value is not null (kind = the column's name)."""
    nulls = [F.lit(None).cast(stream.schema[c].dataType).alias(c) for c in carry]
    parts = [stream.select(*keys, F.lit(TOTALS).alias("kind"), F.lit(None).cast("string").alias("value"), *carry)]
    for name, value in pairs.items():
        parts.append(
            stream.where(value.isNotNull()).select(
                *keys, F.lit(name).alias("kind"), value.cast("string").alias("value"), *nulls
            )
        )
    return reduce(DataFrame.unionByName, parts)


def first_seen_aggregation(tagged: DataFrame, keys: Sequence[str], totals: Sequence[Column]) -> DataFrame:
    """The stateful aggregation: running totals per key, and per (key, pair)
    the earliest and latest time of the batches that held it."""
    stamped = tagged.withColumn("_seen", F.current_timestamp())
    return stamped.groupBy(*keys, "kind", "value").agg(
        *totals, F.min("_seen").alias("first_seen"), F.max("_seen").alias("last_seen")
    )


def refreshed_rows(
    changed: DataFrame, previous: DataFrame | None, keys: Sequence[str], total_columns: Sequence[str], pair_names: Sequence[str]
) -> DataFrame:
    """Rows of the keys a batch touched: running totals from the state, and each
    distinct count as its previous value plus the pairs first seen now.

    `changed` is read once, as each reading runs the stateful aggregation again."""
    total, new = F.col("kind") == TOTALS, F.col("first_seen") == F.col("last_seen")
    rows = changed.groupBy(*keys).agg(
        F.count_if(total).alias("_totals"),
        *[F.max(F.when(total, F.col(c))).alias(c) for c in total_columns],
        *[F.count_if((F.col("kind") == n) & new).alias(f"_new_{n}") for n in pair_names],
    ).where("_totals > 0")
    if previous is not None:
        before = previous.select(*keys, *[F.col(n).alias(f"_old_{n}") for n in pair_names])
        rows = null_safe_join(rows, before, keys, "left").drop(*[f"_k_{k}" for k in keys])
    counts = [
        (
            F.coalesce(F.col(f"_new_{n}"), F.lit(0))
            + (F.coalesce(F.col(f"_old_{n}"), F.lit(0)) if previous is not None else F.lit(0))
        ).cast("long").alias(n)
        for n in pair_names
    ]
    return rows.select(*keys, *total_columns, *counts)


def maintain(
    stream: DataFrame,
    store: VersionStore,
    keys: Sequence[str],
    pairs: dict[str, Column],
    carry: Sequence[str],
    totals: Sequence[Column],
    finish: Callable[[DataFrame], DataFrame],
    checkpoint: str,
    on_version: Callable[[DataFrame, DataFrame | None, int], None] | None = None,
) -> DataFrame:
    """Run the stream to the end of its input, recording one version of the
    "table" in `store` per batch, named by the batch id.

    `finish` turns refreshed rows (keys, totals, distinct counts) into table
    rows; `on_version` sees each batch's new rows and the previous version.
    """
    state = first_seen_aggregation(tagged_rows(stream, keys, pairs, carry), keys, totals)
    total_columns = [f.name for f in state.schema.fields if f.name not in (*keys, "kind", "value", "first_seen", "last_seen")]

    def on_batch(changed: DataFrame, batch_id: int) -> None:
        found = store.latest(TABLE, before=batch_id)
        previous = store.spark.read.parquet(found[1]) if found else None
        fresh = stored(finish(refreshed_rows(changed, previous, keys, total_columns, list(pairs))))
        if fresh.isEmpty():
            return
        rows = fresh
        if previous is not None:
            rows = null_safe_join(previous, fresh.select(*keys), keys, "left_anti").unionByName(fresh)
        store.write(TABLE, batch_id, rows)
        if on_version is not None:
            on_version(fresh, previous, batch_id)

    with off_heap_state(stream.sparkSession):
        query = (
            state.writeStream.outputMode("update")
            .foreachBatch(on_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return store.read(TABLE)


def stream_engagement_features(
    stream: DataFrame,
    enrollments: DataFrame,
    calendar: DataFrame,
    store: VersionStore,
    checkpoint: str,
    on_version: Callable[[DataFrame, DataFrame | None, int], None] | None = None,
    key: str = "enrollment_id",
) -> DataFrame:
    """The 20-column feature table, kept current as log rows stream in."""
    totals = [
        F.count_if(F.col("kind") == TOTALS).alias("total_events"),
        F.min("time").alias("first_event_time"),
        F.max("time").alias("last_event_time"),
        *event_aggregates(),
        *source_aggregates(),
    ]
    pairs = {"active_days": activity_day("time"), "distinct_objects_touched": F.col("object")}

    def finish(rows: DataFrame) -> DataFrame:
        return derived_features(with_course(rows, enrollments, calendar, key)).select(*FEATURE_STORE_COLUMNS)

    return maintain(
        stream, store, (key,), pairs, ("time", "event", "source"), totals, finish, checkpoint, on_version
    )


def stream_course_days(
    stream: DataFrame, enrollments: DataFrame, store: VersionStore, checkpoint: str, key: str = "enrollment_id"
) -> DataFrame:
    """Events and distinct active enrollments per (course, day), kept current as
    log rows stream in; ids without an enrollment form the null-course group."""
    timed = stream.where(F.col("time").isNotNull()).join(enrollments.select(key, "course_id"), key, "left")
    with_day = timed.withColumn("activity_date", activity_day("time"))
    totals = [F.count_if(F.col("kind") == TOTALS).alias("events")]
    pairs = {"active_enrollments": F.col(key)}

    def finish(rows: DataFrame) -> DataFrame:
        return rows.select("course_id", "activity_date", "events", "active_enrollments")

    return maintain(with_day, store, ("course_id", "activity_date"), pairs, (), totals, finish, checkpoint)


__all__ = [
    "TABLE",
    "maintain",
    "stream_course_days",
    "stream_engagement_features",
]
