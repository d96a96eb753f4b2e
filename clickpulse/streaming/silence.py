"""Alerts for learners who fall silent, kept right while the log streams in.

Of each enrollment, only its spells of activity are remembered: a spell ends
where no row follows for a week. A late row may extend, join or split spells, which
moves or withdraws their alerts. Each batch reads and writes the state
of its own enrollments, and appends their new spells to a table.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clickpulse.operators.features import enrollment_calendar
from clickpulse.sources.versions import VersionStore
from clickpulse.streaming.state import off_heap_state

SILENT_DAYS = 7
SPELLS, ALL_SPELLS, ALERTS = "spells", "all_spells", "alerts"
# After so many batches, the newest spells of all enrollments are written together.
BATCHES_A_SNAPSHOT = 20
MICROS_A_DAY = 86_400_000_000
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def micros(time: str) -> Column:
    """A zone-less time as microseconds since 1970."""
    return (F.expr(f"CAST(CAST({time} - {EPOCH} AS INTERVAL SECOND) AS DECIMAL(18, 6))") * 1_000_000).cast("long")


def time_of(micros: str) -> Column:
    return F.expr(f"{EPOCH} + make_dt_interval(0, 0, 0, CAST({micros} AS DECIMAL(24, 6)) / 1000000)")


def days_of_activity(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """First and last time of each enrollment's days, so that an enrollment with very many rows sends few."""
    for batch in batches:
        days = batch.groupby([batch["enrollment_id"], batch["at"] // MICROS_A_DAY], sort=False)["at"].agg(["min", "max"])
        yield pd.DataFrame({"enrollment_id": days.index.get_level_values(0), "first": days["min"].to_numpy(), "last": days["max"].to_numpy()})


def joined_spells(spells: list[tuple[int, int]], silence: int) -> list[tuple[int, int]]:
    """Join spells with no more than `silence` between them."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spells):
        if out and first - out[-1][1] <= silence:
            out[-1] = out[-1][0], max(out[-1][1], last)
        else:
            out.append((first, last))
    return out


def spells_of_activity(stream: DataFrame, days: int = SILENT_DAYS) -> DataFrame:
    """The present spells of every enrollment that has new rows: when each `ended` and when the next one began (`returned`)."""

    def updated(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = list(zip(*state.get)) if state.exists else []
        new = [spell for frame in frames for spell in zip(frame["first"].tolist(), frame["last"].tolist())]
        spells = joined_spells(known + new, days * MICROS_A_DAY)
        firsts, lasts = (list(column) for column in zip(*spells))
        state.update((firsts, lasts))
        yield pd.DataFrame({"enrollment_id": key[0], "ended": lasts, "returned": pd.array([*firsts[1:], None], "Int64")})

    rows = stream.where("enrollment_id IS NOT NULL AND time IS NOT NULL").select("enrollment_id", micros("time").alias("at"))
    return (
        rows.mapInPandas(days_of_activity, "enrollment_id long, first long, last long")
        .groupBy("enrollment_id")
        .applyInPandasWithState(
            updated, "enrollment_id long, ended long, returned long", "firsts array<long>, lasts array<long>", "update", GroupStateTimeout.NoTimeout
        )
    )


def current_spells(store: VersionStore, batch_id: int) -> DataFrame:
    """The newest spells of every enrollment up to a batch."""
    snapshot = store.latest(ALL_SPELLS, before=batch_id)
    paths = [path for seq, path in store.paths(SPELLS, batch_id).items() if snapshot is None or seq > snapshot[0]]
    rows = store.spark.read.parquet(*paths, *([snapshot[1]] if snapshot else []))
    newest = rows.groupBy("enrollment_id").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, ["enrollment_id", "batch_id"], "left_semi")


def silence_alerts(spells: DataFrame, enrollments: DataFrame, calendar: DataFrame, days: int = SILENT_DAYS) -> DataFrame:
    """One alert for each silence of `days` days that was over by the log's latest
    time and during the course. `returned_time` says when the learner came back."""
    latest = spells.agg(F.max("ended").alias("latest"))  # one row
    silent = spells.withColumn("alert", F.col("ended") + days * MICROS_A_DAY).join(F.broadcast(latest), F.col("alert") <= F.col("latest"))
    courses = enrollment_calendar(enrollments, calendar).select("enrollment_id", "course_id", "from", "to")
    timed = silent.join(courses, "enrollment_id").select(
        "enrollment_id", "course_id", "from", "to", time_of("ended").alias("last_event_time"), time_of("alert").alias("alert_time"), time_of("returned").alias("returned_time")
    )
    day = F.to_date("alert_time")
    return timed.where((day <= F.col("to")) & (F.col("from").isNull() | (day >= F.col("from")))).drop("from", "to")


def watch_silence(stream: DataFrame, enrollments: DataFrame, calendar: DataFrame, store: VersionStore, checkpoint: str) -> DataFrame:
    """Read what has arrived and return the alerts as they stand.

    Each batch records its enrollments' spells and then the whole table of alerts
    under its number. A replayed batch records the same again, so restarts
    neither lose nor repeat alerts.
    """

    def record(batch: DataFrame, batch_id: int) -> None:
        store.write(SPELLS, batch_id, batch.withColumn("batch_id", F.lit(batch_id).cast("long")))
        spells = current_spells(store, batch_id)
        if batch_id % BATCHES_A_SNAPSHOT == BATCHES_A_SNAPSHOT - 1:
            store.write(ALL_SPELLS, batch_id, spells)
        store.write(ALERTS, batch_id, silence_alerts(spells, enrollments, calendar))

    with off_heap_state(stream.sparkSession):
        query = (
            spells_of_activity(stream)
            .writeStream.outputMode("update")
            .foreachBatch(record)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return store.read(ALERTS)
