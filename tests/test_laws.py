"""Laws the per-enrollment tables obey on the real tables, and the small helpers."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from clickpulse.functions.columns import map_values
from clickpulse.operators import analytics as an
from clickpulse.operators import features as feat
from clickpulse.operators.model import assemble, fill_zero, rank_importances
from clickpulse.operators.split import class_weights, stratified_split
from clickpulse.operators.training import train_and_evaluate, training_rows
from clickpulse.plans import labelled as pl
from clickpulse.schemas import EVENT_COUNT_COLUMNS, FEATURES
from clickpulse.sources.tables import read_table
from tests.conftest import data_folder


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def log(request, spark):
    return read_table(spark, data_folder(request.param), "activity_log")


def test_counts_never_exceed_rows(log):
    blocks = feat.joined_blocks(log)
    events = sum((F.col(c) for c in EVENT_COUNT_COLUMNS), F.lit(0))
    bad = blocks.where(
        (events > F.col("total_events"))
        | (F.col("server_events") + F.col("browser_events") > F.col("total_events"))
        | (F.datediff(F.to_date("last_event_time"), F.to_date("first_event_time")) + 1 < F.col("active_days"))
    )
    assert bad.count() == 0


def test_distinct_objects_take_no_room_for_other_columns(log, capsys):
    feat.joined_blocks(log).explain("formatted")
    sent = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    widths = [len(columns.split(", ")) for columns in sent if "object" in columns or "_value#" in columns]
    assert widths and max(widths) == 2


def test_fused_aggregate_equals_joined_blocks(log):
    fused = feat.joined_blocks(log)
    joined = feat.join_blocks(feat.activity_summary(log), [feat.event_type_counts(log), feat.source_counts(log)])
    assert sorted(fused.collect()) == sorted(joined.select(*fused.columns).collect())


def test_daily_rows_agree_with_summary(log):
    daily = feat.enrollment_daily_activity(log).groupBy("enrollment_id").agg(
        F.count(F.lit(1)).alias("days"), F.sum("events").alias("events")
    )
    timed = log.where(F.col("time").isNotNull()).groupBy("enrollment_id").agg(F.count(F.lit(1)).alias("timed"))
    summary = feat.activity_summary(log).where(F.col("active_days") > 0)
    joined = summary.join(daily, "enrollment_id", "left").join(timed, "enrollment_id", "left")
    assert joined.where((F.col("days") != F.col("active_days")) | (F.col("events") != F.col("timed"))).count() == 0


def test_course_event_mix_adds_up(spark, log):
    enrollments = spark.createDataFrame([], "enrollment_id long, username string, course_id string")
    mix = an.event_mix_by_course(log, enrollments)
    total = sum((F.col(c) for c in (*EVENT_COUNT_COLUMNS, "other_events")), F.lit(0))
    assert mix.select(total.alias("t")).first()["t"] == log.count()


def test_fill_zero_and_assemble(spark):
    df = spark.createDataFrame([(None, float("nan"))], "total_events long, events_per_active_day double")
    filled = fill_zero(df, ["total_events", "events_per_active_day"]).first()
    assert (filled[0], filled[1]) == (0, 0.0)
    full = spark.createDataFrame([tuple([1.0] * 14 + [None])], ", ".join(f"{c} double" for c in FEATURES))
    vec = assemble(full).first()["features"]
    assert list(vec) == [1.0] * 14 + [0.0]


def test_map_values_leaves_others_null(spark):
    df = spark.createDataFrame([(1,), (0,), (2,), (None,)], "v int")
    got = [r[0] for r in df.select(map_values("v", {1: "yes", 0: "no"})).collect()]
    assert got == ["yes", "no", None, None]


def test_ranking_either_direction(spark):
    imp = spark.createDataFrame([("a", 0.5), ("b", 0.2), ("c", 0.3)], "feature string, importance double")
    assert [r["feature"] for r in rank_importances(imp).orderBy("rank").collect()] == ["a", "c", "b"]
    assert [r["feature"] for r in rank_importances(imp, k=2, ascending=True).orderBy("rank").collect()] == ["b", "c"]


def test_train_and_evaluate_on_dataframes(spark):
    folder = data_folder("sf0.01")
    features = feat.engagement_features(
        read_table(spark, folder, "activity_log"),
        read_table(spark, folder, "enrollments"),
        read_table(spark, folder, "course_dates"),
    )
    model, metrics = train_and_evaluate(features, read_table(spark, folder, "dropout_truth"), rounds=5)
    rows = metrics.collect()
    assert len(rows) == 1 + 2 * (1 + 4 * 4)
    assert model.stages[0].getInputCols() == list(FEATURES)


def test_weights_ignore_test_rows(spark):
    labelled = pl.labelled(spark, data_folder("sf0.01"))
    split = stratified_split(labelled.select("enrollment_id", "dropout")).cache()
    flipped = split.withColumn(
        "dropout", F.when(F.col("split") == "test", 1 - F.col("dropout")).otherwise(F.col("dropout"))
    )
    assert sorted(class_weights(split).collect()) == sorted(class_weights(flipped).collect())

    def weights(s):
        rows = training_rows(s.join(labelled.drop("dropout"), "enrollment_id"))
        return {r["dropout"]: r["weight"] for r in rows.select("dropout", "weight").distinct().collect()}

    assert weights(split) == weights(flipped)
