"""Boosted trees: splits by hand, and what their growth costs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from clickpulse.operators.boosting import best_splits, thresholds
from clickpulse.operators.model import fit_classifier, score


def made_up_rows(spark, n: int):
    x, y = F.pmod(F.xxhash64("id"), F.lit(1000)), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(50))
    noise = F.pmod(F.xxhash64("id", F.lit(2)), F.lit(400))
    rows = spark.range(0, n, 1, 2).select("id", x.cast("double").alias("x"), y.cast("double").alias("y"))
    return rows.withColumn("dropout", (F.col("x") + 10 * F.col("y") + noise > 950).cast("int")).withColumn("weight", F.lit(1.0) + F.col("dropout"))


def test_thresholds_lie_between_neighbouring_values():
    few = np.array([1.0, 2.0, 4.0])
    assert thresholds(np.ones(3), few, few, 32).tolist() == [1.5, 3.0]
    many = np.arange(100.0)
    assert thresholds(np.ones(100), many, many, 4).tolist() == [24.5, 49.5, 74.5]


def test_best_split_parts_the_errors():
    errors, weights = [[[-2.0, -2.0, 4.0]], [[1.0, -1.0, 0.0]]], [[[2.0, 2.0, 2.0]], [[2.0, 2.0, 2.0]]]
    feature, cut, gain, sides = best_splits(np.array([errors, weights]))
    assert (feature[0], cut[0], gain[0]) == (0, 1, 12.0)
    assert sides.tolist() == [[-1.0, 2.0]]


def test_scores_are_those_of_mllib_trees(spark):
    train = made_up_rows(spark, 5000).persist()
    ours = {r["id"]: r["score"] for r in score(fit_classifier(train, features=("x", "y"), rounds=5), train, keep=("id",)).collect()}
    trees = GBTClassifier(labelCol="dropout", weightCol="weight", maxIter=5, maxDepth=5, stepSize=0.1)
    rows = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(train)
    theirs = {r["id"]: r["probability"][1] for r in trees.fit(rows).transform(rows).collect()}
    near = [ours[k] == pytest.approx(theirs[k], abs=1e-6) for k in theirs]
    assert ours.keys() == theirs.keys() and sum(near) >= 0.99 * len(near)


def test_more_rounds_shuffle_nothing_more(spark):
    """A round only adds up sums: each of its passes is a job of one stage."""
    train = made_up_rows(spark, 2000).persist()
    train.count()
    sc, extra = spark.sparkContext, []
    for rounds in (1, 4):
        sc.setJobGroup(f"{rounds} rounds", "grows trees")
        fit_classifier(train, features=("x", "y"), rounds=rounds)
        jobs = [sc.statusTracker().getJobInfo(j) for j in sc.statusTracker().getJobIdsForGroup(f"{rounds} rounds")]
        extra.append(sum(len(job.stageIds) - 1 for job in jobs))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert extra[0] == extra[1]
