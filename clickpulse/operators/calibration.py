"""How well risk scores match what really happened, and scores corrected by that."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.columns import risk_band, risk_pct

# Scores are counted in this many steps before fitting, as the last step of the fit sees every distinct score in one place.
SCORE_STEPS = 2000


def calibration_table(scores: DataFrame, label: str = "dropout", score: str = "score") -> DataFrame:
    """Real dropout rates of ten ranges of risk percentages, empty ranges included."""
    pct = scores.select(risk_pct(score).alias("pct"), F.col(label).alias("label"))
    counts = pct.groupBy(F.least(F.floor(F.col("pct") / 10) * 10, F.lit(90)).cast("int").alias("pct_from")).agg(
        F.count(F.lit(1)).alias("enrollments"), F.count_if(F.col("label") == 1).alias("dropouts"), F.avg("pct").alias("mean_risk_pct")
    )
    ranges = scores.sparkSession.range(0, 100, 10).select(F.col("id").cast("int").alias("pct_from"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return ranges.join(counts, "pct_from", "left").select(
        "pct_from",
        risk_band("pct_from").alias("band"),
        zero("enrollments"),
        zero("dropouts"),
        (F.col("dropouts") / F.col("enrollments")).alias("dropout_rate"),
        "mean_risk_pct",
    )


def fit_calibration(scores: DataFrame, label: str = "dropout", score: str = "score") -> IsotonicRegressionModel:
    """Learn which dropout rate each score stands for, never falling as scores rise.

    `scores` must be of rows that the scoring model has not learned from.
    """
    step = F.round(F.col(score) * SCORE_STEPS)
    points = scores.where(F.col(label).isNotNull() & F.col(score).isNotNull()).groupBy(step.alias("step")).agg(
        F.avg(score).alias("score"), F.avg(F.col(label).cast("double")).alias("rate"), F.count(F.lit(1)).cast("double").alias("weight")
    )
    return IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="weight", predictionCol="calibrated_score").fit(points)


def with_calibrated_score(scores: DataFrame, model: IsotonicRegressionModel, score: str = "risk_score") -> DataFrame:
    """Add `calibrated_score`, the dropout rate that a score stands for."""
    return model.setFeaturesCol(score).transform(scores)
