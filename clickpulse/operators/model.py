"""The boosted-tree dropout classifier as an MLlib pipeline.

The fitted model is a `PipelineModel` of a `VectorAssembler` and a
`BoostedTreesModel`; the assembler holds the ordered input names, so
importances and scoring always pair values with the names the model was
trained on. Missing inputs are filled with 0 before the pipeline.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.functions.columns import zero_filled
from clickpulse.operators.boosting import fit_boosted_trees
from clickpulse.schemas import FEATURES


def model_inputs(df: DataFrame, keep: Sequence[str] = (), features: Sequence[str] = FEATURES) -> DataFrame:
    """`keep` columns plus the ordered model inputs as doubles, null and NaN as 0.

    A kept column that is also an input appears once, as the input."""
    others = [k for k in keep if k not in features]
    return df.select(*others, *[zero_filled(c).alias(c) for c in features])


def fill_zero(df: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Replace null, and NaN in floating columns, by 0 in `columns`."""
    return df.na.fill(0, list(columns))


def assemble(df: DataFrame, columns: Sequence[str] = FEATURES, output: str = "features") -> DataFrame:
    """Add the ordered model inputs as one vector column (inputs filled with 0 first)."""
    return VectorAssembler(inputCols=list(columns), outputCol=output).transform(fill_zero(df, columns))


def input_array(features: Sequence[str] = FEATURES) -> F.Column:
    """The ordered model inputs of a row as an array of doubles, null and NaN as 0."""
    return F.array(*[zero_filled(c) for c in features])


def fit_classifier(
    train: DataFrame,
    label: str = "dropout",
    features: Sequence[str] = FEATURES,
    weight: str = "weight",
    rounds: int = 200,
    depth: int = 5,
    rate: float = 0.1,
    max_bins: int = 32,
) -> PipelineModel:
    """Fit boosted trees on prepared training rows (inputs filled, `weight` set)."""
    trees = fit_boosted_trees(train, features, label, weight, rounds, depth, rate, max_bins)
    return PipelineModel([VectorAssembler(inputCols=list(features), outputCol="features"), trees])


def input_names(model: PipelineModel) -> list[str]:
    """The ordered input names stored in the model."""
    return list(model.stages[0].getInputCols())


def score(model: PipelineModel, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """`keep` columns plus `score`, the model's class-1 score, for each row."""
    prepared = model_inputs(df, keep, input_names(model))
    return model.transform(prepared).select(
        *keep, vector_to_array("probability").getItem(1).alias("score")
    )


def save_model(model: PipelineModel, path: str, replace: bool = False) -> None:
    """Save the pipeline with its input names; `replace` allows writing over a
    model this caller saved there before."""
    writer = model.write()
    if replace:
        writer = writer.overwrite()
    writer.save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


_IMPORTANCE_SCHEMA = T.StructType(
    [T.StructField("feature", T.StringType(), False), T.StructField("importance", T.DoubleType(), False)]
)


def feature_importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """(feature, importance) for each model input, names taken from the model."""
    names = input_names(model)
    values = model.stages[-1].featureImportances.toArray()
    return spark.createDataFrame([(n, float(v)) for n, v in zip(names, values)], _IMPORTANCE_SCHEMA)


def rank_importances(importances: DataFrame, k: int | None = None, ascending: bool = False) -> DataFrame:
    """Rank 1 for the largest importance (the smallest when `ascending`), ties by
    name, with the running share; `k` keeps the first k ranks.

    One row per model input, so the window is over a handful of rows.
    """
    first = F.asc("importance") if ascending else F.desc("importance")
    order = Window.orderBy(first, F.asc("feature"))
    ranked = importances.select(
        "feature",
        "importance",
        F.row_number().over(order).cast("int").alias("rank"),
        F.sum("importance").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("cumulative_share"),
    )
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked
