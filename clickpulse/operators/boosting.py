"""Gradient-boosted decision trees for two classes, grown by passes over all training rows.

The rows are packed into arrays once, one byte per input, which says between
which thresholds its value lies. For every level of a tree, each task adds up the
errors and weights of its rows by node and byte. Only these sums reach the driver.
Their size depends on the number of inputs and nodes, never on the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Running scores are made anew from all trees after so many rounds, so that a lost one is quickly made again.
ROUNDS_A_REFRESH = 20
# Values that agree in so many leading bits are counted together when thresholds are chosen.
VALUE_BITS = 12


class Rows(NamedTuple):
    """Some training rows: `codes` has a line per input, `label` is -1 or 1."""

    codes: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    score: np.ndarray


class Tree(NamedTuple):
    """A full binary tree: node i leads to 2i+1, or to 2i+2 if its input lies above `cut`."""

    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    leaf: np.ndarray


def nodes_reached(values: np.ndarray, feature: np.ndarray, cut: np.ndarray, levels: int) -> np.ndarray:
    """The node that each column of `values` (a line per input) comes to after so many levels."""
    n = values.shape[1]
    flat, column, node = values.ravel(), np.arange(n), np.zeros(n, np.intp)
    for _ in range(levels):
        node = 2 * node + 1 + (flat.take(feature.take(node) * n + column) > cut.take(node))
    return node


def with_trees(trees: Sequence[Tree], rows: Rows) -> Rows:
    """Add what these trees say to the running scores."""
    score = rows.score
    for tree in trees:
        inner = len(tree.feature)
        score = score + tree.leaf[nodes_reached(rows.codes, tree.feature, tree.cut, inner.bit_length()) - inner]
    return rows._replace(score=score)


def thresholds(weight: np.ndarray, low: np.ndarray, high: np.ndarray, bins: int) -> np.ndarray:
    """At most `bins` - 1 thresholds that part the sorted values of an input into ranges of like weight."""
    between = (high[:-1] + low[1:]) / 2
    if len(between) < bins:
        return between
    step = weight.sum() / bins
    chosen, target, total = [], step, np.cumsum(weight)
    for i, middle in enumerate(between):
        if abs(total[i] - target) < abs(total[i + 1] - target):
            chosen.append(middle)
            target += step
    return np.array(chosen)


def all_thresholds(train: DataFrame, names: Sequence[str], weight: str, bins: int) -> list[np.ndarray]:
    """The thresholds of every input, from all training rows.

    Nearly equal values are counted together, so few counts reach the driver however many values there are.
    """
    values = train.select(F.col(weight).alias("weight"), F.posexplode(F.array(*names)).alias("input", "value"))
    step = F.pow(F.lit(2.0), F.floor(F.log2(F.abs("value"))) - (VALUE_BITS - 1))
    cells = values.groupBy("input", F.floor(F.col("value") / step).alias("cell"), step.alias("step")).agg(
        F.sum("weight").alias("weight"), F.min("value").alias("low"), F.max("value").alias("high")
    )
    found = cells.toPandas().sort_values(["input", "low"])
    if found.empty:
        raise ValueError("there are no training rows")
    return [thresholds(*(g[c].to_numpy() for c in ("weight", "low", "high")), bins) for _, g in found.groupby("input")]


def packed(names: Sequence[str], label: str, weight: str, cuts: Sequence[np.ndarray], batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        codes = np.stack([np.searchsorted(cut, batch[name].to_numpy(float)) for name, cut in zip(names, cuts)])
        arrays = codes.astype(np.uint8), batch[label].to_numpy(float) * 2 - 1, batch[weight].to_numpy(float)
        yield pd.DataFrame({name: [a.tobytes()] for name, a in zip(("codes", "label", "weight"), arrays)})


def unpacked(inputs: int, row: tuple[bytes, bytes, bytes]) -> Rows:
    codes, label, weight = np.frombuffer(row[0], np.uint8), np.frombuffer(row[1]), np.frombuffer(row[2])
    return Rows(codes.reshape(inputs, -1), label, weight, np.zeros(len(label)))


def level_sums(feature: np.ndarray, cut: np.ndarray, level: int, first: bool, bins: int, blocks: Iterable[Rows]) -> Iterator[np.ndarray]:
    """Weighted errors and weights of a task's rows by input, node of the level and code.

    The first tree learns the labels, each later one how the logistic loss falls fastest.
    """
    nodes, total = 1 << level, None
    for rows in blocks:
        error = rows.label if first else 4 * rows.label / (1 + np.exp(2 * rows.label * rows.score))
        place = (nodes_reached(rows.codes, feature, cut, level) - (nodes - 1)) * bins
        error = error * rows.weight
        sums = np.array([[np.bincount(place + line, w, nodes * bins) for line in rows.codes] for w in (error, rows.weight)])
        total = sums if total is None else total + sums
    if total is not None:
        yield total.reshape(2, -1, nodes, bins)


def ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a / b, and 0 where b is 0."""
    return np.divide(a, b, out=np.zeros(np.broadcast(a, b).shape), where=b > 0)


def best_splits(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Input, code and gain of the split of each node that lowers the squared error
    most, and the mean errors of both sides. Without a gain, all rows go left."""
    left = sums.cumsum(axis=3)
    whole = left[..., -1:]
    right = whole - left
    gain = ratio(left[0] ** 2, left[1]) + ratio(right[0] ** 2, right[1]) - ratio(whole[0] ** 2, whole[1])
    gain[(left[1] <= 0) | (right[1] <= 0)] = 0  # a side without rows is no split
    inputs, nodes, bins = gain.shape
    by_node = gain.transpose(1, 0, 2).reshape(nodes, -1)
    at, node = by_node.argmax(axis=1), np.arange(nodes)
    best, (feature, cut) = by_node[node, at], np.divmod(at, bins)
    split = best > 0
    feature, cut = np.where(split, feature, 0), np.where(split, cut, bins)
    mean = ratio(whole[0, 0, :, 0], whole[1, 0, :, 0])
    sides = [np.where(split, ratio(s[0, feature, node, cut % bins], s[1, feature, node, cut % bins]), mean) for s in (left, right)]
    return feature, cut, np.where(split, best, 0), np.stack(sides, axis=1)


def grown_tree(rows: RDD, depth: int, rate: float, first: bool, bins: int) -> Tree:
    """One tree, grown by a pass over all rows for each level."""
    feature = cut = np.zeros(0, np.intp)
    gain = np.zeros(0)
    for level in range(depth):
        sums = rows.mapPartitions(partial(level_sums, feature, cut, level, first, bins)).reduce(np.add)
        f, c, g, sides = best_splits(sums)
        feature, cut, gain = np.append(feature, f), np.append(cut, c), np.append(gain, g)
    return Tree(feature, cut, gain, sides.ravel() * (1.0 if first else rate))


def boosted_trees(rows: RDD, rounds: int, depth: int, rate: float, bins: int) -> list[Tree]:
    """Trees that each correct the sum of those before. `rows` should be persisted."""
    trees: list[Tree] = []
    scored = rows
    for number in range(rounds):
        before = scored
        if trees:
            source, new = (rows, trees[:]) if number % ROUNDS_A_REFRESH == 0 else (before, trees[-1:])
            scored = source.map(partial(with_trees, new)).persist(StorageLevel.MEMORY_AND_DISK)
        trees.append(grown_tree(scored, depth, rate, not trees, bins))
        if before is not rows:
            before.unpersist()
    if scored is not rows:
        scored.unpersist()
    return trees


class BoostedTreesModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted trees. Adds `probability`, a vector of the scores of both classes, to rows with a vector `features`."""

    feature = Param(Params._dummy(), "feature", "the input that each inner node of each tree looks at", TypeConverters.identity)
    threshold = Param(Params._dummy(), "threshold", "the largest value that each inner node sends left", TypeConverters.identity)
    leaf = Param(Params._dummy(), "leaf", "what each leaf of each tree adds to the score", TypeConverters.identity)
    importance = Param(Params._dummy(), "importance", "each input's share of the fall in squared error", TypeConverters.toListFloat)

    @classmethod
    def of(cls, trees: Sequence[Tree], cuts: Sequence[np.ndarray]) -> BoostedTreesModel:
        model, gains = cls(), np.zeros(len(cuts))
        for tree in trees:
            np.add.at(gains, tree.feature, tree.gain)
        highest = np.finfo(float).max
        bounds = [[float(cuts[f][c]) if c < len(cuts[f]) else highest for f, c in zip(t.feature, t.cut)] for t in trees]
        return model._set(
            feature=[t.feature.tolist() for t in trees],
            threshold=bounds,
            leaf=[t.leaf.tolist() for t in trees],
            importance=(gains / (gains.sum() or 1.0)).tolist(),
        )

    @property
    def featureImportances(self) -> DenseVector:
        return DenseVector(self.getOrDefault(self.importance))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = [Tree(np.array(f), np.array(t), np.zeros(0), np.array(v)) for f, t, v in zip(*(self.getOrDefault(p) for p in (self.feature, self.threshold, self.leaf)))]

        @F.arrow_udf("double")
        def class_1(features: pa.Array) -> pa.Array:
            values = np.ascontiguousarray(features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1).T)
            rows = with_trees(trees, Rows(values, np.zeros(0), np.zeros(0), np.zeros(len(features))))
            return pa.array(1 / (1 + np.exp(-2 * rows.score)))

        score = class_1(vector_to_array("features"))
        return dataset.withColumn("_score", score).withColumn("probability", array_to_vector(F.array(1 - F.col("_score"), "_score"))).drop("_score")


def fit_boosted_trees(
    train: DataFrame, features: Sequence[str], label: str, weight: str, rounds: int, depth: int, rate: float, max_bins: int
) -> BoostedTreesModel:
    """Fit trees on rows with filled inputs, a label of 0 or 1 and a weight.

    Nothing is drawn at random: all rows take part in every step. They are kept as
    packed arrays while trees grow, about 30 bytes a row for 15 inputs.
    """
    if not 2 <= max_bins <= 256:
        raise ValueError("max_bins must lie between 2 and 256")
    train = train.select(*features, label, weight).persist()
    rows = None
    try:
        cuts = all_thresholds(train, features, weight, max_bins)
        blocks = train.mapInPandas(partial(packed, features, label, weight, cuts), "codes binary, label binary, weight binary")
        rows = blocks.rdd.map(partial(unpacked, len(features))).persist(StorageLevel.MEMORY_AND_DISK)
        rows.count()
        train.unpersist()
        return BoostedTreesModel.of(boosted_trees(rows, rounds, depth, rate, max_bins), cuts)
    finally:
        train.unpersist()
        if rows is not None:
            rows.unpersist()
