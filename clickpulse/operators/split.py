"""Seeded, exact, stratified train/test split and class weights.

`sampleBy` and `randomSplit` only hit their fractions on average. Here each
class gets an exact test quota (largest-remainder sharing of the training
rows, as scikit-learn's stratified split does), and the rows of a class are
ranked by a seeded hash of their key, so membership depends only on the seed
and the key, never on row order or partitioning.

Ranking a class needs a global order. Instead of a window over a whole class
(one task per class), rows fall into hash-range buckets whose order matches
the hash order; a small table of per-bucket counts gives each bucket its
offset, and rows are numbered within their bucket only.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per hash bucket to aim for; buckets are numbered in hash order.
_ROWS_PER_BUCKET = 100_000
_MAX_BUCKET_BITS = 16


def _fraction(value: float | Fraction) -> Fraction:
    return value if isinstance(value, Fraction) else Fraction(str(value))


def split_quotas(class_counts: dict[int, int], test_fraction: float | Fraction = 0.2) -> dict[int, int]:
    """Training rows per class.

    The test set holds ceil(fraction * n) rows. Each class first gets
    floor(m * n_c / n) of the m training rows; rows still unassigned go one
    each to the classes with the largest remainder, the smaller label first
    on ties.
    """
    n = sum(class_counts.values())
    if n == 0:
        return {c: 0 for c in class_counts}
    frac = _fraction(test_fraction)
    n_test = -((-frac.numerator * n) // frac.denominator)
    m = n - n_test
    train = {c: (m * k) // n for c, k in class_counts.items()}
    remainder = {c: (m * k) % n for c, k in class_counts.items()}
    left = m - sum(train.values())
    for c in sorted(class_counts, key=lambda c: (-remainder[c], c))[:left]:
        train[c] += 1
    return train


def split_hash(key: str, seed: int) -> Column:
    """Seeded hash of the key as 32 hex digits."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string")))


def stratified_split(
    df: DataFrame,
    label: str = "dropout",
    key: str = "enrollment_id",
    test_fraction: float | Fraction = 0.2,
    seed: int = 42,
    rows_per_bucket: int = _ROWS_PER_BUCKET,
) -> DataFrame:
    """Add `split` ('train' or 'test') to every row of `df` (one row per key).

    Rows are numbered within hash buckets of about `rows_per_bucket` rows; the
    result does not depend on it.
    """
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    train_quota = split_quotas(counts, test_fraction)
    test_quota = {c: counts[c] - train_quota[c] for c in counts}
    n = sum(counts.values())
    bits = 0
    while bits < _MAX_BUCKET_BITS and (n >> bits) > rows_per_bucket:
        bits += 1

    h = split_hash(key, seed)
    prefix = F.conv(F.substring(h, 1, 8), 16, 10).cast("long")
    hashed = df.select("*", h.alias("_h"), F.shiftright(prefix, 32 - bits).alias("_bucket") if bits else F.lit(0).alias("_bucket"))

    per_bucket = hashed.groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(label).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(label, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))

    # At most (classes x 2^bits) rows: a bounded broadcast.
    ranked = hashed.join(F.broadcast(offsets), [label, "_bucket"], "inner")
    within = Window.partitionBy(label, "_bucket").orderBy("_h", key)
    rank = F.col("_offset") + F.row_number().over(within)

    quota = F.lit(0)
    for c, q in test_quota.items():
        quota = F.when(F.col(label) == F.lit(c), F.lit(q)).otherwise(quota)
    split = F.when(rank <= quota, "test").otherwise("train")
    return ranked.select(*df.columns, split.alias("split"))


def class_weights(split_df: DataFrame, label: str = "dropout") -> DataFrame:
    """Training rows and weight per class 0 and 1: label 1 weighs training
    negatives over training positives (null without positives), label 0 weighs 1."""
    train = split_df.where(F.col("split") == "train")
    agg = train.agg(
        F.count_if(F.col(label) == 0).alias("n0"),
        F.count_if(F.col(label) == 1).alias("n1"),
    )
    w1 = F.try_divide(F.col("n0").cast("double"), F.col("n1").cast("double"))
    return agg.select(
        F.explode(
            F.array(
                F.struct(F.lit(0).alias(label), F.col("n0").alias("train_rows"), F.lit(1.0).alias("weight")),
                F.struct(F.lit(1).alias(label), F.col("n1").alias("train_rows"), w1.alias("weight")),
            )
        ).alias("w")
    ).select("w.*")


def with_class_weight(train: DataFrame, label: str = "dropout", weight: str = "weight") -> DataFrame:
    """Add the training weight: negatives over positives for label 1, 1 for label 0."""
    counts = train.agg(
        F.count_if(F.col(label) == 0).alias("n0"), F.count_if(F.col(label) == 1).alias("n1")
    ).first()
    pos_weight = counts["n0"] / counts["n1"] if counts["n1"] else 1.0
    return train.withColumn(weight, F.when(F.col(label) == 1, F.lit(pos_weight)).otherwise(F.lit(1.0)))
