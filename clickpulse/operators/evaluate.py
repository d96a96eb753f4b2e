"""Evaluation of scores and hard predictions against labels.

All of these take any table of labels and scores, so they can be checked
without a model. Counts come from one global aggregate; the ROC area uses
MLlib's distributed evaluator (a range sort of the distinct scores).
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_AUC_SCHEMA = T.StructType(
    [
        T.StructField("auc", T.DoubleType()),
        T.StructField("positives", T.LongType()),
        T.StructField("negatives", T.LongType()),
    ]
)


def _ratio(a, b):
    """a / b, with 0 for 0 / 0."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def class_counts(df: DataFrame, label: str = "dropout") -> tuple[int, int]:
    """(positives, negatives) of a label column, from one global aggregate."""
    row = df.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n")).first()
    return int(row["p"]), int(row["n"])


def roc_auc_value(
    df: DataFrame,
    label: str = "dropout",
    score: str = "score",
    bins: int = 0,
    counts: tuple[int, int] | None = None,
) -> float | None:
    """Area under the ROC curve; tied scores count one half.

    `bins=0` is exact; a positive number groups the sorted scores into at most
    that many bins. None when either class is empty.
    """
    positives, negatives = counts or class_counts(df, label)
    if not positives or not negatives:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=bins
    )
    scored = df.where(F.col(label).isin(0, 1)).select(
        F.col(score).cast("double").alias(score), F.col(label).cast("double").alias(label)
    )
    return float(evaluator.evaluate(scored))


def roc_auc(spark: SparkSession, df: DataFrame, label: str = "dropout", score: str = "score", bins: int = 0) -> DataFrame:
    """One row: auc, positives, negatives."""
    counts = class_counts(df, label)
    auc = roc_auc_value(df, label, score, bins, counts)
    return spark.createDataFrame([(auc, *counts)], _AUC_SCHEMA)


def confusion(df: DataFrame, label: str = "dropout", pred: str = "predicted") -> DataFrame:
    """Four rows (actual, predicted, rows) over {0,1} x {0,1}; empty cells are 0."""
    a, p = F.col(label), F.col(pred)
    cells = df.agg(
        F.count_if((a == 0) & (p == 0)).alias("c00"),
        F.count_if((a == 0) & (p == 1)).alias("c01"),
        F.count_if((a == 1) & (p == 0)).alias("c10"),
        F.count_if((a == 1) & (p == 1)).alias("c11"),
    )
    return cells.select(
        F.expr("stack(4, 0, 0, c00, 0, 1, c01, 1, 0, c10, 1, 1, c11) AS (actual, predicted, rows)")
    ).select(F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("rows").cast("long"))


def _report_row(name: str, precision, recall, f1, support) -> F.Column:
    return F.struct(
        F.lit(name).alias("class_label"),
        precision.cast("double").alias("precision"),
        recall.cast("double").alias("recall"),
        f1.cast("double").alias("f1"),
        support.cast("long").alias("support"),
    )


def class_report(df: DataFrame, label: str = "dropout", pred: str = "predicted") -> DataFrame:
    """Precision, recall, F1 and support for classes '0' and '1', their macro and
    support-weighted means, and 'accuracy' (f1 holds the accuracy). 0/0 gives 0."""
    a, p = F.col(label), F.col(pred)
    cells = df.agg(
        F.count_if((a == 0) & (p == 0)).alias("tn"),
        F.count_if((a == 0) & (p == 1)).alias("fp"),
        F.count_if((a == 1) & (p == 0)).alias("fn"),
        F.count_if((a == 1) & (p == 1)).alias("tp"),
    )
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    metrics = cells.select(
        _ratio(tn, tn + fn).alias("p0"),
        _ratio(tn, tn + fp).alias("r0"),
        (tn + fp).alias("s0"),
        _ratio(tp, tp + fp).alias("p1"),
        _ratio(tp, tp + fn).alias("r1"),
        (fn + tp).alias("s1"),
        (tn + fp + fn + tp).alias("n"),
        _ratio(tn + tp, tn + fp + fn + tp).alias("acc"),
    )
    p0, r0, s0, p1, r1, s1, n = (F.col(x) for x in ("p0", "r0", "s0", "p1", "r1", "s1", "n"))
    f0, f1 = _ratio(2 * p0 * r0, p0 + r0), _ratio(2 * p1 * r1, p1 + r1)
    w0, w1 = _ratio(s0, n), _ratio(s1, n)
    none = F.lit(None)
    rows = F.array(
        _report_row("0", p0, r0, f0, s0),
        _report_row("1", p1, r1, f1, s1),
        _report_row("macro", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        _report_row("weighted", p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f0 * w0 + f1 * w1, n),
        _report_row("accuracy", none, none, F.col("acc"), n),
    )
    return metrics.select(F.explode(rows).alias("r")).select("r.*")


def baseline_report(df: DataFrame, label: str = "dropout", constant: int = 1) -> DataFrame:
    """The class report of always predicting `constant`."""
    return class_report(df.select(label, F.lit(constant).alias("_constant")), label, "_constant")


def report_rows(report: DataFrame, name: str) -> DataFrame:
    """A class report as long (report, measure, class_label, value) rows."""
    per_class = report.where(F.col("class_label") != "accuracy").select(
        F.lit(name).alias("report"),
        F.col("class_label"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                    for m in ("precision", "recall", "f1", "support")
                ]
            )
        ).alias("m"),
    ).select("report", "m.measure", "class_label", "m.value")
    accuracy = report.where(F.col("class_label") == "accuracy").select(
        F.lit(name).alias("report"),
        F.lit("accuracy").alias("measure"),
        F.lit(None).cast("string").alias("class_label"),
        F.col("f1").alias("value"),
    )
    return per_class.unionByName(accuracy)


def quality_by_group(scored: DataFrame, group: str, label: str = "dropout", pred: str = "predicted") -> DataFrame:
    """Per value of `group` (null kept): rows, accuracy, recall and precision of
    each class, and the mean score; empty divisions give 0."""
    a, p = F.col(label), F.col(pred)
    cells = scored.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((a == 0) & (p == 0)).alias("tn"),
        F.count_if((a == 0) & (p == 1)).alias("fp"),
        F.count_if((a == 1) & (p == 0)).alias("fn"),
        F.count_if((a == 1) & (p == 1)).alias("tp"),
        F.avg("score").alias("mean_score"),
    )
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    return cells.select(
        group,
        "rows",
        (tp + fn).alias("dropouts"),
        _ratio(tn + tp, F.col("rows")).alias("accuracy"),
        _ratio(tp, tp + fn).alias("recall_dropout"),
        _ratio(tn, tn + fp).alias("recall_retained"),
        _ratio(tp, tp + fp).alias("precision_dropout"),
        "mean_score",
    )


# Score buckets per group when ranking for the ROC area; buckets follow score order.
AUC_BUCKETS = 4096


def grouped_roc_auc(
    df: DataFrame, group: str, label: str = "dropout", score: str = "score", buckets: int = AUC_BUCKETS
) -> DataFrame:
    """Exact ROC area per value of `group` (null kept): ties count one half,
    null when a group lacks a class.

    Rows are first counted per (group, score). Scores then fall into buckets
    that follow score order, a small table of per-bucket negatives gives each
    bucket its offset, and scores are ranked only within their bucket, so a
    group holding most rows is still spread over many tasks.
    """
    counts = df.where(F.col(label).isin(0, 1) & F.col(score).isNotNull()).groupBy(group, score).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg")
    )
    lo, hi = counts.agg(F.min(score), F.max(score)).first()
    span = (hi - lo) if lo is not None and hi > lo else 1.0
    low = lo if lo is not None else 0.0
    bucket = F.least(F.floor((F.col(score) - F.lit(low)) / F.lit(span) * buckets), F.lit(buckets - 1)).cast("int")
    bucketed = counts.select(group, score, "_pos", "_neg", bucket.alias("_b"))

    per_bucket = bucketed.groupBy(group, "_b").agg(F.sum("_neg").alias("_bneg"))
    lower = Window.partitionBy(group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(group, "_b", F.coalesce(F.sum("_bneg").over(lower), F.lit(0)).alias("_offset"))

    within = Window.partitionBy(group, "_b").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    ranked = null_safe_group_join(bucketed, offsets, group).select(
        group,
        "_pos",
        "_neg",
        (F.col("_offset") + F.coalesce(F.sum("_neg").over(within), F.lit(0))).alias("_below"),
    )
    return ranked.groupBy(group).agg(
        F.sum("_pos").cast("long").alias("positives"),
        F.sum("_neg").cast("long").alias("negatives"),
        F.sum(F.col("_pos") * (F.col("_below") + F.col("_neg") / 2.0)).alias("_wins"),
    ).select(
        group,
        "positives",
        "negatives",
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("_wins") / (F.col("positives") * F.col("negatives")))
        .cast("double")
        .alias("auc"),
    )


def null_safe_group_join(left: DataFrame, right: DataFrame, group: str) -> DataFrame:
    """Join per-(group, bucket) offsets back, a null group matching the null group."""
    r = right.withColumnRenamed(group, "_g")
    cond = left[group].eqNullSafe(r["_g"]) & (left["_b"] == r["_b"])
    return left.join(r, cond, "inner").drop("_g").drop(r["_b"])
