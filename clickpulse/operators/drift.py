"""How far the values of two groups of rows lie apart, column by column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_bucket(value: Column) -> Column:
    """A number that rises with the value and has a few thousand distinct results, for ranking in parts."""
    return F.round(F.signum(value) * F.log2(1 + F.abs(value)) * 16).cast("int")


def drift_report(rows: DataFrame, later: Column, columns: Sequence[str]) -> DataFrame:
    """Compare each column between earlier rows and those where `later` holds.

    `distance` is the Kolmogorov-Smirnov distance: the greatest difference between the shares of
    both groups that lie at or below a value. Nulls count only as missing.

    Values are counted first. Running totals are taken over buckets of neighbouring
    values and then within each, so no task ranks all values of a column.
    """
    tall = rows.select(later.alias("later"), *(F.col(c).cast("double").alias(c) for c in columns)).unpivot(["later"], list(columns), "feature", "value")
    values = tall.groupBy("feature", "value").agg(F.count_if(~F.col("later")).alias("earlier"), F.count_if("later").alias("later"))
    sizes = values.groupBy("feature").agg(
        *(F.sum(side).alias(f"{side}_rows") for side in ("earlier", "later")),
        *(F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col(side))), F.lit(0)).alias(f"{side}_missing") for side in ("earlier", "later")),
        *((F.sum(F.col("value") * F.col(side)) / F.sum(F.when(F.col("value").isNotNull() & (F.col(side) > 0), F.col(side)))).alias(f"{side}_mean") for side in ("earlier", "later")),
    )
    known = values.where("value IS NOT NULL").withColumn("bucket", value_bucket(F.col("value")))
    up_to = Window.partitionBy("feature").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = known.groupBy("feature", "bucket").agg(F.sum("earlier").alias("earlier_in"), F.sum("later").alias("later_in")).select(
        "feature", "bucket", *(F.coalesce(F.sum(f"{side}_in").over(up_to), F.lit(0)).alias(f"{side}_before") for side in ("earlier", "later"))
    )
    within = Window.partitionBy("feature", "bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    reached = known.select("feature", "bucket", *(F.sum(side).over(within).alias(f"{side}_upto") for side in ("earlier", "later"))).join(before, ["feature", "bucket"])
    share = lambda side: (F.col(f"{side}_upto") + F.col(f"{side}_before")) / (F.col(f"{side}_rows") - F.col(f"{side}_missing"))
    both_known = (F.col("earlier_rows") > F.col("earlier_missing")) & (F.col("later_rows") > F.col("later_missing"))
    distance = reached.join(sizes.where(both_known), "feature").groupBy("feature").agg(F.max(F.abs(share("earlier") - share("later"))).alias("distance"))
    return sizes.join(distance, "feature", "left").select(
        "feature", "earlier_rows", "later_rows", "earlier_missing", "later_missing", "earlier_mean", "later_mean", "distance"
    )
