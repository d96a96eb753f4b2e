"""A learner's record from other courses."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.operators.features import enrollment_calendar
from clickpulse.operators.labels import valid_labels


def learner_name(username: str = "username") -> Column:
    """A username without white space at its ends and with A-Z in lower case; null if nothing is left."""
    name = F.translate(F.trim(F.col(username), F.lit(" \t\r\n")), string.ascii_uppercase, string.ascii_lowercase)
    return F.when(name != "", name)


def learner_history(enrollments: DataFrame, calendar: DataFrame, truth: DataFrame, key: str = "enrollment_id") -> DataFrame:
    """For each enrollment, how many of its learner's others ended before its course or ran beside it, and how the ended ones went.

    A learner's enrollments are counted per pair of course dates, and only
    these pairs are compared with each other. There are no more of them than courses, however
    often one username occurs. The enrollment itself is then taken out of the counts.
    """
    rows = enrollment_calendar(enrollments, calendar).withColumn("learner", learner_name()).join(valid_labels(truth, key), key, "left")
    dates = ["learner", "from", "to"]
    spans = rows.where("learner IS NOT NULL").groupBy(dates).agg(
        F.count(F.lit(1)).alias("n"), F.count("dropout").alias("labelled"), F.coalesce(F.sum("dropout"), F.lit(0)).alias("dropouts")
    )
    other = spans.select("learner", F.col("from").alias("other_from"), F.col("to").alias("other_to"), "n", "labelled", "dropouts")
    ended = F.col("other_to") < F.col("from")
    beside = (F.col("other_from") <= F.col("to")) & (F.col("other_to") >= F.col("from"))
    total = lambda when, count: F.coalesce(F.sum(F.when(when, F.col(count))), F.lit(0))
    counts = spans.select(dates).join(other, "learner").groupBy(dates).agg(
        total(ended, "n").alias("earlier"), total(beside, "n").alias("parallel"), total(ended, "labelled").alias("labelled"), total(ended, "dropouts").alias("dropouts")
    )
    found = rows.alias("r").join(
        counts.alias("c"), (F.col("r.learner") == F.col("c.learner")) & F.col("r.from").eqNullSafe(F.col("c.from")) & F.col("r.to").eqNullSafe(F.col("c.to")), "left"
    )
    own_ended, own_beside = F.coalesce(F.col("r.to") < F.col("r.from"), F.lit(False)), F.coalesce(F.col("r.to") >= F.col("r.from"), F.lit(False))
    less = lambda count, own: F.coalesce(F.col(f"c.{count}") - own.cast("int"), F.lit(0)).cast("long")
    return found.select(
        F.col(f"r.{key}").alias(key),
        less("earlier", own_ended).alias("earlier_enrollments"),
        less("parallel", own_beside).alias("parallel_enrollments"),
        less("labelled", own_ended & F.col("r.dropout").isNotNull()).alias("earlier_labelled"),
        less("dropouts", own_ended & F.col("r.dropout").eqNullSafe(1)).alias("earlier_dropouts"),
    ).withColumn("earlier_dropout_rate", F.try_divide("earlier_dropouts", "earlier_labelled"))
